-- uses: aligned_transactions, mappings_in_force
SELECT t.source_system, transaction_id, t.customer_id AS source_customer_id, t.product_id AS source_product_id,
       transaction_status AS source_status, t.channel AS source_channel, amount AS source_amount,
       upper(trim(currency, ' ')) AS currency, utc_time, updated_at,
       TRY_CAST(c.target AS BIGINT) AS global_customer_id, p.target AS product_id, s.target AS status, h.target AS channel
FROM aligned_transactions t
LEFT JOIN mappings_in_force c
    ON c.kind = 'customer' AND c.source_system = t.source_system AND c.source_value = CAST(t.customer_id AS VARCHAR)
LEFT JOIN mappings_in_force p
    ON p.kind = 'product' AND p.source_system = t.source_system AND p.source_value = upper(trim(t.product_id, ' '))
LEFT JOIN mappings_in_force s
    ON s.kind = 'status' AND s.source_system = t.source_system AND s.source_value = upper(trim(transaction_status, ' '))
LEFT JOIN mappings_in_force h
    ON h.kind = 'channel' AND h.source_system = t.source_system AND h.source_value = upper(trim(t.channel, ' '))
