-- uses: aligned_transactions, mapping_entries, f3_current
WITH chosen AS (
    SELECT split_part(mapping_table, '_', 2) AS kind, source_system, source_value, max(mapping_id) AS mapping_id
    FROM mapping_entries GROUP BY ALL
), versions AS (
    SELECT transaction_id, count(DISTINCT updated_at) - 1 AS superseded FROM f3_transactions GROUP BY 1
)
SELECT t.source_system, t.transaction_id AS source_transaction_id,
       CASE t.source_system WHEN 'F2' THEN 'f2_transactions' ELSE 'f3_transactions' END AS source_table,
       t.updated_at AS source_updated_at, f3.extracted_at, coalesce(superseded, 0) AS superseded_versions,
       c.mapping_id AS customer_mapping_id, p.mapping_id AS product_mapping_id,
       s.mapping_id AS status_mapping_id, h.mapping_id AS channel_mapping_id,
       (SELECT arg_max(rate_id, (valid_from, rate_id)) FROM fx_rates r
        WHERE upper(trim(r.currency, ' ')) = nullif(upper(trim(t.currency, ' ')), 'MXN')
          AND valid_from <= CAST(utc_time AS DATE)) AS rate_id
FROM aligned_transactions t
LEFT JOIN (FROM f3_current JOIN versions USING (transaction_id)) f3
    ON f3.transaction_id = CASE WHEN t.source_system = 'F3' THEN t.transaction_id END
LEFT JOIN chosen c
    ON c.kind = 'customer' AND c.source_system = t.source_system AND c.source_value = CAST(t.customer_id AS VARCHAR)
LEFT JOIN chosen p
    ON p.kind = 'product' AND p.source_system = t.source_system AND p.source_value = upper(trim(t.product_id, ' '))
LEFT JOIN chosen s
    ON s.kind = 'status' AND s.source_system = t.source_system AND s.source_value = upper(trim(t.transaction_status, ' '))
LEFT JOIN chosen h
    ON h.kind = 'channel' AND h.source_system = t.source_system AND h.source_value = upper(trim(t.channel, ' '))
