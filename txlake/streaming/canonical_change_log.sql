-- uses: mappings_in_force
WITH f2 AS (SELECT * FROM mappings_in_force WHERE source_system = 'F2')
SELECT DISTINCT change_seq, op, committed_at, transaction_id, TRY_CAST(c.target AS BIGINT) AS global_customer_id,
       p.target AS product_id, s.target AS status, h.target AS channel
FROM f2_changes t
LEFT JOIN f2 c ON c.kind = 'customer' AND c.source_value = CAST(t.customer_id AS VARCHAR)
LEFT JOIN f2 p ON p.kind = 'product' AND p.source_value = upper(trim(t.product_id, ' '))
LEFT JOIN f2 s ON s.kind = 'status' AND s.source_value = upper(trim(t.transaction_status, ' '))
LEFT JOIN f2 h ON h.kind = 'channel' AND h.source_value = upper(trim(t.channel, ' '))
