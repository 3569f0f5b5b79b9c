-- uses: f3_current
SELECT 'F3' AS source_system, transaction_id, customer_id, product_id, transaction_status, channel,
       CAST(amount AS DECIMAL(20, 4)) AS amount, currency, updated_at,
       CASE WHEN regexp_full_match(transaction_date,
                                   '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[-+]([01]\d|2[0-3])(:[0-5]\d)?)')
            THEN timezone('UTC', TRY_CAST(transaction_date AS TIMESTAMPTZ)) END AS utc_time,
       CASE WHEN transaction_date IS NULL THEN 'missing' WHEN utc_time IS NULL THEN 'unreadable' ELSE 'ok' END AS time_quality
FROM f3_current
