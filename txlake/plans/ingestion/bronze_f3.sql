WITH patterns AS (SELECT '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$' AS padding),
timed AS (
    SELECT *, CASE WHEN regexp_full_match(transaction_date,
                        '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[-+]([01]\d|2[0-3])(:[0-5]\d)?)')
                   THEN timezone('UTC', TRY_CAST(transaction_date AS TIMESTAMPTZ)) END AS utc_time
    FROM f3_transactions, patterns
)
SELECT transaction_id, customer_id, nullif(regexp_replace(product_id, padding, '', 'g'), '') AS product_id,
       nullif(regexp_replace(product_type, padding, '', 'g'), '') AS product_type, amount,
       nullif(regexp_replace(currency, padding, '', 'g'), '') AS currency, utc_time AS transaction_date,
       nullif(regexp_replace(transaction_status, padding, '', 'g'), '') AS status,
       nullif(regexp_replace(channel, padding, '', 'g'), '') AS channel, branch_id, updated_at, extracted_at,
       timed.transaction_date IS NOT NULL AND utc_time IS NULL AS conversion_failed, 'F3' AS source_system,
       CAST(extracted_at AS DATE) AS ingestion_date,
       'F3-' || regexp_replace(CAST(extracted_at AS VARCHAR), '\D', '', 'g') AS batch_id
FROM timed
