-- uses: aligned_f3
-- A wall clock time is tried under the offsets of the day before and of the day after.
WITH tried AS (
    SELECT *,
           timezone('UTC', timezone('America/Mexico_City', transaction_date - INTERVAL 1 DAY)) + INTERVAL 1 DAY AS early,
           timezone('UTC', timezone('America/Mexico_City', transaction_date + INTERVAL 1 DAY)) - INTERVAL 1 DAY AS late,
           timezone('America/Mexico_City', timezone('UTC', early)) = transaction_date AS early_fits,
           timezone('America/Mexico_City', timezone('UTC', late)) = transaction_date AS late_fits
    FROM f2_transactions
)
SELECT 'F2' AS source_system, transaction_id, customer_id, product_id, transaction_status, channel,
       CAST(amount AS DECIMAL(20, 4)) AS amount, currency, updated_at,
       CASE WHEN late_fits AND NOT early_fits THEN late ELSE early END AS utc_time,
       CASE WHEN transaction_date IS NULL THEN 'missing' WHEN NOT (early_fits OR late_fits) THEN 'skipped'
            WHEN early_fits AND late_fits AND early <> late THEN 'ambiguous' ELSE 'ok' END AS time_quality
FROM tried
UNION ALL
SELECT * FROM aligned_f3
