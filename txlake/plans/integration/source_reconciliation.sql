-- uses: silver_transactions
WITH raw AS (
    SELECT source_system, upper(trim(currency, ' ')) AS currency, count(*) AS source_rows
    FROM (SELECT 'F2' AS source_system, currency FROM f2_transactions UNION ALL SELECT 'F3', currency FROM f3_transactions)
    GROUP BY 1, 2
),
kept AS (
    SELECT s.*, source_amount
    FROM silver_transactions s
    JOIN mapped_transactions m ON m.source_system = s.source_system AND m.transaction_id = s.source_transaction_id
)
SELECT raw.source_system, raw.currency, source_rows, count(source_transaction_id) AS silver_rows,
       source_rows - silver_rows AS dropped_rows, sum(kept.source_amount) AS source_amount, sum(amount) AS silver_amount,
       count(kept.source_amount) - count(amount) AS unconverted_rows,
       silver_rows - count(global_customer_id) AS unmapped_customer_rows
FROM raw LEFT JOIN kept ON raw.source_system = kept.source_system AND raw.currency IS NOT DISTINCT FROM kept.currency
GROUP BY 1, 2, 3
