WITH gaps AS (
    SELECT *, lag(transaction_id) OVER alike AS previous_transaction_id,
           (epoch_us(transaction_date) - epoch_us(lag(transaction_date) OVER alike)) / 1e6 AS gap_seconds
    FROM f2_transactions
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND amount IS NOT NULL AND currency IS NOT NULL
      AND transaction_date IS NOT NULL
    WINDOW alike AS (PARTITION BY customer_id, product_id, amount, currency ORDER BY transaction_date, transaction_id)
)
SELECT transaction_id, customer_id, amount, previous_transaction_id, gap_seconds,
       last_value(CASE WHEN gap_seconds IS NULL OR gap_seconds > 120 THEN transaction_id END IGNORE NULLS) OVER (
           PARTITION BY customer_id, product_id, amount, currency ORDER BY transaction_date, transaction_id
       ) AS original_transaction_id
FROM gaps
QUALIFY gap_seconds <= 120
