WITH placed AS (
    SELECT *, transaction_date >= cutoff - INTERVAL 90 DAY AND transaction_date < cutoff AS in_90,
           transaction_date >= cutoff - INTERVAL 30 DAY AND transaction_date < cutoff AS in_30,
           transaction_date >= cutoff AND transaction_date < cutoff + INTERVAL 60 DAY AS afterwards
    FROM f2_transactions, generate_series(TIMESTAMP '2022-04-01', TIMESTAMP '2022-11-01', INTERVAL 1 MONTH) AS months(cutoff)
    WHERE customer_id IS NOT NULL
)
SELECT customer_id, CAST(cutoff AS DATE) AS cutoff_date,
       CAST(cutoff_date - CAST(max(transaction_date) FILTER (in_90) AS DATE) AS INTEGER) AS recency_days,
       count(*) FILTER (in_30) AS transactions_30d, count(*) FILTER (in_90) AS transactions_90d,
       count(DISTINCT product_id) FILTER (in_90) AS products_90d,
       CAST(count(*) FILTER (afterwards) = 0 AS INTEGER) AS went_quiet
FROM placed
GROUP BY customer_id, cutoff_date
HAVING transactions_90d > 0
