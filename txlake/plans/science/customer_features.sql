-- uses: completed_transactions
SELECT global_customer_id, CAST(DATE '2023-01-01' - max(business_date) AS INTEGER) AS recency_days, count(*) AS transactions,
       coalesce(sum(amount), 0) AS spend, count(DISTINCT product_id) AS products,
       count(*) FILTER (channel IN ('web', 'mobile')) / count(*) AS digital_share
FROM completed_transactions
WHERE global_customer_id IS NOT NULL AND transaction_date < TIMESTAMP '2023-01-01'
GROUP BY 1
