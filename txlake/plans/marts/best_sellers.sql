-- uses: completed_transactions
SELECT month_start, channel,
       CAST(row_number() OVER (PARTITION BY month_start, channel ORDER BY sum(amount) DESC, product_id) AS INTEGER) AS product_rank,
       product_id, sum(amount) AS total_amount, count(*) AS transactions, count(DISTINCT global_customer_id) AS customers
FROM completed_transactions
WHERE month_start IS NOT NULL AND product_id IS NOT NULL AND amount IS NOT NULL
GROUP BY month_start, channel, product_id
QUALIFY product_rank <= 5
