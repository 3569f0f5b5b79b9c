-- uses: completed_transactions
WITH dated AS (
    SELECT *, min(business_date) OVER (PARTITION BY global_customer_id) AS first_date
    FROM completed_transactions WHERE business_date IS NOT NULL
)
SELECT day AS business_date, count(*) FILTER (dated.business_date = day) AS transactions,
       coalesce(sum(amount) FILTER (dated.business_date = day), 0) AS total_amount,
       coalesce(sum(amount) FILTER (dated.business_date > day - 7), 0) AS amount_7d,
       count(DISTINCT global_customer_id) AS active_customers_30d,
       count(DISTINCT global_customer_id) FILTER (first_date = day) AS new_customers
FROM (SELECT DISTINCT business_date AS day FROM dated) JOIN dated ON dated.business_date BETWEEN day - 29 AND day
GROUP BY day
