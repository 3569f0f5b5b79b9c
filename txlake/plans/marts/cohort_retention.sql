WITH purchases AS (
    SELECT customer_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
           min(month) OVER (PARTITION BY customer_id) AS cohort_month
    FROM f2_transactions
    WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL AND upper(trim(transaction_status, ' ')) = 'AP'
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size, active_customers / cohort_size AS retention
FROM purchases
JOIN (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM purchases GROUP BY 1) USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
