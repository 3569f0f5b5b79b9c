WITH months AS (
    SELECT branch_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month_start, count(*) AS transactions,
           count(DISTINCT customer_id) AS customers,
           count(*) FILTER (upper(trim(transaction_status, ' ')) = 'RE') / count(*) AS rejection_rate
    FROM f2_transactions WHERE branch_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY 1, 2
)
SELECT m.*, m.transactions / p.transactions - 1 AS growth,
       CAST(rank() OVER (PARTITION BY m.month_start ORDER BY m.transactions DESC) AS INTEGER) AS branch_rank
FROM months m LEFT JOIN months p ON p.branch_id = m.branch_id AND p.month_start + INTERVAL 1 MONTH = m.month_start
