-- uses: silver_transactions
SELECT *, CAST(transaction_date AS DATE) AS business_date, CAST(date_trunc('month', transaction_date) AS DATE) AS month_start
FROM silver_transactions
WHERE status = 'completed'
