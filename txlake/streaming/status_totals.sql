-- uses: merged_transactions
SELECT CAST(transaction_date AS DATE) AS business_date, upper(trim(transaction_status, ' ')) AS transaction_status,
       upper(trim(currency, ' ')) AS currency, count(*) AS transactions, sum(amount) AS total_amount
FROM merged_transactions
GROUP BY 1, 2, 3
