-- uses: completed_transactions
SELECT CAST(grouping(month_start) + grouping(source_system) + grouping(channel) AS INTEGER) AS rollup_level,
       month_start, source_system, channel, count(*) AS transactions, sum(amount) AS total_amount,
       avg(amount) AS mean_amount, count(DISTINCT global_customer_id) AS active_customers
FROM completed_transactions
GROUP BY ROLLUP (month_start, source_system, channel)
