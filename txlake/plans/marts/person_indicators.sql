-- uses: completed_transactions, golden_customers
WITH covered AS (
    SELECT t.*, coalesce(u.unified_customer_id, global_customer_id) AS person,
           lower(regexp_replace(customer_segment, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')) AS segment
    FROM completed_transactions t
    LEFT JOIN unified_customers u ON u.customer_id = global_customer_id
    LEFT JOIN golden_customers g ON g.unified_customer_id = u.unified_customer_id
    WHERE global_customer_id IS NOT NULL AND transaction_date IS NOT NULL
)
SELECT month_start, segment AS customer_segment, count(*) AS transactions, sum(amount) AS total_amount,
       count(DISTINCT global_customer_id) AS active_registrations, count(DISTINCT person) AS active_persons,
       count(DISTINCT person) FILTER (month_start = first_month) AS new_persons,
       count(DISTINCT person) FILTER (sources = 2) AS both_source_persons
FROM (SELECT *, min(month_start) OVER (PARTITION BY person) AS first_month,
             count(DISTINCT source_system) OVER (PARTITION BY person, month_start) AS sources
      FROM covered)
GROUP BY 1, 2
