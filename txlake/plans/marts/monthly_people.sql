-- uses: completed_transactions, unified_customers
SELECT month_start, CAST(sum(transactions) AS BIGINT) AS transactions, sum(amount) AS total_amount,
       CAST(sum(ids) AS BIGINT) AS active_customers, count(person) AS active_people,
       count(*) FILTER (ids > 1) AS people_with_several_ids
FROM (
    SELECT month_start, coalesce(unified_customer_id, global_customer_id) AS person, count(*) AS transactions,
           sum(amount) AS amount, count(DISTINCT global_customer_id) AS ids
    FROM completed_transactions LEFT JOIN unified_customers ON customer_id = global_customer_id
    GROUP BY 1, 2
)
GROUP BY 1
