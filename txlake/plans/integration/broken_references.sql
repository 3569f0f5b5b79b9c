-- uses: mapped_transactions
SELECT source_system, problem, source_value, count(*) AS transactions, max(updated_at) AS last_updated_at
FROM (
    SELECT source_system, CAST(source_customer_id AS VARCHAR) AS source_value, updated_at,
           CASE WHEN global_customer_id IS NULL THEN 'customer_unmapped'
                WHEN global_customer_id NOT IN (SELECT customer_id FROM crm_customers) THEN 'customer_not_in_crm'
           END AS problem
    FROM mapped_transactions
    UNION ALL
    SELECT source_system, upper(trim(source_product_id, ' ')), updated_at, 'product_unmapped'
    FROM mapped_transactions WHERE product_id IS NULL
)
WHERE problem IS NOT NULL AND source_value IS NOT NULL
GROUP BY ALL
