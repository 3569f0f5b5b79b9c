-- uses: crm_values, f2_customers_in_force
SELECT source_customer_id AS customer_id
FROM f2_customers_in_force JOIN crm_values c ON c.customer_id = global_customer_id
WHERE is_current AND lower(trim(customer_status, ' ')) = 'blocked'
