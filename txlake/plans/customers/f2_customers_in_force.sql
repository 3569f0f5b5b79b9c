SELECT source_customer_id, arg_max(customer_id, mapping_id) AS global_customer_id
FROM dim_customer_cross_reference
WHERE source_system = 'F2'
GROUP BY 1
