SELECT 'dim_customer_cross_reference' AS mapping_table, source_system,
       CAST(source_customer_id AS VARCHAR) AS source_value, CAST(customer_id AS VARCHAR) AS target, mapping_id
FROM dim_customer_cross_reference
UNION ALL
SELECT 'dim_product_cross_reference', source_system, upper(trim(source_product_id, ' ')), product_id, mapping_id
FROM dim_product_cross_reference
UNION ALL
SELECT 'dim_status_catalog', source_system, upper(trim(source_status, ' ')), status, mapping_id FROM dim_status_catalog
UNION ALL
SELECT 'dim_channel_catalog', source_system, upper(trim(source_channel, ' ')), channel, mapping_id FROM dim_channel_catalog
