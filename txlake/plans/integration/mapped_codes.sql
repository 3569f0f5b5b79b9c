-- uses: mapped_transactions
SELECT source_system, transaction_id, global_customer_id, product_id, status, channel,
       list_filter([
           CASE WHEN source_channel IS NOT NULL AND channel IS NULL THEN 'channel' END,
           CASE WHEN source_customer_id IS NOT NULL AND global_customer_id IS NULL THEN 'customer' END,
           CASE WHEN source_product_id IS NOT NULL AND product_id IS NULL THEN 'product' END,
           CASE WHEN source_status IS NOT NULL AND status IS NULL THEN 'status' END
       ], lambda kind: kind IS NOT NULL) AS unmapped
FROM mapped_transactions
