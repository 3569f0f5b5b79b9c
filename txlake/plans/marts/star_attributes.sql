-- uses: silver_transactions, crm_values
-- The fact with its dimensions' attributes. The customer and product keys are the model's own choice.
SELECT source_system, source_transaction_id, coalesce(CAST(strftime(transaction_date, '%Y%m%d') AS INTEGER), -1) AS date_key,
       customer_id, segment_clean AS customer_segment, product_id,
       CAST(date_trunc('month', transaction_date) AS DATE) AS month_start, amount
FROM silver_transactions LEFT JOIN crm_values ON customer_id = global_customer_id AND is_current
