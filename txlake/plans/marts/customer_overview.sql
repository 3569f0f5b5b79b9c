-- uses: completed_transactions, crm_values
WITH main_channels AS (
    SELECT global_customer_id AS customer_id, channel AS main_channel FROM completed_transactions WHERE channel IS NOT NULL
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY global_customer_id ORDER BY count(*) DESC, channel) = 1
)
SELECT customer_id, segment_clean AS customer_segment, status_clean AS customer_status,
       count(*) FILTER (source_system = 'F2') AS f2_count, count(*) FILTER (source_system = 'F3') AS f3_count,
       coalesce(sum(amount), 0) AS total_amount, min(transaction_date) AS first_transaction,
       max(transaction_date) AS last_transaction, main_channel
FROM crm_values
LEFT JOIN main_channels USING (customer_id)
LEFT JOIN completed_transactions ON global_customer_id = customer_id
WHERE is_current
GROUP BY customer_id, segment_clean, status_clean, main_channel
