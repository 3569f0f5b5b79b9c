-- uses: mapped_transactions, rates_in_force
SELECT source_system || ':' || transaction_id AS global_transaction_id, transaction_id AS source_transaction_id,
       global_customer_id, source_customer_id, product_id, source_product_id, source_system,
       utc_time AS transaction_date,
       TRY_CAST(round(source_amount * CASE WHEN t.currency = 'MXN' THEN 1 ELSE rate END, 2) AS DECIMAL(18, 2)) AS amount,
       t.currency, status, channel
FROM mapped_transactions t
LEFT JOIN (SELECT *, lead(valid_from) OVER (PARTITION BY currency ORDER BY valid_from) AS valid_to FROM rates_in_force) r
    ON r.currency = t.currency AND CAST(utc_time AS DATE) >= valid_from
       AND (valid_to IS NULL OR CAST(utc_time AS DATE) < valid_to)
