-- uses: merged_transactions, crm_values, rates_in_force, mappings_in_force, aligned_f3
WITH timed AS (
    SELECT *, timezone('UTC', timezone('America/Mexico_City', transaction_date - INTERVAL 1 DAY)) + INTERVAL 1 DAY AS early,
           timezone('America/Mexico_City', timezone('UTC', early)) = transaction_date AS early_fits
    FROM merged_transactions
),
both_sources AS (
    SELECT 'F2' AS source_system, customer_id, transaction_status, amount, upper(trim(currency, ' ')) AS currency,
           CAST(CASE WHEN early_fits THEN early
                     ELSE timezone('UTC', timezone('America/Mexico_City', transaction_date)) END AS DATE) AS business_date
    FROM timed
    UNION ALL
    SELECT 'F3', customer_id, transaction_status, amount, upper(trim(currency, ' ')), CAST(utc_time AS DATE) FROM aligned_f3
)
SELECT business_date, t.source_system, segment_clean AS customer_segment, s.target AS status, count(*) AS transactions,
       count(DISTINCT c.target) AS active_customers,
       sum(TRY_CAST(round(amount * CASE WHEN t.currency = 'MXN' THEN 1 ELSE rate END, 2) AS DECIMAL(18, 2))) AS total_amount
FROM both_sources t
LEFT JOIN mappings_in_force c
    ON c.kind = 'customer' AND c.source_system = t.source_system AND c.source_value = CAST(t.customer_id AS VARCHAR)
LEFT JOIN mappings_in_force s
    ON s.kind = 'status' AND s.source_system = t.source_system AND s.source_value = upper(trim(transaction_status, ' '))
LEFT JOIN crm_values crm ON is_current AND crm.customer_id = TRY_CAST(c.target AS BIGINT)
LEFT JOIN (SELECT *, lead(valid_from) OVER (PARTITION BY currency ORDER BY valid_from) AS valid_to FROM rates_in_force) r
    ON r.currency = t.currency AND business_date >= valid_from AND (valid_to IS NULL OR business_date < valid_to)
GROUP BY 1, 2, 3, 4
