-- uses: crm_values, f2_customers_in_force
SELECT transaction_id, global_customer_id, extracted_at AS known_at, segment_clean AS segment_then,
       status_clean AS status_then
FROM f2_transactions t
LEFT JOIN f2_customers_in_force ON source_customer_id = t.customer_id
LEFT JOIN crm_values c
    ON c.customer_id = global_customer_id AND CAST(extracted_at AS DATE) <= CAST(transaction_date AS DATE)
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY extracted_at DESC) = 1
