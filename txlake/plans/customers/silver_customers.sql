-- uses: crm_values
SELECT customer_id, name_clean AS name,
       CASE WHEN birth_date > DATE '1900-01-01' AND birth_date <= CAST(extracted_at AS DATE) THEN birth_date END AS birth_date,
       gender_clean AS gender, segment_clean AS customer_segment, email_key AS email, phone_key AS phone,
       address_clean AS address, status_clean AS customer_status, created_at, updated_at
FROM crm_values
WHERE is_current
