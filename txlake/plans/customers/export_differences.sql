WITH compared AS (
    SELECT customer_id, extracted_at, lag(extracted_at) OVER w AS previous_extracted_at, list_filter([
        CASE WHEN address IS DISTINCT FROM lag(address) OVER w THEN 'address' END,
        CASE WHEN birth_date IS DISTINCT FROM lag(birth_date) OVER w THEN 'birth_date' END,
        CASE WHEN customer_segment IS DISTINCT FROM lag(customer_segment) OVER w THEN 'customer_segment' END,
        CASE WHEN customer_status IS DISTINCT FROM lag(customer_status) OVER w THEN 'customer_status' END,
        CASE WHEN email IS DISTINCT FROM lag(email) OVER w THEN 'email' END,
        CASE WHEN gender IS DISTINCT FROM lag(gender) OVER w THEN 'gender' END,
        CASE WHEN name IS DISTINCT FROM lag(name) OVER w THEN 'name' END,
        CASE WHEN phone IS DISTINCT FROM lag(phone) OVER w THEN 'phone' END
    ], lambda c: c IS NOT NULL) AS differing
    FROM (SELECT DISTINCT * FROM crm_customers)
    WINDOW w AS (PARTITION BY customer_id ORDER BY extracted_at)
)
SELECT customer_id, extracted_at, CASE WHEN previous_extracted_at IS NULL THEN 'new' ELSE 'changed' END AS change_type,
       CASE WHEN previous_extracted_at IS NULL THEN [] ELSE differing END AS changed_columns, previous_extracted_at
FROM compared
WHERE previous_extracted_at IS NULL OR len(differing) > 0
