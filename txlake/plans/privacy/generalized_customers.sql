-- uses: crm_values
SELECT customer_id,
       CASE WHEN birth_date IS NULL OR birth_date <= DATE '1900-01-01' OR birth_date > DATE '2023-01-01' THEN 'unknown'
            WHEN birth_date > DATE '2005-01-01' THEN 'under_18' WHEN birth_date > DATE '1993-01-01' THEN '18_29'
            WHEN birth_date > DATE '1978-01-01' THEN '30_44' WHEN birth_date > DATE '1963-01-01' THEN '45_59'
            ELSE '60_plus' END AS age_band,
       CASE WHEN regexp_matches(address_text, 'CP \d{5}$') THEN left(right(address_text, 5), 2) END AS zone,
       split_part(email_key, '@', 2) AS email_domain, gender_clean AS gender, segment_clean AS customer_segment
FROM crm_values
WHERE is_current
