-- Each distinct export row with its text stripped, and whether it is the customer's current one.
WITH patterns AS (SELECT '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$' AS padding, '[\s\x0B\x{85}\p{Z}]+' AS spaces)
SELECT c.*, extracted_at = max(extracted_at) OVER (PARTITION BY customer_id) AS is_current,
       nullif(regexp_replace(name, padding, '', 'g'), '') AS name_text,
       nullif(regexp_replace(address, padding, '', 'g'), '') AS address_text,
       nullif(regexp_replace(phone, padding, '', 'g'), '') AS phone_text,
       nullif(lower(regexp_replace(email, padding, '', 'g')), '') AS email_text,
       upper(regexp_replace(name_text, spaces, ' ', 'g')) AS name_clean,
       regexp_replace(address_text, spaces, ' ', 'g') AS address_clean,
       nullif(upper(regexp_replace(gender, padding, '', 'g')), '') AS gender_clean,
       nullif(lower(regexp_replace(customer_segment, padding, '', 'g')), '') AS segment_clean,
       nullif(lower(regexp_replace(customer_status, padding, '', 'g')), '') AS status_clean,
       CASE WHEN regexp_full_match(email_text, '[^@]+@[^@]+') AND NOT regexp_matches(email_text, spaces)
            THEN email_text END AS email_key,
       nullif(right(regexp_replace(phone, '\D', '', 'g'), 10), '') AS phone_digits,
       CASE WHEN length(phone_digits) = 10 THEN phone_digits END AS phone_key
FROM (SELECT DISTINCT * FROM crm_customers) c, patterns
