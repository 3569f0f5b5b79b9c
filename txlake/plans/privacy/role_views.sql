-- uses: crm_values
SELECT role_name, customer_id, customer_segment, customer_status,
       CASE WHEN role_name <> 'data_science' THEN name END AS name,
       CASE WHEN role_name = 'admin' THEN birth_date END AS birth_date,
       CASE WHEN role_name = 'admin' THEN email
            WHEN role_name = 'operations' AND contains(email, '@') THEN '***@' || split_part(email, '@', -1)
            WHEN role_name = 'operations' AND email IS NOT NULL THEN '***' END AS email,
       CASE WHEN role_name = 'admin' THEN phone
            WHEN role_name = 'operations' AND length(phone) >= 8 THEN '***' || right(phone, 4)
            WHEN role_name = 'operations' AND phone IS NOT NULL THEN '***' END AS phone,
       CASE WHEN role_name = 'admin' THEN address END AS address
FROM crm_values, (VALUES ('admin'), ('operations'), ('data_science')) AS roles(role_name)
WHERE is_current
