-- uses: landing_values
SELECT id, name, company_id, amount, status, created_at, paid_at, name_clean, company_id_clean,
       created_time AS created_at_datetime, created_date,
       id IS NULL AS id_is_null, name_clean IS NULL AS name_is_invalid,
       company_id_clean IS NULL AS company_id_is_invalid, created_time IS NULL AS created_at_is_invalid
FROM landing_values
