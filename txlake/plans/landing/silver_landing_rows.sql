-- uses: landing_values
SELECT id, id IS NULL AS id_is_null, name_clean AS name, company_id_clean AS company_id, amount_value AS amount,
       status_clean AS status, created_time AS created_at, created_date
FROM landing_values
WHERE amount_value IS NOT NULL AND created_time IS NOT NULL
