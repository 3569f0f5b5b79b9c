-- uses: landing_values
SELECT count(*) AS total_records, count(*) - count(id) AS ids_null, count(*) - count(name_clean) AS names_blank,
       count(*) - count(company_id_clean) AS company_ids_blank, count(*) - count(created_time) AS created_at_invalid
FROM landing_values
