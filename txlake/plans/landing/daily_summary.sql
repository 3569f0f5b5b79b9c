-- uses: landing_values
SELECT name_clean AS name, created_date, count(*) AS total_records, count(*) - count(id) AS ids_nulls,
       count(DISTINCT company_id_clean) AS companies_distinct,
       count(*) - count(company_id_clean) AS company_id_invalids,
       count(*) - count(created_date) AS created_at_invalids
FROM landing_values
GROUP BY name_clean, created_date
