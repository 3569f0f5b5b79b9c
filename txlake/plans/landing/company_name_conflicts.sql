-- uses: landing_values
SELECT company_id_clean AS company_id, count(DISTINCT name_clean) AS name_count,
       list_sort(list(DISTINCT name_clean)) AS names, count(*) AS record_count
FROM landing_values
WHERE company_id_clean IS NOT NULL AND name_clean IS NOT NULL
GROUP BY company_id_clean
HAVING name_count > 1
