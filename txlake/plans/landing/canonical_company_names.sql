-- uses: landing_values
WITH commonest AS (
    SELECT company_id_clean, name_clean AS commonest FROM landing_values WHERE name_clean IS NOT NULL
    GROUP BY company_id_clean, name_clean
    QUALIFY row_number() OVER (PARTITION BY company_id_clean ORDER BY count(*) DESC, name_clean) = 1
)
SELECT id, name, company_id, created_at,
       CASE WHEN company_id_clean IS NULL THEN name_clean ELSE commonest END AS canonical_name,
       canonical_name IS DISTINCT FROM name_clean AS changed
FROM landing_values LEFT JOIN commonest USING (company_id_clean)
