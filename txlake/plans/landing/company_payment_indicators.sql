-- uses: landing_values
WITH dated AS (
    SELECT *, status_clean = 'paid' AS paid,
           CASE WHEN regexp_full_match(created_text, year_first)
                THEN CAST(TRY_CAST(replace(created_text, '/', '-') AS TIMESTAMP) AS DATE) END AS created_on,
           CASE WHEN regexp_full_match(paid_text, year_first)
                THEN CAST(TRY_CAST(replace(paid_text, '/', '-') AS TIMESTAMP) AS DATE) END AS paid_on
    FROM landing_values
)
SELECT company_id_clean AS company_id, CAST(date_trunc('month', created_on) AS DATE) AS month_start,
       count(*) AS records, count(*) FILTER (paid) AS paid_records,
       coalesce(sum(amount_value) FILTER (paid), 0) AS paid_amount,
       avg(paid_on - created_on) FILTER (paid AND paid_on >= created_on) AS mean_days_to_pay,
       count(*) FILTER (paid AND paid_on < created_on) AS paid_before_created
FROM dated
GROUP BY company_id_clean, month_start
