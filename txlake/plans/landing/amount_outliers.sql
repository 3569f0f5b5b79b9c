-- uses: landing_values
WITH sorted AS (
    SELECT company_id_clean, list(CAST(amount_value AS DECIMAL(24, 2)) ORDER BY amount_value) AS v, count(*) - 1 AS top
    FROM landing_values WHERE amount_value IS NOT NULL GROUP BY ALL
),
bounds AS (
    SELECT company_id_clean,
           (v[top // 4 + 1] * (4 - top % 4) + v[(top + 3) // 4 + 1] * (top % 4)) * 0.25 AS q1,
           (v[3 * top // 4 + 1] * (4 - 3 * top % 4) + v[(3 * top + 3) // 4 + 1] * (3 * top % 4)) * 0.25 AS q3,
           CAST(q3 + 3 * (q3 - q1) AS DECIMAL(24, 4)) AS upper_bound
    FROM sorted
)
SELECT id, l.company_id_clean AS company_id, amount, created_at,
       CASE WHEN amount_text IS NULL THEN 'missing' WHEN amount_value IS NULL THEN 'unreadable'
            WHEN amount_value < 0 THEN 'negative' WHEN amount_value > upper_bound THEN 'extreme' END AS reason,
       upper_bound
FROM landing_values l LEFT JOIN bounds b ON l.company_id_clean IS NOT DISTINCT FROM b.company_id_clean
WHERE reason IS NOT NULL
