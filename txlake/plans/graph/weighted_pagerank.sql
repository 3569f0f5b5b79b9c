-- uses: purchase_counts
WITH RECURSIVE edges AS (
    SELECT *, weight / sum(weight) OVER (PARTITION BY src) AS share, count(DISTINCT src) OVER () AS n
    FROM (SELECT 'c' || customer_id AS src, 'p' || product_id AS dst, weight FROM purchase_counts
          UNION ALL SELECT 'p' || product_id, 'c' || customer_id, weight FROM purchase_counts)
),
scores (vertex, iteration, degree, score) AS (
    SELECT src, 0, count(*), 1 / n FROM edges GROUP BY src, n
    UNION ALL
    SELECT dst, iteration + 1, count(*), 0.15 / n + 0.85 * sum(score * share)
    FROM scores JOIN edges ON src = vertex WHERE iteration < 20 GROUP BY dst, iteration, n
)
SELECT CASE WHEN vertex[1] = 'c' THEN 'customer' ELSE 'product' END AS vertex_type, vertex[2:] AS vertex_id, degree, score
FROM scores
WHERE iteration = 20
