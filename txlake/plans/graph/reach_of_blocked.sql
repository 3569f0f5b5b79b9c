-- uses: purchase_counts, blocked_accounts
WITH RECURSIVE edges AS (
    SELECT 'c' || customer_id AS src, 'p' || product_id AS dst FROM purchase_counts
    UNION ALL SELECT 'p' || product_id, 'c' || customer_id FROM purchase_counts
),
walks (vertex, hops, seed) AS (
    SELECT 'c' || customer_id, 0, customer_id FROM blocked_accounts SEMI JOIN purchase_counts USING (customer_id)
    UNION ALL
    SELECT dst, hops + 1, min(seed) FROM walks JOIN edges ON src = vertex WHERE hops < 4 GROUP BY 1, 2
)
SELECT DISTINCT ON (vertex) CASE WHEN vertex[1] = 'c' THEN 'customer' ELSE 'product' END AS vertex_type,
       vertex[2:] AS vertex_id, hops, seed AS nearest_seed
FROM walks
ORDER BY vertex, hops
