-- uses: purchase_counts
WITH baskets AS (SELECT count(DISTINCT customer_id) AS n FROM purchase_counts),
singles AS (
    SELECT product_id AS x, count(*) AS customers FROM purchase_counts, baskets
    GROUP BY x, n HAVING customers >= 3 AND 500 * customers >= n
),
held AS (SELECT customer_id, x FROM purchase_counts JOIN singles ON x = product_id),
held_pairs AS (
    SELECT customer_id, a.x AS x, b.x AS y, count(*) OVER (PARTITION BY a.x, b.x) AS pair_customers
    FROM held a JOIN held b USING (customer_id), baskets WHERE a.x < b.x
    QUALIFY pair_customers >= 3 AND 500 * pair_customers >= n
),
rules AS (
    SELECT [a.x] AS antecedent, b.x AS consequent, count(*) AS customers, singles.customers AS with_antecedent
    FROM held a JOIN held b USING (customer_id) JOIN singles ON singles.x = a.x
    WHERE a.x <> b.x GROUP BY a.x, b.x, singles.customers
    UNION ALL
    SELECT [p.x, p.y], c.x, count(*), pair_customers
    FROM held_pairs p JOIN held c USING (customer_id)
    WHERE c.x NOT IN (p.x, p.y) GROUP BY p.x, p.y, c.x, pair_customers
)
SELECT antecedent, consequent, rules.customers, rules.customers / with_antecedent AS confidence,
       confidence / (singles.customers / n) AS lift
FROM rules JOIN singles ON x = consequent, baskets
WHERE rules.customers >= 3 AND 500 * rules.customers >= n AND confidence >= 0.5
