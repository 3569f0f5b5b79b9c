-- uses: customer_links
WITH RECURSIVE edges AS (
    SELECT customer_a AS src, customer_b AS dst FROM customer_links UNION ALL SELECT customer_b, customer_a FROM customer_links
),
reached (root, customer_id) AS (
    SELECT customer_id, customer_id FROM personal_accounts WHERE customer_id NOT IN (SELECT customer_b FROM customer_links)
    UNION
    SELECT root, dst FROM reached JOIN edges ON src = customer_id
)
SELECT customer_id, min(root) AS component_id, count(*) OVER (PARTITION BY min(root)) AS component_size,
       (SELECT count(*) FROM edges WHERE src = customer_id) AS degree
FROM reached
GROUP BY customer_id
