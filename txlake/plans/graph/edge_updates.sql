-- uses: merged_transactions
SELECT customer_id, product_id, count(*) FILTER (is_old) AS old_weight, count(*) FILTER (NOT is_old) AS new_weight,
       CASE WHEN old_weight = 0 THEN 'add' WHEN new_weight = 0 THEN 'remove' ELSE 'update' END AS edge_action
FROM (SELECT customer_id, product_id, true AS is_old FROM f2_transactions
      UNION ALL SELECT customer_id, product_id, false FROM merged_transactions)
WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY 1, 2
HAVING old_weight <> new_weight
