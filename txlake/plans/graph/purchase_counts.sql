SELECT customer_id, product_id, count(*) AS weight
FROM f2_transactions
WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY 1, 2
