SELECT customer_id FROM f2_transactions WHERE customer_id IS NOT NULL
GROUP BY 1
HAVING 20 * count(*) <= (SELECT count(*) FROM f2_transactions)
