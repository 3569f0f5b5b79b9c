-- uses: personal_accounts
WITH places AS (SELECT DISTINCT customer_id, branch_id, product_id FROM f2_transactions JOIN personal_accounts USING (customer_id))
SELECT a.customer_id AS customer_a, b.customer_id AS customer_b, count(*) AS shared_places,
       count(DISTINCT branch_id) AS shared_branches
FROM places a JOIN places b USING (branch_id, product_id)
WHERE a.customer_id < b.customer_id
GROUP BY 1, 2
HAVING count(*) >= 2
