-- uses: purchase_counts
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS buyers FROM purchase_counts)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS shared_customers, a.buyers AS customers_a,
       b.buyers AS customers_b, count(*) / (a.buyers + b.buyers - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.customer_id = b.customer_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.buyers, b.buyers
HAVING count(*) >= 2
