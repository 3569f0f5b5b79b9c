-- uses: silver_transactions
WITH ends AS (
    SELECT 'customer:' || global_customer_id AS c, 'product:' || product_id AS p,
           'transaction:' || source_system || ':' || source_transaction_id AS t, CAST(amount AS DECIMAL(38, 2)) AS amount
    FROM silver_transactions
)
SELECT *
FROM (SELECT 'made' AS edge_type, c AS src, t AS dst, CAST(1 AS BIGINT) AS weight, amount FROM ends
      UNION ALL SELECT 'of_product', t, p, 1, amount FROM ends
      UNION ALL SELECT 'bought', c, p, count(*), sum(amount) FROM ends GROUP BY c, p)
WHERE src IS NOT NULL AND dst IS NOT NULL
