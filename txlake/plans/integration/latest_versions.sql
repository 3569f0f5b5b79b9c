-- uses: f3_current
SELECT f3_current.*, versions, rows_dropped
FROM f3_current
JOIN (SELECT transaction_id, count(DISTINCT updated_at) AS versions, count(*) - 1 AS rows_dropped
      FROM f3_transactions GROUP BY 1) USING (transaction_id)
