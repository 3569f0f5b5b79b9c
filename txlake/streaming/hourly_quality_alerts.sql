SELECT date_trunc('hour', committed_at) AS hour_start, count(*) AS changes,
       count(*) FILTER (customer_id IS NULL OR product_id IS NULL OR amount IS NULL OR currency IS NULL
                        OR transaction_date IS NULL OR amount < 0) AS invalid_changes,
       invalid_changes / changes AS failure_rate
FROM (SELECT DISTINCT * FROM f2_changes WHERE op <> 'D')
GROUP BY 1
HAVING 10 * invalid_changes > changes
