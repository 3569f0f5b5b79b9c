WITH changes AS (SELECT DISTINCT *, upper(trim(transaction_status, ' ')) AS status FROM f2_changes),
opened AS (SELECT DISTINCT ON (transaction_id) * FROM changes WHERE op = 'I' ORDER BY transaction_id, change_seq)
SELECT o.transaction_id, o.committed_at AS opened_at,
       CASE WHEN c.op IS NULL THEN 'open' WHEN c.op = 'D' THEN 'deleted' ELSE 'resolved' END AS outcome,
       CASE WHEN c.op <> 'D' THEN c.status END AS new_status, c.committed_at AS resolved_at,
       (epoch_us(c.committed_at) - epoch_us(o.committed_at)) / 1e6 AS wait_seconds
FROM opened o
LEFT JOIN (SELECT * FROM changes WHERE op = 'D' OR status IS DISTINCT FROM 'PE') c
    ON c.transaction_id = o.transaction_id AND c.change_seq > o.change_seq
WHERE o.status = 'PE'
QUALIFY row_number() OVER (PARTITION BY o.transaction_id ORDER BY c.change_seq) = 1
