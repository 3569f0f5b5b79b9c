WITH entries AS (
    SELECT transaction_id, NULL AS change_seq, 'S' AS op, customer_id, amount, transaction_status, updated_at AS valid_from
    FROM f2_transactions
    UNION
    SELECT transaction_id, change_seq, op, customer_id, amount, transaction_status, committed_at FROM f2_changes
)
SELECT transaction_id, CAST(count(*) FILTER (op <> 'D') OVER later AS INTEGER) AS version, change_seq, customer_id,
       amount, transaction_status, valid_from, lead(valid_from) OVER later AS valid_to, valid_to IS NULL AS is_current
FROM entries
WINDOW later AS (PARTITION BY transaction_id ORDER BY change_seq NULLS FIRST)
QUALIFY op <> 'D'
