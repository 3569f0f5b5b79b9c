SELECT *, max(updated_at) OVER () AS next_mark
FROM f2_transactions
WHERE updated_at > TIMESTAMP '2022-11-01' AND updated_at <= TIMESTAMP '2022-12-01'
