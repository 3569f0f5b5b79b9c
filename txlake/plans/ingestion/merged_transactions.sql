SELECT * EXCLUDE (op)
FROM (SELECT *, NULL AS last_change_seq, 'S' AS op FROM f2_transactions
      UNION ALL BY NAME
      SELECT * EXCLUDE (change_seq, committed_at, captured_at), change_seq AS last_change_seq FROM f2_changes)
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY last_change_seq DESC NULLS LAST) = 1 AND op <> 'D'
