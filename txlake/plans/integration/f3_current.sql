SELECT DISTINCT ON (transaction_id) * FROM f3_transactions ORDER BY transaction_id, updated_at DESC
