-- uses: rule_failures
SELECT id, name, company_id, amount, status, created_at, paid_at,
       CASE WHEN list_has_any(failed_rules, ['created_at_invalid', 'amount_unreadable']) THEN 'rejected'
            WHEN list_has_any(failed_rules, ['name_missing', 'company_id_missing', 'amount_out_of_range']) THEN 'review'
            WHEN len(failed_rules) > 0 THEN 'warning'
            ELSE 'valid' END AS verdict,
       failed_rules
FROM rule_failures
