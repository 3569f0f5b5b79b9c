-- uses: rule_failures
SELECT id, name, company_id, amount, status, created_at, paid_at,
       list_filter(failed_rules, lambda rule: rule IN ('amount_unreadable', 'created_at_invalid')) AS reasons
FROM rule_failures
WHERE len(reasons) > 0
