-- uses: rule_failures
SELECT rule_name, count(*) FILTER (list_contains(failed_rules, rule_name)) AS violations,
       count(failed_rules) AS rows_checked, violations / nullif(rows_checked, 0) AS failure_rate
FROM unnest(['amount_out_of_range', 'amount_unreadable', 'company_id_missing', 'created_at_invalid', 'duplicate_row',
             'id_missing', 'name_missing', 'paid_at_invalid', 'status_unexpected']) AS rules(rule_name)
LEFT JOIN rule_failures ON true
GROUP BY rule_name
