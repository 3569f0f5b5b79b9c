-- uses: rule_failures
SELECT created_date, rule_name, count(*) FILTER (list_contains(failed_rules, rule_name)) AS violations,
       count(*) AS rows_checked, violations / rows_checked AS failure_rate, percent / 100 AS rate_limit
FROM rule_failures,
     (VALUES ('id_missing', 2), ('name_missing', 5), ('company_id_missing', 5), ('amount_unreadable', 5),
             ('status_unexpected', 5)) AS limits(rule_name, percent)
GROUP BY created_date, rule_name, percent
HAVING 100 * violations > percent * rows_checked
