-- uses: landing_values
SELECT *, list_filter([
    CASE WHEN amount_value < 0 OR amount_value > 1000000 THEN 'amount_out_of_range' END,
    CASE WHEN amount_value IS NULL THEN 'amount_unreadable' END,
    CASE WHEN company_id_clean IS NULL THEN 'company_id_missing' END,
    CASE WHEN created_time IS NULL THEN 'created_at_invalid' END,
    CASE WHEN count(*) OVER (PARTITION BY id, name, company_id, amount, status, created_at, paid_at) > 1
         THEN 'duplicate_row' END,
    CASE WHEN id IS NULL THEN 'id_missing' END,
    CASE WHEN name_clean IS NULL THEN 'name_missing' END,
    CASE WHEN paid_text IS NOT NULL AND paid_time IS NULL THEN 'paid_at_invalid' END,
    CASE WHEN coalesce(status, '') NOT IN ('paid', 'pending', 'voided', 'refunded', 'expired')
         THEN 'status_unexpected' END
], lambda rule: rule IS NOT NULL) AS failed_rules
FROM landing_values
