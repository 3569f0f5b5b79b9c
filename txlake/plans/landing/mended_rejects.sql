-- uses: rule_failures
WITH attempts AS (
    SELECT *,
           CASE WHEN regexp_full_match(regexp_replace(created_text, '(:[\d.]+)Z$', '\1'), year_first)
                THEN replace(rtrim(created_text, 'Z'), '/', '-')
                WHEN regexp_full_match(created_text, '\d{8}')
                THEN strftime(try_strptime(created_text, '%Y%m%d'), '%Y-%m-%d')
                WHEN regexp_full_match(created_text, '\d\d/\d\d/\d{4}|\d\d-\d\d-\d{4}')
                THEN strftime(try_strptime(created_text, ['%d/%m/%Y', '%d-%m-%Y']), '%Y-%m-%d') END AS date_attempt,
           CASE WHEN regexp_full_match(amount_text, '-?\$?\d+,\d\d?')
                THEN replace(replace(amount_text, '$', ''), ',', '.')
                WHEN regexp_full_match(amount_text, '-?\$?(\d+(\.\d\d?)?|\d{1,3}(,\d{3})+\.\d\d?)')
                THEN replace(replace(amount_text, '$', ''), ',', '') END AS amount_attempt,
           CASE WHEN created_time IS NOT NULL THEN created_at
                WHEN TRY_CAST(date_attempt AS TIMESTAMP) IS NOT NULL THEN date_attempt END AS good_date,
           CASE WHEN amount_value IS NOT NULL THEN amount
                WHEN regexp_full_match(amount_attempt, '-?\d{1,16}(\.\d\d?)?') THEN amount_attempt END AS good_amount
    FROM rule_failures
    WHERE created_time IS NULL OR amount_value IS NULL
)
SELECT id, name, company_id, coalesce(good_amount, amount) AS amount, status,
       coalesce(good_date, created_at) AS created_at, paid_at,
       list_filter(failed_rules, lambda rule: rule IN ('amount_unreadable', 'created_at_invalid')) AS reasons,
       attempts.created_at AS original_created_at, attempts.amount AS original_amount,
       good_date IS NOT NULL AND good_amount IS NOT NULL AS acceptable
FROM attempts
