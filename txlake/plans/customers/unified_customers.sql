-- uses: crm_values
WITH RECURSIVE contacts AS (
    SELECT * FROM (SELECT customer_id, unnest(['e' || email_key, 'p' || phone_key]) AS contact FROM crm_values WHERE is_current)
    QUALIFY count(*) OVER (PARTITION BY contact) <= 10
),
links AS (SELECT a.customer_id AS src, b.customer_id AS dst FROM contacts a JOIN contacts b USING (contact)),
reached (customer_id, other) AS (
    SELECT DISTINCT customer_id, customer_id FROM crm_values
    UNION
    SELECT customer_id, dst FROM reached JOIN links ON src = other
)
SELECT customer_id, min(other) AS unified_customer_id, count(*) AS group_size FROM reached GROUP BY 1
