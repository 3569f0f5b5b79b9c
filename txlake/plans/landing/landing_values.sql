-- The landing rows with each value read the way the jobs read it.
WITH patterns AS (
    SELECT '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$' AS padding,
           '[\s\x0B\x{85}\p{Z}]+' AS spaces,
           '(\d{4}-\d\d?-\d\d?|\d{4}/\d\d?/\d\d?)([T ]([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?)?' AS year_first
),
stripped AS (
    SELECT landing_transactions.*, year_first,
           nullif(upper(trim(regexp_replace(name, spaces, ' ', 'g'), ' ')), '') AS name_clean,
           nullif(regexp_replace(company_id, padding, '', 'g'), '') AS company_id_clean,
           nullif(lower(regexp_replace(status, padding, '', 'g')), '') AS status_clean,
           nullif(regexp_replace(amount, padding, '', 'g'), '') AS amount_text,
           nullif(regexp_replace(created_at, padding, '', 'g'), '') AS created_text,
           nullif(regexp_replace(paid_at, padding, '', 'g'), '') AS paid_text
    FROM landing_transactions, patterns
)
SELECT *,
       CASE WHEN regexp_full_match(amount_text, '-?\d{1,16}(\.\d\d?)?')
            THEN CAST(amount_text AS DECIMAL(18, 2)) END AS amount_value,
       CASE WHEN regexp_full_match(created_at, year_first)
            THEN TRY_CAST(replace(created_at, '/', '-') AS TIMESTAMP) END AS created_time,
       CASE WHEN regexp_full_match(paid_at, year_first)
            THEN TRY_CAST(replace(paid_at, '/', '-') AS TIMESTAMP) END AS paid_time,
       CAST(created_time AS DATE) AS created_date
FROM stripped
