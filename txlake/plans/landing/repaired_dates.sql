-- uses: landing_values
WITH texts AS (SELECT DISTINCT unnest([created_text, paid_text]) AS written, year_first FROM landing_values),
readings AS (
    SELECT written,
           CASE WHEN regexp_full_match(regexp_replace(written, '(:[\d.]+)Z$', '\1'), year_first)
                THEN TRY_CAST(replace(regexp_extract(written, '^[\d/-]+'), '/', '-') AS DATE) END AS as_year_first,
           CASE WHEN regexp_full_match(written, '\d{8}') THEN try_strptime(written, '%Y%m%d') END AS as_compact,
           CASE WHEN regexp_full_match(written, '\d\d/\d\d/\d{4}|\d\d-\d\d-\d{4}')
                THEN try_strptime(written, ['%d/%m/%Y', '%d-%m-%Y']) END AS as_day_first,
           CAST(coalesce(as_year_first, as_compact, as_day_first) AS DATE) AS day,
           CASE WHEN as_year_first IS NOT NULL THEN 'year_first' WHEN as_compact IS NOT NULL THEN 'compact'
                WHEN as_day_first IS NOT NULL THEN 'day_first' ELSE 'unreadable' END AS form
    FROM texts
)
SELECT id, created_at, paid_at, c.day AS created_date, coalesce(c.form, 'missing') AS created_format,
       p.day AS paid_date, coalesce(p.form, 'missing') AS paid_format
FROM landing_values
LEFT JOIN readings c ON c.written = created_text
LEFT JOIN readings p ON p.written = paid_text
