-- uses: crm_api_objects
WITH texts AS (
    SELECT *, list_transform(
        json_extract(record, ['$.name', '$.birth_date', '$.customer_segment', '$.segment', '$.email', '$.contact.email',
                              '$.phone', '$.contact.phone', '$.customer_status', '$.updated_at']),
        lambda v: CASE WHEN json_type(v) = 'VARCHAR' THEN json_extract_string(v, '$') END) AS t,
        json_extract_string(record, '$.customer_id') AS id_text
    FROM crm_api_objects
)
SELECT page_id, CAST(record_number AS INTEGER) AS record_number,
       CASE WHEN json_type(record, '$.customer_id') = 'BIGINT' OR regexp_full_match(id_text, '\d+')
            THEN TRY_CAST(id_text AS BIGINT) END AS customer_id,
       t[1] AS name, CASE WHEN regexp_full_match(t[2], '\d{4}-\d\d-\d\d') THEN TRY_CAST(t[2] AS DATE) END AS birth_date,
       coalesce(t[3], t[4]) AS customer_segment, coalesce(t[5], t[6]) AS email, coalesce(t[7], t[8]) AS phone,
       t[9] AS customer_status,
       CASE WHEN regexp_full_match(t[10], '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d')
            THEN TRY_CAST(t[10] AS TIMESTAMP) END AS updated_at
FROM texts
WHERE customer_id IS NOT NULL
