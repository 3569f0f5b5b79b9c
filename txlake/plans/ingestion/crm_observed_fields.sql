-- uses: crm_api_objects
WITH expected AS (
    SELECT ['customer_id', 'name', 'birth_date', 'gender', 'customer_segment', 'email', 'phone', 'address',
            'customer_status', 'created_at', 'updated_at'] AS fields
),
typed AS (
    SELECT fetched_at, field_name, list_contains(fields, field_name) AS is_expected,
           CASE coalesce(json_type(record, '/' || replace(replace(field_name, '~', '~0'), '/', '~1')), 'absent')
               WHEN 'absent' THEN 'absent' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
               WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type
    FROM (SELECT *, unnest(list_distinct(json_keys(record) || fields)) AS field_name FROM crm_api_objects, expected)
)
SELECT field_name, json_type, count(*) AS records, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       CASE WHEN NOT is_expected THEN 'added' WHEN json_type = 'absent' THEN 'missing'
            WHEN json_type IN ('null', CASE WHEN field_name = 'customer_id' THEN 'number' ELSE 'string' END) THEN 'expected'
            ELSE 'retyped' END AS finding
FROM typed
GROUP BY field_name, json_type, is_expected
