WITH usable AS (
    SELECT page_id, fetched_at, CASE WHEN json_valid(body) THEN json_extract(body, '$.data[*]') END AS data
    FROM crm_api_pages WHERE http_status = 200
)
SELECT * FROM (SELECT page_id, fetched_at, generate_subscripts(data, 1) AS record_number, unnest(data) AS record FROM usable)
WHERE json_type(record) = 'OBJECT'
