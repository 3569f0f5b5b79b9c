-- uses: crm_api_records, crm_api_objects
WITH patterns AS (SELECT '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$' AS padding, '[\s\x0B\x{85}\p{Z}]+' AS spaces),
winners AS (
    SELECT DISTINCT ON (customer_id) *
    FROM (SELECT *, 'export' AS origin, extracted_at AS as_of FROM crm_customers
          UNION ALL BY NAME
          SELECT r.*, 'api' AS origin, coalesce(updated_at, fetched_at) AS as_of, fetched_at AS extracted_at,
                 CASE WHEN json_type(record, '$.gender') = 'VARCHAR' THEN record ->> '$.gender' END AS gender,
                 CASE WHEN json_type(record, '$.address') = 'VARCHAR' THEN record ->> '$.address' END AS address
          FROM crm_api_records r JOIN crm_api_objects USING (page_id, record_number))
    ORDER BY customer_id, as_of DESC, origin, page_id DESC, record_number DESC
), stripped AS (
    SELECT customer_id, birth_date, phone, origin, as_of, extracted_at, spaces,
           nullif(regexp_replace(COLUMNS('^(name|gender|customer_segment|email|address|customer_status)$'), padding, '', 'g'), '')
    FROM winners, patterns
)
SELECT customer_id, upper(regexp_replace(name, spaces, ' ', 'g')) AS name,
       CASE WHEN birth_date > DATE '1900-01-01' AND birth_date <= CAST(extracted_at AS DATE) THEN birth_date END AS birth_date,
       upper(gender) AS gender, lower(customer_segment) AS customer_segment,
       CASE WHEN regexp_full_match(email, '[^@]+@[^@]+') AND NOT regexp_matches(email, spaces) THEN lower(email) END AS email,
       nullif(regexp_extract(regexp_replace(phone, '\D', '', 'g'), '\d{10}$'), '') AS phone,
       regexp_replace(address, spaces, ' ', 'g') AS address, lower(customer_status) AS customer_status, origin, as_of
FROM stripped
