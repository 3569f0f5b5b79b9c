-- uses: crm_values
WITH starts AS (
    SELECT * FROM crm_values
    WINDOW w AS (PARTITION BY customer_id ORDER BY extracted_at)
    QUALIFY row_number() OVER w = 1 OR segment_clean IS DISTINCT FROM lag(segment_clean) OVER w
            OR status_clean IS DISTINCT FROM lag(status_clean) OVER w
)
SELECT customer_id, CAST(row_number() OVER w AS INTEGER) AS version, segment_clean AS customer_segment,
       status_clean AS customer_status, extracted_at AS valid_from, lead(extracted_at) OVER w AS valid_to,
       valid_to IS NULL AS is_current
FROM starts
WINDOW w AS (PARTITION BY customer_id ORDER BY extracted_at)
