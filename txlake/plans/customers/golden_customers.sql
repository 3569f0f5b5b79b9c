-- uses: unified_customers
SELECT unified_customer_id, list(customer_id ORDER BY customer_id) AS member_ids,
       first(name ORDER BY freshness) FILTER (name_text IS NOT NULL) AS name,
       first(birth_date ORDER BY freshness) FILTER (birth_date IS NOT NULL) AS birth_date,
       first(email ORDER BY freshness) FILTER (email_text IS NOT NULL) AS email,
       first(phone ORDER BY freshness) FILTER (phone_text IS NOT NULL) AS phone,
       first(customer_segment ORDER BY freshness) FILTER (segment_clean IS NOT NULL) AS customer_segment,
       min(created_at) AS first_created_at, count(*) FILTER (status_clean = 'blocked') > 0 AS any_blocked
FROM (SELECT *, row_number() OVER (ORDER BY extracted_at DESC, customer_id DESC) AS freshness FROM crm_values WHERE is_current)
JOIN unified_customers USING (customer_id)
GROUP BY 1
