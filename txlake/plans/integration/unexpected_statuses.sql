WITH written AS (
    SELECT *, count(*) OVER (PARTITION BY source_system) AS all_records
    FROM (SELECT 'LANDING' AS source_system, status AS source_status FROM landing_transactions
          UNION ALL SELECT 'F2', transaction_status FROM f2_transactions
          UNION ALL SELECT 'F3', transaction_status FROM f3_transactions)
)
SELECT source_system, source_status, count(*) AS records, count(*) / all_records AS share
FROM written w
WHERE NOT EXISTS (SELECT 1 FROM dim_status_catalog c WHERE c.source_system = w.source_system
                  AND upper(trim(c.source_status, ' ')) = upper(trim(w.source_status, ' ')))
GROUP BY source_system, source_status, all_records
