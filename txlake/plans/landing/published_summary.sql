-- uses: daily_summary
SELECT name, created_date, total_records, ids_nulls, companies_distinct FROM daily_summary
