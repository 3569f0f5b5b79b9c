-- uses: daily_summary
SELECT CAST(row_number() OVER (ORDER BY created_date NULLS FIRST, name NULLS FIRST) AS INTEGER) AS row_position, *
FROM daily_summary
QUALIFY row_position <= 5
