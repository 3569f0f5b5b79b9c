WITH cells AS (
    SELECT 'crm_customers' AS source_table, 'json' AS file_format, *
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM crm_customers) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'f3_transactions', 'csv', *
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM f3_transactions) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'f2_transactions', 'parquet', *
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM f2_transactions) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT source_table, cells.column_name, file_format, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count,
       CASE WHEN data_type = 'VARCHAR' THEN CAST(coalesce(sum(length(value)), 0) AS BIGINT) END AS total_length
FROM cells JOIN information_schema.columns c ON c.table_name = source_table AND c.column_name = cells.column_name
GROUP BY source_table, cells.column_name, file_format, data_type
