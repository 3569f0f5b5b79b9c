-- uses: mapping_entries
SELECT split_part(mapping_table, '_', 2) AS kind, source_system, source_value, arg_max(target, mapping_id) AS target
FROM mapping_entries
GROUP BY ALL
