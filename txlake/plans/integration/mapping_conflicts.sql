-- uses: mapping_entries
SELECT mapping_table, source_system, source_value, count(*) AS mappings, count(DISTINCT target) AS distinct_targets,
       distinct_targets > 1 AS conflicting, arg_max(target, mapping_id) AS winning_target
FROM mapping_entries
GROUP BY 1, 2, 3
HAVING mappings > 1
