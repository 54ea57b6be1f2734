SELECT run_id, catalog_name, database_name, table_name, declared_levels,
       count(*) AS data_files,
       count(DISTINCT segments[1:declared_levels]) FILTER (fits AND declared_levels > 0) AS leaf_partitions,
       count(*) FILTER (NOT fits) AS misplaced_files,
       coalesce(sum(size_bytes) FILTER (NOT fits), 0)::BIGINT AS misplaced_bytes,
       min(relative_path) FILTER (NOT fits) AS first_misplaced
FROM (
    SELECT f.*, catalog_name, database_name, table_name,
           coalesce(len(partition_columns), 0)::INT AS declared_levels,
           len(segments) = declared_levels + 1 AND len(list_filter(
               coalesce(partition_columns, []), lambda key, place: NOT starts_with(segments[place], key || '='))) = 0 AS fits
    FROM described d JOIN files f ON f.run_id = d.run_id AND table_path = location
    WHERE NOT is_hidden
)
GROUP BY ALL
