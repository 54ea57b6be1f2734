SELECT *,
       ((200 * total_bytes::HUGEINT + 1048576::HUGEINT * total_files) // nullif(2097152::HUGEINT * total_files, 0)) / 100
           AS avg_file_size_mb
FROM (
    SELECT run_id, level, catalog_name, database_name,
           count(*) AS table_count,
           count(*) FILTER (format = 'delta') AS delta_tables,
           count(*) FILTER (partition_flag = 1) AS partitioned_tables,
           count(*) FILTER (size_bytes IS NULL OR num_files IS NULL) AS unsized_tables,
           coalesce(sum(num_files) FILTER (size_bytes IS NOT NULL), 0)::BIGINT AS total_files,
           coalesce(sum(size_bytes) FILTER (num_files IS NOT NULL), 0)::BIGINT AS total_bytes
    FROM (
        SELECT *, 'database' AS level FROM described
        UNION ALL SELECT * REPLACE ('*' AS database_name), 'catalog' FROM described
        UNION ALL SELECT * REPLACE ('*' AS catalog_name, '*' AS database_name), 'lake' FROM described
    )
    GROUP BY ALL
)
