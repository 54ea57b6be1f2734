SELECT d.run_id, catalog_name, database_name, table_name, format,
       count(f.path) AS num_files,
       coalesce(sum(f.size_bytes), 0)::BIGINT AS size_bytes,
       ((200 * sum(f.size_bytes) + 1048576 * count(f.path)) // nullif(2097152 * count(f.path), 0)) / 100
           AS avg_file_size_mb,
       epoch_ms(max(f.modification_time)) AT TIME ZONE 'UTC' AS last_modified
FROM described d
SEMI JOIN entries e ON e.run_id = d.run_id AND e.table_path = d.location
LEFT JOIN (FROM files WHERE NOT is_hidden) f ON f.run_id = d.run_id AND f.table_path = d.location
WHERE format <> 'delta'
GROUP BY ALL
