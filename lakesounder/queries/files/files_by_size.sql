SELECT table_path, run_id, path, size_bytes,
       row_number() OVER (PARTITION BY run_id ORDER BY size_bytes DESC, path, table_path) AS sort_position,
       row_number() OVER (PARTITION BY run_id, table_path ORDER BY size_bytes DESC, path) AS table_position
FROM files
