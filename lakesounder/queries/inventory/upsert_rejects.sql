SELECT id, run_id, catalog_name, database_name, table_name, location, num_files, size_bytes,
       CASE WHEN id IS NULL THEN 'null_key' ELSE 'conflicting_key' END AS reason
FROM described
QUALIFY id IS NULL OR count(*) OVER (PARTITION BY run_id, id) > 1
