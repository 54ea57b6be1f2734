SELECT id, run_id, catalog_name, database_name, table_name, location, num_files, size_bytes
FROM (FROM described WHERE id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY run_id, id) = 1)
QUALIFY run_id = max(run_id) OVER (PARTITION BY id)
