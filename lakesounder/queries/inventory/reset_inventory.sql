SELECT catalog_name, database_name, table_name, run_id, location, num_files, size_bytes
FROM described
WHERE run_id = (SELECT max(run_id) FROM table_details)
