SELECT d.run_id, catalog_name, database_name, table_name, format, location,
       size_gb AS table_size_gb, num_files AS table_file_count, total_size_gb, total_file_count
FROM described d JOIN footprints f ON f.run_id = d.run_id AND table_path = location
