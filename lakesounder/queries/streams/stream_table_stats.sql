SELECT catalog_name, database_name, table_name, run_id, num_files, size_bytes, size_gb, avg_file_size_mb, partition_flag
FROM saved_stats
