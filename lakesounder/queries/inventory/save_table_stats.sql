SELECT catalog_name, database_name, table_name, run_id, format, location, size_bytes, num_files,
       size_gb, avg_file_size_mb, partition_list AS partition_columns, partition_flag
FROM saved_stats
