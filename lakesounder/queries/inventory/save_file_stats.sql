SELECT path, run_id, table_path, size_bytes, sub_path, in_partition::INT AS partition_dir,
       (sub_path = '_delta_log')::INT AS delta_log_dir
FROM saved_files
