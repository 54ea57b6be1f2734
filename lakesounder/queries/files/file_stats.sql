SELECT table_path, run_id, path, size_bytes, sub_path, in_partition::INT AS partition_dir,
       (sub_path = '_delta_log')::INT AS delta_log_dir, in_strict_partition::INT AS strict_partition_dir
FROM files
