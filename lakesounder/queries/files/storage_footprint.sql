SELECT table_path, run_id, total_file_count, total_size_bytes, total_size_gb FROM footprints
