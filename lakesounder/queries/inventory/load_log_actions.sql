SELECT table_root, version, committed_at, action, full_path, size_bytes, data_change, num_records, operation FROM actions
