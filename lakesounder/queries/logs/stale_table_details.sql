SELECT run_id, catalog_name, database_name, table_name, d.num_files, d.size_bytes,
       v.version AS log_version, v.num_files AS log_files, v.size_bytes AS log_bytes
FROM described d
JOIN profile_runs USING (run_id)
JOIN version_sizes v ON v.table_root = rtrim(location, '/') AND v.committed_at <= started_at
WHERE format = 'delta'
QUALIFY v.version = max(v.version) OVER (PARTITION BY run_id, catalog_name, database_name, table_name)
    AND (d.num_files IS DISTINCT FROM v.num_files OR d.size_bytes IS DISTINCT FROM v.size_bytes)
