SELECT table_root, version, v.committed_at, v.operation,
       count(*) FILTER (action = 'add') AS files_added, count(*) FILTER (action = 'remove') AS files_removed,
       v.num_files, v.size_bytes
FROM version_sizes v LEFT JOIN file_actions USING (table_root, version)
GROUP BY ALL
