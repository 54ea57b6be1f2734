SELECT table_root, coalesce(c.operation, 'UNKNOWN') AS operation, count(DISTINCT version) AS commits,
       count(*) FILTER (action = 'add') AS files_added,
       coalesce(sum(bytes) FILTER (action = 'add'), 0)::BIGINT AS bytes_added,
       count(*) FILTER (action = 'remove') AS files_removed,
       coalesce(sum(bytes) FILTER (action = 'remove'), 0)::BIGINT AS bytes_removed
FROM commits c
LEFT JOIN (
    SELECT f.table_root, f.version, f.action, coalesce(f.size_bytes, earlier.size_bytes) AS bytes
    FROM file_actions f
    ASOF LEFT JOIN (FROM file_actions WHERE action = 'add') earlier
        ON earlier.table_root = f.table_root AND earlier.path = f.path AND f.version > earlier.version
) USING (table_root, version)
GROUP BY ALL
