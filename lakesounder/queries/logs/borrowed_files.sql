SELECT b.table_root, owner.table_root AS owner_root, count(*) AS file_count, sum(b.size_bytes)::BIGINT AS size_bytes,
       count(*) FILTER (owner.action IS DISTINCT FROM 'add') AS unprotected_files,
       coalesce(sum(b.size_bytes) FILTER (owner.action IS DISTINCT FROM 'add'), 0)::BIGINT AS unprotected_bytes
FROM live_files b
LEFT JOIN (
    FROM file_actions
    WHERE starts_with(full_path, table_root || '/')
    QUALIFY row_number() OVER (PARTITION BY full_path ORDER BY table_root DESC, version DESC, action) = 1
) owner USING (full_path)
WHERE NOT starts_with(b.full_path, b.table_root || '/')
GROUP BY ALL
