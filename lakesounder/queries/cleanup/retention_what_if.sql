WITH removed AS (
    SELECT table_root, path,
           arg_max(size_bytes, version) FILTER (action = 'add') AS bytes,
           arg_max(committed_at, version) FILTER (action = 'remove') AS removed_at
    FROM file_actions JOIN whole_logs USING (table_root) ANTI JOIN live_files USING (table_root, path)
    GROUP BY ALL
    HAVING bool_or(action = 'add')
)
SELECT table_root, retention_days,
       count(*) FILTER (expired) AS expired_files, coalesce(sum(bytes) FILTER (expired), 0)::BIGINT AS expired_bytes,
       count(*) FILTER (NOT expired) AS kept_files, coalesce(sum(bytes) FILTER (NOT expired), 0)::BIGINT AS kept_bytes
FROM (
    SELECT *, removed_at <= (SELECT max(committed_at) FROM log_lines) - to_hours(24 * retention_days) AS expired
    FROM (SELECT *, unnest([0, 1, 7, 30, 90]) AS retention_days FROM removed)
)
GROUP BY ALL
