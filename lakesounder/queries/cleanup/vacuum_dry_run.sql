SELECT f.table_path, f.path, f.size_bytes,
       CASE WHEN removed_at IS NULL THEN 'untracked' ELSE 'removed' END AS reason,
       coalesce(removed_at, CASE WHEN modification_time > 0 THEN epoch_ms(modification_time) AT TIME ZONE 'UTC' END) AS since
FROM newest_data_files f
JOIN audited_walks w USING (table_path, run_id)
LEFT JOIN (
    SELECT table_root, full_path, arg_max(committed_at, version) AS removed_at
    FROM file_actions
    WHERE action = 'remove'
    GROUP BY ALL
) r ON r.table_root = w.table_root AND r.full_path = f.path
WHERE f.path NOT IN (SELECT full_path FROM live_files) AND since < started_at - INTERVAL 168 HOURS
