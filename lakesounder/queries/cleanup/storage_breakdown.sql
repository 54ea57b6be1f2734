SELECT f.table_path,
       CASE WHEN sub_path = '_delta_log' THEN 'log' WHEN action = 'add' THEN 'live' WHEN action = 'remove' THEN 'removed'
            WHEN is_hidden THEN 'hidden' ELSE 'untracked' END AS category,
       f.run_id, count(*) AS file_count, sum(f.size_bytes)::BIGINT AS total_bytes
FROM files f
SEMI JOIN audited_walks USING (table_path, run_id)
LEFT JOIN last_actions_at_walk a ON a.table_path = f.table_path AND a.full_path = f.path
GROUP BY ALL
