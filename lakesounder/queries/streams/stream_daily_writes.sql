SELECT table_root, (c.committed_at AT TIME ZONE 'UTC')::DATE AS commit_date, count(DISTINCT version) AS commits,
       count(*) FILTER (action = 'add') AS files_added,
       coalesce(sum(size_bytes) FILTER (action = 'add'), 0)::BIGINT AS bytes_added,
       coalesce(sum(size_bytes) FILTER (action = 'add' AND NOT data_change), 0)::BIGINT AS rewritten_bytes,
       count(*) FILTER (action = 'remove') AS files_removed
FROM commits c LEFT JOIN file_actions USING (table_root, version)
GROUP BY ALL
