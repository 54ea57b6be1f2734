SELECT table_root, min(c.committed_at) AS first_commit_at, max(c.committed_at) AS last_commit_at,
       count(DISTINCT version) AS commits, count(path) AS files_added, coalesce(sum(size_bytes), 0)::BIGINT AS bytes_added
FROM (
    SELECT *, count(*) FILTER (pause > 1800e6) OVER (PARTITION BY table_root ORDER BY committed_at) AS session
    FROM (
        SELECT *, epoch_us(committed_at) - lag(epoch_us(committed_at)) OVER (PARTITION BY table_root ORDER BY committed_at)
                      AS pause
        FROM commits
    )
) c
LEFT JOIN (FROM file_actions WHERE action = 'add') USING (table_root, version)
GROUP BY table_root, session
