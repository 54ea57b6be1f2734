SELECT table_root, min(version) AS first_version, max(version) AS last_version, count(DISTINCT version) AS commit_count,
       max(version) - min(version) + 1 - count(DISTINCT version) AS missing_versions,
       count(*) FILTER (action = 'malformed') AS malformed_lines,
       checkpoint_version, coalesce(broken, 0) AS broken_checkpoints,
       count(DISTINCT version) FILTER (checkpoint_version IS NULL OR version > checkpoint_version) AS commits_to_replay
FROM actions
LEFT JOIN (
    SELECT table_root, max(version) FILTER (complete) AS checkpoint_version, count(*) FILTER (NOT complete) AS broken
    FROM (SELECT table_root, version, count(DISTINCT shard) = max(shard_count) AS complete FROM log_checkpoints GROUP BY ALL)
    GROUP BY ALL
) USING (table_root)
GROUP BY ALL
