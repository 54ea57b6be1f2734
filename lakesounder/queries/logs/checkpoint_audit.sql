WITH
audited AS (
    SELECT table_root, version
    FROM log_checkpoints JOIN whole_logs USING (table_root) SEMI JOIN commits USING (table_root, version)
    GROUP BY ALL
    HAVING count(DISTINCT shard) = max(shard_count)
),
newest AS (SELECT table_root, max(version) AS checkpoint_version FROM audited GROUP BY ALL),
stored AS (
    SELECT DISTINCT table_root, add_file.path, add_file.size AS stored_bytes
    FROM log_checkpoints JOIN newest USING (table_root)
    WHERE version = checkpoint_version AND add_file IS NOT NULL
),
replayed AS (
    SELECT table_root, path, size_bytes AS logged_bytes
    FROM file_actions JOIN newest USING (table_root)
    WHERE version <= checkpoint_version
    QUALIFY row_number() OVER (PARTITION BY table_root, path ORDER BY version DESC, action) = 1 AND action = 'add'
)
SELECT table_root, checkpoint_version,
       count(*) FILTER (stored_bytes = logged_bytes) AS agreed_files,
       count(logged_bytes) FILTER (stored_bytes IS NULL) AS omitted_files,
       count(stored_bytes) FILTER (logged_bytes IS NULL) AS extra_files,
       count(*) FILTER (stored_bytes <> logged_bytes) AS resized_files
FROM newest LEFT JOIN (FROM stored FULL JOIN replayed USING (table_root, path)) USING (table_root)
GROUP BY ALL
