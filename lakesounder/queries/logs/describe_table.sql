WITH
complete AS (SELECT table_root, version FROM log_checkpoints GROUP BY ALL HAVING count(DISTINCT shard) = max(shard_count)),
tables AS (
    SELECT table_root, coalesce(checkpoint_version, -1) AS start, greatest(checkpoint_version, last_version) AS latest
    FROM (SELECT table_root FROM log_lines UNION SELECT table_root FROM log_checkpoints)
    LEFT JOIN (SELECT table_root, max(version) AS checkpoint_version FROM complete GROUP BY ALL) USING (table_root)
    LEFT JOIN (SELECT table_root, max(version) AS last_version FROM log_lines GROUP BY ALL) USING (table_root)
),
applied AS (
    SELECT table_root, version, version AS commit_version, action, path, size_bytes,
           CASE WHEN action = 'metaData' THEN {
               id: document ->> '$.metaData.id',
               description: document ->> '$.metaData.description',
               partition_columns: json_extract(document, '$.metaData.partitionColumns')::VARCHAR[],
               configuration: NULL::VARCHAR,
               created_time: (document ->> '$.metaData.createdTime')::BIGINT} END AS meta_data,
           CASE WHEN action = 'protocol' THEN {
               min_reader_version: (document ->> '$.protocol.minReaderVersion')::INT,
               min_writer_version: (document ->> '$.protocol.minWriterVersion')::INT} END AS protocol
    FROM actions JOIN tables USING (table_root)
    WHERE version > start
    UNION ALL
    SELECT table_root, version, NULL, 'add', add_file.path, add_file.size, meta_data, protocol
    FROM log_checkpoints JOIN tables USING (table_root)
    WHERE version = start
),
replayed AS (
    SELECT table_root, count(DISTINCT commit_version) AS commit_count, bool_or(action = 'malformed') AS malformed,
           count(path) FILTER (is_live) AS num_files, sum(size_bytes) FILTER (is_live) AS size_bytes,
           arg_max(meta_data, version) AS meta_data, arg_max(protocol, version) AS protocol
    FROM (
        SELECT *, action = 'add' AND row_number() OVER (PARTITION BY table_root, path ORDER BY version DESC, action) = 1
                      AS is_live
        FROM applied
    )
    GROUP BY ALL
),
judged AS (
    SELECT *, CASE WHEN latest IS NULL OR latest - start <> coalesce(commit_count, 0) THEN 'gap'
                   WHEN malformed THEN 'malformed'
                   WHEN protocol.min_reader_version > 1 THEN 'protocol' END AS error
    FROM tables LEFT JOIN replayed USING (table_root)
)
SELECT table_root, latest AS version, error, figures.* EXCLUDE (table_root)
FROM judged
LEFT JOIN (
    SELECT table_root, num_files, coalesce(size_bytes, 0)::BIGINT AS size_bytes, meta_data.id, meta_data.description,
           epoch_ms(meta_data.created_time) AT TIME ZONE 'UTC' AS created_at,
           CASE WHEN meta_data IS NOT NULL THEN coalesce(array_to_string(meta_data.partition_columns, ','), '') END
               AS partition_columns,
           protocol.min_reader_version, protocol.min_writer_version,
           (SELECT max(committed_at) FROM log_lines l WHERE l.table_root = j.table_root AND l.version = j.latest)
               AS last_modified
    FROM judged j
    WHERE error IS NULL
) figures USING (table_root)
