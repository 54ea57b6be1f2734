-- Terms that the definitions of the reports have in common.
-- A quotient n / m is rounded half up to 1 / p as ((2 * n * p + m) // (2 * m)) / p, in integers.
WITH
entries AS (
    SELECT *,
           rtrim(table_path, '/') AS root,
           substr(path, length(root) + 2) AS relative_path,
           string_split(rtrim(relative_path, '/'), '/') AS segments,
           size_bytes > 0 OR NOT ends_with(name, '/') AS is_file,
           run_id = max(run_id) OVER (PARTITION BY table_path) AS in_newest_walk
    FROM (SELECT DISTINCT * FROM storage_entries)
),
files AS (
    SELECT *,
           segments[1] AS sub_path,
           sub_path <> '_delta_log' AND NOT ends_with(sub_path, 'parquet') AS in_partition,
           regexp_matches(relative_path, '^[^/=]+=[^/]*/') AS in_strict_partition,
           regexp_matches(relative_path, '(^|/)[_.]') AS is_hidden
    FROM entries
    WHERE is_file
),
newest_data_files AS (SELECT * FROM files WHERE in_newest_walk AND NOT is_hidden),
saved_files AS (
    SELECT * FROM files
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY run_id DESC, length(table_path) DESC, table_path) = 1
),
footprints AS (
    SELECT table_path, run_id, count(*) AS total_file_count, sum(size_bytes)::BIGINT AS total_size_bytes,
           ((2000 * sum(size_bytes) + 1073741824) // 2147483648) / 1000 AS total_size_gb
    FROM files
    GROUP BY ALL
),
listed AS (SELECT DISTINCT run_id, catalog_name, database_name, table_name FROM table_listings WHERE database_name <> ''),
described AS (
    SELECT *,
           ((2000 * size_bytes::HUGEINT + 1073741824) // 2147483648) / 1000 AS size_gb,
           ((200 * size_bytes::HUGEINT + 1048576::HUGEINT * num_files) // nullif(2097152::HUGEINT * num_files, 0)) / 100
               AS avg_file_size_mb,
           CASE WHEN partition_columns IS NOT NULL THEN coalesce(array_to_string(partition_columns, ','), '') END
               AS partition_list,
           coalesce(len(partition_columns) > 0, false)::INT AS partition_flag
    FROM (SELECT DISTINCT * FROM table_details WHERE error IS NULL)
),
saved_stats AS (
    SELECT * FROM described
    QUALIFY run_id = max(run_id) OVER (PARTITION BY catalog_name, database_name, table_name)
),
parsed_lines AS (
    SELECT *, CASE WHEN json_valid(line) THEN CASE WHEN json_type(line) = 'OBJECT' THEN line::JSON END END AS document
    FROM (SELECT DISTINCT * FROM log_lines)
),
actions AS (
    SELECT table_root, version, committed_at, document,
           CASE WHEN document IS NULL THEN 'malformed'
                WHEN json_keys(document)[1] IN ('add', 'remove', 'metaData', 'protocol', 'commitInfo')
                THEN json_keys(document)[1]
                ELSE 'other' END AS action,
           coalesce(json_extract(document, '$.add'), json_extract(document, '$.remove')) AS file,
           file ->> 'path' AS path,
           CASE WHEN contains(path, ':/') THEN '' ELSE table_root || '/' END || url_decode(path) AS full_path,
           (file ->> 'size')::BIGINT AS size_bytes,
           (file ->> 'dataChange')::BOOLEAN AS data_change,
           ((file ->> 'stats') ->> 'numRecords')::BIGINT AS num_records,
           document ->> '$.commitInfo.operation' AS operation
    FROM parsed_lines
),
file_actions AS (
    SELECT DISTINCT ON (table_root, version, action, path) * FROM actions WHERE action IN ('add', 'remove')
),
commits AS (
    SELECT table_root, version, max(committed_at) AS committed_at, max(operation) AS operation
    FROM actions
    WHERE action <> 'malformed'
    GROUP BY ALL
),
whole_logs AS (
    SELECT table_root FROM actions
    GROUP BY ALL
    HAVING min(version) = 0 AND count(DISTINCT version) = max(version) + 1 AND bool_and(action <> 'malformed')
),
live_files AS (
    SELECT * FROM file_actions
    QUALIFY row_number() OVER (PARTITION BY table_root, path ORDER BY version DESC, action) = 1 AND action = 'add'
),
audited_walks AS (
    SELECT DISTINCT table_path, run_id, started_at, table_root
    FROM entries JOIN profile_runs USING (run_id) JOIN whole_logs ON root = table_root
    WHERE in_newest_walk
),
last_actions_at_walk AS (
    SELECT * FROM audited_walks JOIN file_actions USING (table_root)
    WHERE committed_at <= started_at
    QUALIFY row_number() OVER (PARTITION BY table_path, path ORDER BY version DESC, action) = 1
),
version_sizes AS (
    SELECT c.table_root, c.version, c.committed_at, c.operation,
           count(f.path) AS num_files, coalesce(sum(f.size_bytes), 0)::BIGINT AS size_bytes
    FROM commits c
    JOIN whole_logs USING (table_root)
    LEFT JOIN (
        SELECT *, lead(version) OVER (PARTITION BY table_root, path ORDER BY version, action DESC) AS superseded_at
        FROM file_actions
        QUALIFY action = 'add'
    ) f ON f.table_root = c.table_root AND f.version <= c.version
       AND c.version < coalesce(f.superseded_at, 9223372036854775807)
    GROUP BY ALL
)
