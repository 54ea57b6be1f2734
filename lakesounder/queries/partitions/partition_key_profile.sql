WITH
levels AS (
    SELECT table_path, level::INT AS level, size_bytes, split_part(segments[level], '=', 1) AS partition_key,
           substr(segments[level], length(partition_key) + 2) AS stored
    FROM (SELECT *, unnest(range(1, len(segments))) AS level FROM newest_data_files)
    WHERE strpos(segments[level], '=') > 1
),
sizes AS (
    SELECT table_path, level, partition_key,
           CASE WHEN stored <> '__HIVE_DEFAULT_PARTITION__' THEN coalesce(array_to_string(list_transform(
               regexp_extract_all(stored, '(?s)%[0-9A-Fa-f]{2}|.'),
               lambda piece: CASE WHEN length(piece) = 3 THEN chr(('0x' || piece[2:])::INT) ELSE piece END), ''), '')
           END AS value,
           count(*) AS file_count, sum(size_bytes)::BIGINT AS bytes
    FROM levels
    GROUP BY 1, 2, 3, 4
)
SELECT table_path, level, partition_key, sum(file_count)::BIGINT AS file_count, sum(bytes)::BIGINT AS total_bytes,
       count(value) AS distinct_values, coalesce(max(bytes) FILTER (value IS NULL), 0) AS null_bytes,
       first(value ORDER BY bytes DESC, value) FILTER (value IS NOT NULL) AS top_value,
       max(bytes) FILTER (value IS NOT NULL) AS top_value_bytes
FROM sizes
GROUP BY ALL
