SELECT table_path, sum(file_count)::BIGINT AS data_files, sum(bytes)::BIGINT AS data_bytes,
       sum(small_count)::BIGINT AS small_files, coalesce(sum(small_sum), 0)::BIGINT AS small_bytes,
       sum(small_count) / sum(file_count) AS small_share,
       sum(greatest((bytes + 134217727) // 134217728, 1))::BIGINT AS target_files
FROM (
    SELECT table_path, count(*) AS file_count, sum(size_bytes) AS bytes,
           count(*) FILTER (size_bytes < 33554432) AS small_count,
           sum(size_bytes) FILTER (size_bytes < 33554432) AS small_sum
    FROM newest_data_files
    GROUP BY table_path, regexp_replace(path, '[^/]+/?$', '')
)
GROUP BY ALL
