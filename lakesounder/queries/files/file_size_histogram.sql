SELECT table_path, bucket_bytes, count(*) AS file_count, sum(size_bytes)::BIGINT AS total_bytes,
       sum(count(*)) OVER (PARTITION BY table_path ORDER BY bucket_bytes) / sum(count(*)) OVER (PARTITION BY table_path)
           AS cumulative_file_share
FROM newest_data_files
ASOF JOIN (SELECT 0 AS bucket_bytes UNION ALL SELECT 1::BIGINT << range FROM range(63)) ON size_bytes >= bucket_bytes
GROUP BY table_path, bucket_bytes
