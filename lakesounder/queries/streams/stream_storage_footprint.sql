SELECT table_path, run_id, count(path) AS total_file_count, coalesce(sum(size_bytes), 0)::BIGINT AS total_size_bytes,
       coalesce(sum(size_bytes) FILTER (sub_path = '_delta_log'), 0)::BIGINT AS log_bytes,
       count(DISTINCT sub_path) FILTER (in_partition) AS partitions_count
FROM (SELECT table_path, max(run_id) AS run_id FROM storage_entries GROUP BY ALL)
LEFT JOIN files USING (table_path, run_id)
GROUP BY ALL
