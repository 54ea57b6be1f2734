SELECT table_path, run_id, sub_path,
       ((200 * sum(size_bytes) + 1048576) // 2097152) / 100 AS partition_mb,
       count(*) AS files_per_partition,
       ((2000 * sum(size_bytes) + 1048576 * count(*)) // (2097152 * count(*))) / 1000 AS avg_file_size_mb,
       row_number() OVER (PARTITION BY table_path, run_id ORDER BY sum(size_bytes) DESC, sub_path) AS sort_position
FROM files
WHERE in_partition
GROUP BY table_path, run_id, sub_path
