SELECT d.run_id, catalog_name, database_name, table_name, num_files, size_gb, avg_file_size_mb, partition_flag,
       total_file_count, total_size_gb, count(sub_path) AS partitions_count,
       ((200 * max(bytes) + 1048576) // 2097152) / 100 AS largest_partition_mb
FROM described d
JOIN footprints f ON f.run_id = d.run_id AND f.table_path = location
LEFT JOIN (SELECT table_path, run_id, sub_path, sum(size_bytes) AS bytes FROM files WHERE in_partition GROUP BY ALL) p
    ON p.run_id = d.run_id AND p.table_path = location
GROUP BY ALL
