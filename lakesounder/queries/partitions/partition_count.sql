SELECT table_path, run_id,
       count(DISTINCT sub_path) FILTER (in_partition) AS partitions_count,
       count(DISTINCT sub_path) FILTER (in_strict_partition) AS strict_partitions_count
FROM files
GROUP BY ALL
