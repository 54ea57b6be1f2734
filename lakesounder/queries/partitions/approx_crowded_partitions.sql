SELECT run_id, table_path, sub_path, (sum(count(*)) OVER (PARTITION BY run_id))::BIGINT AS run_files,
       count(*) AS file_estimate
FROM files
WHERE in_partition
GROUP BY run_id, table_path, sub_path
QUALIFY file_estimate * 100 >= run_files
