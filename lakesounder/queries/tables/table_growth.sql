SELECT run_id, catalog_name, database_name, table_name,
       lag(run_id) OVER history AS previous_run_id,
       size_bytes,
       size_bytes - lag(size_bytes) OVER history AS bytes_change,
       num_files - lag(num_files) OVER history AS files_change,
       bytes_change / nullif(lag(size_bytes) OVER history, 0) AS growth_ratio,
       bytes_change / nullif((epoch_us(started_at) - epoch_us(lag(started_at) OVER history)) / 86400e6, 0) AS bytes_per_day
FROM described JOIN profile_runs USING (run_id)
WHERE size_bytes IS NOT NULL
WINDOW history AS (PARTITION BY catalog_name, database_name, table_name ORDER BY run_id)
QUALIFY previous_run_id IS NOT NULL
