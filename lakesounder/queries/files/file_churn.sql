WITH
steps AS (
    SELECT table_path, run_id, lag(run_id) OVER (PARTITION BY table_path ORDER BY run_id) AS previous_run_id
    FROM (SELECT DISTINCT table_path, run_id FROM entries)
    QUALIFY previous_run_id IS NOT NULL
),
earlier AS (
    SELECT s.table_path, s.run_id, path, size_bytes AS old_size, modification_time AS old_time
    FROM steps s JOIN files f ON f.table_path = s.table_path AND f.run_id = s.previous_run_id
),
later AS (SELECT table_path, run_id, path, size_bytes AS new_size, modification_time AS new_time FROM files)
SELECT table_path, run_id, previous_run_id,
       count(new_size) FILTER (old_size IS NULL) AS new_files,
       coalesce(sum(new_size) FILTER (old_size IS NULL), 0)::BIGINT AS new_bytes,
       count(old_size) FILTER (new_size IS NULL) AS gone_files,
       coalesce(sum(old_size) FILTER (new_size IS NULL), 0)::BIGINT AS gone_bytes,
       count(old_size - new_size) FILTER (old_size <> new_size OR old_time IS DISTINCT FROM new_time) AS changed_files,
       count(*) FILTER (old_size = new_size AND old_time IS NOT DISTINCT FROM new_time) AS same_files
FROM steps LEFT JOIN (FROM earlier FULL JOIN later USING (table_path, run_id, path)) USING (table_path, run_id)
GROUP BY ALL
