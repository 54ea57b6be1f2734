SELECT table_path, run_id,
       CASE WHEN failed IS NULL THEN 'complete' WHEN root_failed THEN 'failed' ELSE 'partial' END AS status,
       coalesce(found_files, 0) AS file_count, coalesce(found_folders, 0) AS folder_count,
       coalesce(failed, 0) AS failed_folders, first_error
FROM (
    SELECT table_path, run_id, count(*) FILTER (is_file) AS found_files, count(*) FILTER (NOT is_file) AS found_folders
    FROM entries
    GROUP BY ALL
)
FULL JOIN (
    SELECT table_path, run_id, count(DISTINCT path) AS failed, min(error) AS first_error,
           bool_or(path = rtrim(table_path, '/') || '/') AS root_failed
    FROM listing_failures
    GROUP BY ALL
) USING (table_path, run_id)
