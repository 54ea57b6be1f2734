SELECT table_path, count(*) AS file_count FROM saved_files GROUP BY ALL
