SELECT *, CASE WHEN files_without_stats = 0 THEN ((200 * known_rows + 1000000) // 2000000) / 100 END AS row_count_mm
FROM (
    SELECT table_root, count(path) AS live_files, count(path) - count(num_records) AS files_without_stats,
           coalesce(sum(num_records), 0)::BIGINT AS known_rows
    FROM whole_logs LEFT JOIN live_files USING (table_root)
    GROUP BY ALL
)
