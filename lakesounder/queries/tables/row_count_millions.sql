SELECT *, ((200 * row_count + 1000000) // 2000000) / 100 AS row_count_mm
FROM (
    SELECT 'lineitem' AS table_name, count(*) AS row_count FROM lineitem
    UNION ALL SELECT 'orders', count(*) FROM orders
    UNION ALL SELECT 'events', count(*) FROM events
    UNION ALL SELECT 'storage_entries', count(*) FROM storage_entries
    UNION ALL SELECT 'log_lines', count(*) FROM log_lines
)
