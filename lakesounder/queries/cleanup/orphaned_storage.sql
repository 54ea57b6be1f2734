WITH met AS (
    SELECT run_id, catalog_name, database_name FROM database_listings
    UNION SELECT run_id, catalog_name, database_name FROM listed
),
current_tables AS (
    FROM listed l
    WHERE NOT EXISTS (
        SELECT 1 FROM met m WHERE m.catalog_name = l.catalog_name AND m.run_id > l.run_id
        GROUP BY m.run_id HAVING count(*) > 1 OR min(m.database_name) = l.database_name
    )
),
in_use AS (
    SELECT DISTINCT rtrim(location, '/') || '/' AS folder
    FROM saved_stats SEMI JOIN current_tables USING (catalog_name, database_name, table_name)
    WHERE location IS NOT NULL
),
needed AS (SELECT DISTINCT full_path FROM live_files WHERE table_root || '/' IN (FROM in_use))
SELECT table_path, run_id, count(*) AS file_count, sum(size_bytes)::BIGINT AS total_bytes,
       count(full_path) AS borrowed_files,
       coalesce(sum(size_bytes) FILTER (full_path IS NOT NULL), 0)::BIGINT AS borrowed_bytes,
       EXISTS (FROM in_use WHERE starts_with(folder, root || '/') OR starts_with(root, folder)) AS overlaps_table
FROM files LEFT JOIN needed ON full_path = path
WHERE in_newest_walk AND root || '/' NOT IN (FROM in_use)
GROUP BY table_path, run_id, root
