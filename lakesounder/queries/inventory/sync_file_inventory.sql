WITH absences AS (
    SELECT table_path, path, run_id
    FROM (SELECT DISTINCT table_path, path FROM files) f
    JOIN (SELECT DISTINCT table_path, run_id FROM entries) w USING (table_path)
    WHERE NOT EXISTS (
        FROM listing_failures l WHERE l.table_path = w.table_path AND l.run_id = w.run_id AND starts_with(f.path, l.path)
    )
    EXCEPT
    SELECT table_path, path, run_id FROM files
)
SELECT table_path, path, arg_max(size_bytes, run_id) AS size_bytes, min(run_id) AS first_run_id, max(run_id) AS last_run_id
FROM files f
WHERE NOT EXISTS (FROM absences a WHERE a.table_path = f.table_path AND a.path = f.path AND a.run_id > f.run_id)
GROUP BY ALL
