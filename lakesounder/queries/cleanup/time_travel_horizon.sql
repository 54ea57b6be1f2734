WITH walks AS (
    SELECT root, table_path, run_id, started_at
    FROM (SELECT DISTINCT root, table_path, run_id FROM entries) JOIN profile_runs USING (run_id)
    QUALIFY row_number() OVER (PARTITION BY root ORDER BY run_id DESC, table_path) = 1
),
history AS (
    SELECT a.* FROM actions a SEMI JOIN whole_logs USING (table_root) LEFT JOIN walks w ON w.root = a.table_root
    WHERE w.started_at IS NULL OR a.committed_at <= w.started_at
),
needed AS (
    SELECT table_root, full_path, max(version) AS added_version, min(committed_at) AS first_added_at
    FROM history WHERE action = 'add' AND path IS NOT NULL GROUP BY ALL
),
sought AS (
    SELECT n.*, w.table_path, w.run_id, w.started_at
    FROM needed n
    LEFT JOIN walks w ON starts_with(n.full_path, w.root || '/')
        AND (w.root = n.table_root OR NOT starts_with(n.full_path, n.table_root || '/'))
    QUALIFY row_number() OVER (PARTITION BY n.table_root, n.full_path ORDER BY w.run_id DESC, w.root DESC) = 1
),
absent AS (
    SELECT s.table_root,
           coalesce(s.first_added_at <= s.started_at, false) AND NOT EXISTS (
               FROM listing_failures u
               WHERE u.table_path = s.table_path AND u.run_id = s.run_id AND starts_with(s.full_path, u.path)
           ) AS is_lost,
           (SELECT min(h.version) FROM history h
            WHERE h.table_root = s.table_root AND h.full_path = s.full_path AND h.version > s.added_version) AS unneeded_from
    FROM sought s ANTI JOIN files f ON f.table_path = s.table_path AND f.run_id = s.run_id AND f.path = s.full_path
),
judged AS (
    SELECT table_root, latest_version,
           count(*) FILTER (is_lost) AS lost_files,
           count(*) FILTER (NOT is_lost) AS unverified_files,
           count(*) FILTER (is_lost AND unneeded_from IS NULL) AS lost_live,
           count(*) FILTER (is_lost IS NOT NULL AND unneeded_from IS NULL) AS absent_live,
           coalesce(max(unneeded_from), 0) AS readable_from,
           coalesce(max(unneeded_from) FILTER (is_lost), 0) AS unreadable_before
    FROM (SELECT table_root, max(version) AS latest_version FROM history GROUP BY ALL) LEFT JOIN absent USING (table_root)
    GROUP BY ALL
)
SELECT t.table_root, w.run_id, latest_version, CASE WHEN absent_live = 0 THEN readable_from END AS oldest_intact_version,
       lost_files, unverified_files,
       CASE WHEN t.table_root NOT IN (FROM whole_logs) THEN 'damaged_log'
            WHEN lost_live > 0 THEN 'broken'
            WHEN latest_version IS NULL OR absent_live > 0 OR readable_from > unreadable_before THEN 'unverified'
            WHEN lost_files > 0 THEN 'trimmed'
            ELSE 'intact' END AS status
FROM (SELECT DISTINCT table_root FROM actions) t
LEFT JOIN walks w ON w.root = t.table_root
LEFT JOIN judged j ON j.table_root = t.table_root
