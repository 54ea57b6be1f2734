SELECT location, w.run_id AS walk_run_id, entry_count,
       CASE WHEN w.run_id IS NULL THEN 'never_listed'
            WHEN last_failure >= w.run_id THEN 'incomplete'
            WHEN last_change IS NULL THEN 'unknown'
            WHEN last_change > started_at THEN 'modified'
            ELSE 'current' END AS reason,
       reason <> 'current' AS rescan
FROM (
    SELECT location, max(last_modified) AS last_change
    FROM described
    WHERE run_id = (SELECT max(run_id) FROM profile_runs) AND location IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN (
    SELECT table_path AS location, run_id, started_at, count(*) AS entry_count
    FROM entries JOIN profile_runs USING (run_id)
    WHERE in_newest_walk
    GROUP BY ALL
) w USING (location)
LEFT JOIN (SELECT table_path AS location, max(run_id) AS last_failure FROM listing_failures GROUP BY ALL) USING (location)
