WITH last_run AS (SELECT max(run_id) AS run_id FROM profile_runs)
SELECT catalog_name, database_name, table_name, last_seen_run_id,
       (SELECT count(*) FROM profile_runs r WHERE r.run_id > last_seen_run_id) AS runs_missed,
       location, size_bytes,
       EXISTS (FROM described d JOIN last_run USING (run_id) WHERE rtrim(d.location, '/') = rtrim(s.location, '/'))
           AS location_in_use
FROM (SELECT catalog_name, database_name, table_name, max(run_id) AS last_seen_run_id FROM listed GROUP BY ALL)
LEFT JOIN saved_stats s USING (catalog_name, database_name, table_name)
WHERE last_seen_run_id < (FROM last_run)
