WITH standing AS (
    SELECT r.run_id AS as_of, w.*
    FROM profile_runs r JOIN (SELECT DISTINCT root, table_path, run_id FROM entries) w ON w.run_id <= r.run_id
    QUALIFY row_number() OVER (PARTITION BY r.run_id, root ORDER BY w.run_id DESC, table_path) = 1
),
counted AS (
    SELECT as_of, root, run_id, size_bytes FROM standing JOIN files USING (root, table_path, run_id)
    QUALIFY row_number() OVER (PARTITION BY as_of, path ORDER BY length(root) DESC) = 1
),
owners AS (
    SELECT r.run_id AS as_of, rtrim(location, '/') AS root,
           json_extract_string(CASE WHEN json_valid(properties) THEN properties END, '$."owner.team"') AS owning_team
    FROM profile_runs r JOIN described d ON d.run_id <= r.run_id
    QUALIFY row_number() OVER (PARTITION BY as_of, root ORDER BY d.run_id DESC, catalog_name, database_name, table_name) = 1
)
SELECT as_of AS run_id, coalesce(owning_team, '') AS team, count(DISTINCT root) AS root_count, count(*) AS file_count,
       sum(size_bytes)::BIGINT AS total_bytes,
       coalesce(sum(size_bytes) FILTER (counted.run_id < as_of), 0)::BIGINT AS carried_bytes,
       sum(size_bytes) / nullif(sum(sum(size_bytes)) OVER (PARTITION BY as_of), 0) AS byte_share
FROM counted LEFT JOIN owners USING (as_of, root)
GROUP BY as_of, team
