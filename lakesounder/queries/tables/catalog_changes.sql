WITH
steps AS (SELECT lag(run_id) OVER (ORDER BY run_id) AS from_run, run_id AS to_run FROM profile_runs QUALIFY from_run NOTNULL),
tables AS (SELECT listed.*, id FROM listed LEFT JOIN described USING (run_id, catalog_name, database_name, table_name)),
changes AS (
    SELECT to_run AS run_id, catalog_name, database_name, table_name, e.id AS earlier_id, l.id AS later_id,
           CASE WHEN e.run_id IS NULL THEN 'added' WHEN l.run_id IS NULL THEN 'dropped'
                WHEN e.id <> l.id THEN 'recreated' END AS change_type
    FROM (SELECT * FROM tables JOIN steps ON run_id = from_run) e
    FULL JOIN (SELECT * FROM tables JOIN steps ON run_id = to_run) l USING (to_run, catalog_name, database_name, table_name)
)
SELECT c.run_id, c.catalog_name, c.database_name, c.table_name, c.change_type, min(d.table_name) AS renamed_from
FROM changes c
LEFT JOIN changes d
    ON c.change_type = 'added' AND d.change_type = 'dropped' AND d.earlier_id = c.later_id
   AND d.run_id = c.run_id AND d.catalog_name = c.catalog_name AND d.database_name = c.database_name
WHERE c.change_type IS NOT NULL
GROUP BY ALL
