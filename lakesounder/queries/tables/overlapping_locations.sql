WITH located AS (
    SELECT run_id, catalog_name, database_name, table_name, rtrim(location, '/') AS root
    FROM described
    WHERE location IS NOT NULL
)
SELECT t.*,
       count(*) FILTER (o.root = t.root) - 1 AS same_root_tables,
       count(*) FILTER (starts_with(t.root, o.root || '/')) AS outer_tables,
       count(*) FILTER (starts_with(o.root, t.root || '/')) AS inner_tables,
       arg_max(o.root, length(o.root)) FILTER (starts_with(t.root, o.root || '/')) AS nearest_outer_root
FROM located t JOIN located o USING (run_id)
GROUP BY ALL
HAVING same_root_tables + outer_tables + inner_tables > 0
