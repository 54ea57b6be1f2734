WITH starts AS (
    SELECT *, row_number() OVER history AS place,
           count(*) OVER (PARTITION BY catalog_name, database_name, table_name) AS places
    FROM described
    WINDOW history AS (PARTITION BY catalog_name, database_name, table_name ORDER BY run_id)
    QUALIFY place = 1
         OR id IS DISTINCT FROM lag(id) OVER history
         OR location IS DISTINCT FROM lag(location) OVER history
         OR num_files IS DISTINCT FROM lag(num_files) OVER history
         OR size_bytes IS DISTINCT FROM lag(size_bytes) OVER history
)
SELECT catalog_name, database_name, table_name, run_id AS from_run_id, lead(run_id) OVER periods AS to_run_id,
       id, location, num_files, size_bytes, coalesce(lead(place) OVER periods, places + 1) - place AS observations
FROM starts
WINDOW periods AS (PARTITION BY catalog_name, database_name, table_name ORDER BY run_id)
