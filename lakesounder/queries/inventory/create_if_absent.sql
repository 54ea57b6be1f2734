SELECT DISTINCT catalog_name, database_name, table_name
FROM listed
WHERE run_id < (SELECT max(run_id) FROM listed) OR run_id = (SELECT min(run_id) FROM listed)
