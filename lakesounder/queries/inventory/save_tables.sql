SELECT DISTINCT catalog_name, database_name, table_name FROM listed
