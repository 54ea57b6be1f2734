SELECT DISTINCT run_id, catalog_name, database_name, table_name FROM table_listings WHERE NOT is_temporary
