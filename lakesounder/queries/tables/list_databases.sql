SELECT DISTINCT run_id, catalog_name, database_name FROM database_listings
