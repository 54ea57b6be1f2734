SELECT DISTINCT catalog_name, database_name, 0 AS processed_flag FROM database_listings
