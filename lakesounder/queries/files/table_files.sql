SELECT d.run_id, catalog_name, database_name, table_name, table_path, path, f.name, f.size_bytes,
       epoch_ms(modification_time) AT TIME ZONE 'UTC' AS modified_at
FROM described d JOIN files f ON f.run_id = d.run_id AND table_path = location
