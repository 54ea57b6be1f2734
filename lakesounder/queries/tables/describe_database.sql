SELECT run_id, catalog_name, database_name, table_name,
       CASE WHEN d.run_id IS NOT NULL THEN 'described' WHEN f.run_id IS NOT NULL THEN 'failed' ELSE 'missing' END
           AS status,
       f.error, d.format, d.location, d.num_files, d.size_bytes,
       count(d.run_id) OVER (PARTITION BY run_id, catalog_name, database_name) AS detail_count
FROM listed
LEFT JOIN described d USING (run_id, catalog_name, database_name, table_name)
LEFT JOIN (SELECT DISTINCT * FROM table_details WHERE error IS NOT NULL) f
    USING (run_id, catalog_name, database_name, table_name)
