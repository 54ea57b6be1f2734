SELECT run_id, catalog_name, database_name, table_name
FROM listed SEMI JOIN (SELECT catalog_name, max(run_id) AS run_id FROM database_listings GROUP BY ALL)
    USING (catalog_name, run_id)
