SELECT catalog_name, database_name, table_name, size_gb, partition_flag,
       row_number() OVER (ORDER BY size_bytes DESC NULLS LAST, catalog_name, database_name, table_name) AS sort_position
FROM (
    FROM described JOIN listed USING (run_id, catalog_name, database_name, table_name)
    QUALIFY run_id = max(run_id) OVER (PARTITION BY catalog_name, database_name, table_name)
)
QUALIFY sort_position <= 10
