SELECT catalog_name, database_name, table_name, size_gb, partition_flag,
       row_number() OVER (ORDER BY size_bytes DESC NULLS LAST, catalog_name, database_name, table_name) AS sort_position
FROM saved_stats
QUALIFY sort_position <= 10
