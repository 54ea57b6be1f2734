SELECT catalog_name, database_name, table_name,
       row_number() OVER (PARTITION BY catalog_name, database_name ORDER BY size_bytes DESC, table_name) AS sort_position,
       size_gb, partition_flag,
       size_bytes / nullif(sum(size_bytes) OVER (PARTITION BY catalog_name, database_name), 0) AS database_share
FROM saved_stats
WHERE size_bytes IS NOT NULL
QUALIFY sort_position <= 10
