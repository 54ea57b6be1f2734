SELECT catalog_name, database_name, table_name, size_bytes,
       row_number() OVER by_size AS sort_position,
       (sum(size_bytes) OVER by_size)::BIGINT AS cumulative_bytes,
       sum(size_bytes) OVER by_size / nullif(sum(size_bytes) OVER (), 0) AS cumulative_share
FROM saved_stats
WHERE size_bytes IS NOT NULL
WINDOW by_size AS (ORDER BY size_bytes DESC, catalog_name, database_name, table_name)
