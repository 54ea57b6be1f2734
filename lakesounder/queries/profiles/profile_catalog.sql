SELECT *, row_number() OVER (ORDER BY table_count DESC, catalog_name, database_name) AS sort_position
FROM (SELECT catalog_name, database_name, count(DISTINCT table_name) AS table_count FROM listed GROUP BY ALL)
