SELECT catalog_name, database_name, count(DISTINCT table_name) AS table_count,
       row_number() OVER (ORDER BY count(DISTINCT table_name) DESC, catalog_name, database_name) AS sort_position
FROM listed
GROUP BY catalog_name, database_name
