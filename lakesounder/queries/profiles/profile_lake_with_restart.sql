SELECT catalog_name, database_name, 0 AS processed_flag,
       coalesce(names, 0) AS table_count, coalesce(descriptions, 0) AS described_count,
       coalesce(table_bytes, 0)::BIGINT AS current_bytes,
       coalesce(file_count, 0) AS saved_files, coalesce(file_bytes, 0)::BIGINT AS saved_bytes
FROM (SELECT DISTINCT catalog_name, database_name FROM database_listings)
NATURAL LEFT JOIN (SELECT catalog_name, database_name, count(DISTINCT table_name) AS names FROM listed GROUP BY ALL)
NATURAL LEFT JOIN (
    SELECT catalog_name, database_name, count(*) AS descriptions, sum(size_bytes) AS table_bytes FROM saved_stats GROUP BY ALL
)
NATURAL LEFT JOIN (
    SELECT catalog_name, database_name, count(*) AS file_count, sum(size_bytes) AS file_bytes
    FROM (SELECT DISTINCT catalog_name, database_name, location FROM saved_stats) JOIN saved_files ON table_path = location
    GROUP BY ALL
)
