SELECT run_id, catalog_name, pair.key AS property_key, pair.value AS property_value,
       count(*) AS table_count, count(DISTINCT database_name) AS database_count,
       coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes
FROM (
    SELECT *, unnest(map_entries(try_cast(try_cast(properties AS JSON) AS MAP(VARCHAR, VARCHAR)))) AS pair
    FROM described
)
GROUP BY ALL
