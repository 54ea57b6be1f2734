SELECT *,
       median(bytes_added) OVER peers AS usual_bytes,
       bytes_added / usual_bytes AS ratio,
       CASE WHEN bytes_added > 10 * usual_bytes THEN 'high' WHEN bytes_added < usual_bytes / 10 THEN 'low' END AS direction
FROM (
    SELECT table_root, version, coalesce(c.operation, 'UNKNOWN') AS operation, sum(size_bytes)::BIGINT AS bytes_added
    FROM commits c JOIN file_actions USING (table_root, version)
    WHERE action = 'add'
    GROUP BY ALL
    HAVING bytes_added > 0
)
WINDOW peers AS (PARTITION BY table_root, operation)
QUALIFY count(*) OVER peers >= 5 AND direction IS NOT NULL
