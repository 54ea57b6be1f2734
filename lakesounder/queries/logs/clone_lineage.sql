WITH RECURSIVE
clones AS (
    SELECT table_root, arg_min(source, version) AS source_root
    FROM (SELECT *, document ->> '$.commitInfo.operationParameters.source' AS source FROM actions)
    WHERE operation = 'CLONE' AND source IS NOT NULL
    GROUP BY ALL
),
chains AS (
    SELECT table_root, source_root AS reached, 1::BIGINT AS hops FROM clones
    UNION ALL
    SELECT chains.table_root, source_root, hops + 1
    FROM chains JOIN clones ON clones.table_root = reached
    WHERE hops < (SELECT count(*) FROM clones)
)
SELECT table_root, source_root, reached AS origin_root, hops
FROM clones LEFT JOIN (FROM chains WHERE reached NOT IN (SELECT table_root FROM clones)) USING (table_root)
