WITH
sizes AS (
    SELECT table_path, sub_path, sum(size_bytes)::BIGINT AS bytes
    FROM newest_data_files
    WHERE in_strict_partition
    GROUP BY ALL
),
pairs AS (
    SELECT table_path, sum(abs(a.bytes - b.bytes)) / 2 AS differences
    FROM sizes a JOIN sizes b USING (table_path)
    GROUP BY ALL
)
SELECT table_path, count(*) AS partitions, first(sub_path ORDER BY bytes DESC, sub_path) AS largest_partition,
       max(bytes) AS largest_bytes, median(bytes) AS median_bytes,
       max(bytes) / nullif(median(bytes), 0) AS skew_ratio,
       max(differences) / nullif(count(*) * sum(bytes), 0) AS gini
FROM sizes JOIN pairs USING (table_path)
GROUP BY ALL
