SELECT table_path,
       CASE WHEN modification_time IS NULL OR modification_time <= 0 OR age < 0 THEN 'unknown'
            WHEN age < 7 THEN 'hot' WHEN age < 30 THEN 'warm' WHEN age < 180 THEN 'cool' ELSE 'cold' END AS tier,
       count(*) AS file_count, sum(size_bytes)::BIGINT AS total_bytes,
       sum(size_bytes) / nullif(sum(sum(size_bytes)) OVER (PARTITION BY table_path), 0) AS byte_share
FROM (
    SELECT *, (epoch_us(started_at) - modification_time::HUGEINT * 1000) / 86400e6 AS age
    FROM files JOIN profile_runs USING (run_id)
    WHERE in_newest_walk
)
GROUP BY table_path, tier
