SELECT catalog_name, database_name, table_name,
       count(*) AS observations,
       regr_slope(size_bytes, day) AS bytes_per_day,
       greatest(avg(size_bytes) + regr_slope(size_bytes, day) * (max(day) + 30 - avg(day)), 0) AS forecast_bytes,
       CASE WHEN min(size_bytes) < max(size_bytes) THEN regr_r2(size_bytes, day) END AS r_squared
FROM described
JOIN (SELECT run_id, (epoch_us(started_at) - min(epoch_us(started_at)) OVER ()) / 86400e6 AS day FROM profile_runs)
    USING (run_id)
WHERE size_bytes IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT day) >= 3
