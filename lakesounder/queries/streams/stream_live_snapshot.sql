SELECT table_root, t.version, count(path) AS num_files, coalesce(sum(size_bytes), 0)::BIGINT AS size_bytes
FROM (SELECT table_root, max(version) AS version FROM commits GROUP BY ALL) t
LEFT JOIN live_files USING (table_root)
GROUP BY ALL
