SELECT name, size_bytes, count(DISTINCT path) AS copies, min(path) AS first_path, max(path) AS last_path,
       (count(DISTINCT path) - 1) * size_bytes AS redundant_bytes
FROM newest_data_files
WHERE size_bytes > 0
GROUP BY name, size_bytes
HAVING copies > 1
