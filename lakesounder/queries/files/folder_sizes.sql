SELECT table_path,
       '/' || CASE WHEN depth = 0 THEN '' ELSE array_to_string(segments[1:depth], '/') || '/' END AS folder,
       depth::INT AS depth,
       count(*) FILTER (is_file) AS file_count,
       sum(size_bytes)::BIGINT AS total_bytes,
       count(*) FILTER (is_file AND depth = len(segments) - 1) AS direct_files
FROM (SELECT *, unnest(generate_series(0, len(segments) - is_file::INT)) AS depth FROM entries WHERE in_newest_walk)
GROUP BY ALL
