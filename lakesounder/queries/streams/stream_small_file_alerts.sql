SELECT table_root, window_start, count(*) AS tiny_files, sum(size_bytes)::BIGINT AS tiny_bytes,
       count(DISTINCT version) AS commits
FROM (
    SELECT *, to_timestamp((floor(epoch_us(committed_at) / 21600e6) - unnest([0, 1, 2, 3])) * 21600) AS window_start
    FROM file_actions
    WHERE action = 'add' AND size_bytes < 1048576
)
GROUP BY ALL
HAVING tiny_files >= 10
