WITH RECURSIVE
held AS (SELECT table_root, full_path, size_bytes FROM live_files JOIN whole_logs USING (table_root)),
links AS (SELECT DISTINCT a.table_root, b.table_root AS other FROM held a JOIN held b USING (full_path)),
reachable AS (
    FROM links
    UNION
    SELECT r.table_root, l.other FROM reachable r JOIN links l ON l.table_root = r.other
),
members AS (
    SELECT table_root, min(other) AS group_root, count(*) AS group_tables FROM reachable GROUP BY ALL HAVING count(*) > 1
),
group_files AS (SELECT group_root, full_path, max(size_bytes) AS bytes FROM members JOIN held USING (table_root) GROUP BY ALL)
SELECT members.*, live_bytes, group_bytes
FROM members
JOIN (SELECT table_root, sum(size_bytes)::BIGINT AS live_bytes FROM held GROUP BY ALL) USING (table_root)
JOIN (SELECT group_root, sum(bytes)::BIGINT AS group_bytes FROM group_files GROUP BY ALL) USING (group_root)
