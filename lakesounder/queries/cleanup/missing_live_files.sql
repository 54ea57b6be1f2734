SELECT table_path, full_path AS path, run_id, size_bytes, version AS added_version,
       CASE WHEN EXISTS (
           FROM listing_failures l
           WHERE l.table_path = a.table_path AND l.run_id = a.run_id AND starts_with(a.full_path, l.path)
       ) THEN 'unlisted' ELSE 'missing' END AS reason
FROM last_actions_at_walk a
ANTI JOIN files f ON f.table_path = a.table_path AND f.run_id = a.run_id AND f.path = a.full_path
WHERE action = 'add' AND NOT contains(a.path, ':/')
