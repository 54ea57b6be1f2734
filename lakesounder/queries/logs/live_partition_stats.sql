SELECT table_root, partition_spec, count(*) AS file_count, sum(bytes)::BIGINT AS size_bytes,
       CASE WHEN count(num_records) = count(*) THEN sum(num_records)::BIGINT END AS row_count,
       sum(bytes) / nullif(sum(sum(bytes)) OVER (PARTITION BY table_root), 0) AS byte_share
FROM (
    SELECT table_root, size_bytes AS bytes, num_records,
           coalesce(array_to_string(list_transform(
               list_sort(map_entries(json_extract(file, '$.partitionValues')::MAP(VARCHAR, VARCHAR))),
               lambda pair: pair.key || '=' || coalesce(pair.value, '__HIVE_DEFAULT_PARTITION__')), '/'), '')
               AS partition_spec
    FROM live_files JOIN whole_logs USING (table_root)
)
GROUP BY table_root, partition_spec
