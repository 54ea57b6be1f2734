WITH stated AS (
    SELECT DISTINCT ON (table_root, version) table_root, version,
           document ->> '$.metaData.schemaString' AS schema_text,
           coalesce(TRY_CAST(document -> '$.metaData.partitionColumns' AS VARCHAR[]), []) AS layout,
           coalesce(map_entries(TRY_CAST(document -> '$.metaData.configuration' AS MAP(VARCHAR, VARCHAR))), []) AS properties
    FROM actions WHERE action = 'metaData'
),
definitions AS (
    SELECT *, coalesce(json_extract(CASE WHEN json_valid(schema_text) THEN schema_text END, '$.fields[*]'), []) AS fields,
           [json_extract_string(f, '$.name') FOR f IN fields] AS names,
           [concat(json_extract(f, '$.type'), ' ', json_extract(f, '$.nullable')) FOR f IN fields] AS traits,
           lag(version) OVER (PARTITION BY table_root ORDER BY version) AS previous_version
    FROM stated
),
compared AS (
    SELECT n.table_root, n.version, n.previous_version, o.layout AS old_layout, n.layout AS new_layout,
           list_distinct([x FOR x IN n.names IF NOT list_contains(o.names, x)]) AS added,
           list_distinct([x FOR x IN o.names IF NOT list_contains(n.names, x)]) AS dropped,
           list_distinct([x FOR x IN n.names IF n.traits[list_position(n.names, x)] <> o.traits[list_position(o.names, x)]])
               AS altered,
           list_distinct([e.key FOR e IN n.properties || o.properties
                          IF NOT (list_contains(n.properties, e) AND list_contains(o.properties, e))]) AS changed
    FROM definitions n JOIN definitions o ON o.table_root = n.table_root AND o.version = n.previous_version
)
SELECT table_root, version, previous_version, committed_at, operation,
       coalesce(array_to_string(list_sort(added), ','), '') AS added_columns,
       coalesce(array_to_string(list_sort(dropped), ','), '') AS dropped_columns,
       coalesce(array_to_string(list_sort(altered), ','), '') AS altered_columns,
       coalesce(array_to_string(old_layout, ','), '') AS old_partition_columns,
       coalesce(array_to_string(new_layout, ','), '') AS new_partition_columns,
       coalesce(array_to_string(list_sort(changed), ','), '') AS changed_properties
FROM compared JOIN commits USING (table_root, version)
WHERE len(added) + len(dropped) + len(altered) + len(changed) > 0 OR old_layout <> new_layout
