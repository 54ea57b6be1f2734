"""How the columns, partitioning and properties of each table have changed, from its transaction log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesounder.operators.logs import is_action
from lakesounder.scaling.ordering import with_previous_value
from lakesounder.sources.log_actions import COMMIT_INFO, METADATA
from lakesounder.sources.schemas import COMMIT_KEY

_DIFFERENCES = (
    "added_columns",
    "dropped_columns",
    "altered_columns",
    "changed_properties",
)


def schema_changes(actions: DataFrame) -> DataFrame:
    """Return the commits that change table metadata, with a diff against the previous metadata in the log.

    Columns are matched by name and count as altered if their type or nullability differs. Column order is ignored,
    but partition column order is significant. Missing or unparseable values are treated as empty.
    """
    raw_metadata = F.struct(
        "table_schema", "meta_data.partition_columns", "meta_data.configuration"
    )
    commits = (
        actions.filter(is_action(METADATA, COMMIT_INFO))
        .groupBy(*COMMIT_KEY)
        .agg(
            F.max("committed_at").alias("committed_at"),
            F.max("operation").alias("operation"),
            F.max(F.when(is_action(METADATA), raw_metadata)).alias("stated"),
        )
        .filter(F.col("stated").isNotNull())
        .withColumn("new", _normalize_metadata(F.col("stated")))
        .drop("stated")
    )
    pairs = with_previous_value(
        commits, ["table_root"], "version", F.col("new"), "old"
    ).filter(F.col("old").isNotNull())

    old_names = F.col("old.columns.key")
    new_names = F.col("new.columns.key")
    diff_columns = {
        "added_columns": F.sort_array(F.array_except(new_names, old_names)),
        "dropped_columns": F.sort_array(F.array_except(old_names, new_names)),
        "altered_columns": F.sort_array(
            F.array_intersect(_diff_entry_keys("new.columns", "old.columns"), old_names)
        ),
        "old_partition_columns": F.col("old.partition_columns"),
        "new_partition_columns": F.col("new.partition_columns"),
        "changed_properties": F.sort_array(
            F.array_union(
                _diff_entry_keys("new.properties", "old.properties"),
                _diff_entry_keys("old.properties", "new.properties"),
            )
        ),
    }
    partitioning_changed = F.col("old_partition_columns") != F.col(
        "new_partition_columns"
    )
    return (
        pairs.withColumns(diff_columns)
        .filter(partitioning_changed | (F.size(F.concat(*_DIFFERENCES)) > 0))
        .select(
            *COMMIT_KEY,
            F.col("old.version").alias("previous_version"),
            "committed_at",
            "operation",
            *(F.array_join(name, ",").alias(name) for name in diff_columns),
        )
    )


def _diff_entry_keys(left_column: str, right_column: str) -> Column:
    return F.array_except(left_column, right_column)["key"]


def _normalize_metadata(raw_metadata: Column) -> Column:
    """Convert columns and properties to (key, value) entries.

    Parsing as a variant normalizes JSON whitespace, key order and escapes.
    """

    def extract(variant: Column, path: str, data_type: str) -> Column:
        return F.try_variant_get(variant, path, data_type)

    def field_to_entry(field: Column) -> Column:
        attributes = F.to_json(
            F.array(
                extract(field, "$.type", "variant"),
                extract(field, "$.nullable", "variant"),
            )
        )
        return F.struct(
            extract(field, "$.name", "string").alias("key"), attributes.alias("value")
        )

    def deduplicate_by_key(entries: Column) -> Column:
        return F.filter(
            entries,
            lambda entry, index: F.array_position(entries["key"], entry["key"])
            == index + 1,
        )

    fields = extract(
        F.try_parse_json(raw_metadata["table_schema"]), "$.fields", "array<variant>"
    )
    properties = F.map_entries(
        extract(
            F.try_parse_json(raw_metadata["configuration"]), "$", "map<string, string>"
        )
    )
    # Wrap in a single-element array so the schema is parsed once rather than once per column.
    columns = F.transform(
        F.array(F.transform(fields, field_to_entry)), deduplicate_by_key
    )[0]
    normalized = {
        "columns": columns,
        "partition_columns": raw_metadata["partition_columns"],
        "properties": properties,
    }
    return F.struct(
        "version",
        *(
            F.coalesce(value, F.array()).alias(name)
            for name, value in normalized.items()
        ),
    )
