"""Parse transaction log lines into typed rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesounder.functions.json_text import with_parsed_json
from lakesounder.scaling.scratch import stage

ADD = "add"
REMOVE = "remove"
METADATA = "metaData"
PROTOCOL = "protocol"
COMMIT_INFO = "commitInfo"
KNOWN_ACTIONS = (ADD, REMOVE, METADATA, PROTOCOL, COMMIT_INFO)
OTHER = "other"
MALFORMED = "malformed"

# Log line schema: maps each typed column to its source actions and JSON fields in the open log format.
_JSON_FIELDS = {
    "path": ((ADD, REMOVE), "path string"),
    "size_bytes": ((ADD, REMOVE), "size bigint"),
    "data_change": ((ADD, REMOVE), "dataChange boolean"),
    "num_records": ((ADD, REMOVE), "stats string"),
    "partition_values": ((ADD,), "partitionValues map<string, string>"),
    "operation": ((COMMIT_INFO,), "operation string"),
    "source_root": ((COMMIT_INFO,), "operationParameters struct<source string>"),
    "meta_data": (
        (METADATA,),
        "id string, description string, partitionColumns array<string>, configuration string, createdTime bigint",
    ),
    "protocol": ((PROTOCOL,), "minReaderVersion int, minWriterVersion int"),
    "table_schema": ((METADATA,), "schemaString string"),
}
ACTION_COLUMNS = tuple(_JSON_FIELDS)
FILE_COLUMNS = ("path", "size_bytes")


def line_schema(columns: Sequence[str] = ACTION_COLUMNS) -> str:
    """Return the log line schema, pruned to the fields that ``columns`` require."""

    def build_fields_ddl(action: str) -> str:
        return ", ".join(
            fields
            for actions, fields in map(_JSON_FIELDS.__getitem__, columns)
            if action in actions
        )

    return (
        "struct<"
        + ", ".join(
            f"{action} struct<{build_fields_ddl(action)}>" for action in KNOWN_ACTIONS
        )
        + " >"
    )


def parse_actions(
    lines_df: DataFrame, columns: Sequence[str] = ACTION_COLUMNS
) -> DataFrame:
    """Add each line's ``action`` and the requested typed columns, null where not applicable. Supports streaming.

    A line that is not a single complete JSON object gets the action ``malformed`` and null typed columns, even if it
    could be partially parsed. ``path`` is kept exactly as logged, and lines are not deduplicated. Parsing is the main
    cost of every log job and grows with the schema, so request only the columns you need.
    """
    action = F.when(F.col("_json").isNull(), MALFORMED)
    for name in KNOWN_ACTIONS:
        action = action.when(F.col(f"_json.{name}").isNotNull(), name)
    first_key = F.get(F.json_object_keys("line"), 0)
    action = action.when(first_key.isin(*KNOWN_ACTIONS), first_key).otherwise(OTHER)
    parsed_df = with_parsed_json(lines_df, "line", line_schema(columns), "_json")
    return parsed_df.select(
        *lines_df.columns,
        action.alias("action"),
        *(_parse_column(name).alias(name) for name in columns),
    )


def _parse_column(column: str) -> Column:
    actions, fields = _JSON_FIELDS[column]

    def get_field(name: str) -> Column:
        return F.coalesce(*(f"_json.{action}.{name}" for action in actions))

    def build_struct(**field_mapping: str) -> Column:
        struct_col = F.struct(
            *(
                get_field(json_name).alias(name)
                for name, json_name in field_mapping.items()
            )
        )
        return F.when(F.col(f"_json.{actions[0]}").isNotNull(), struct_col)

    match column:
        case "num_records":
            # Writers nearly always put numRecords first, so a regex can extract it without a second JSON parse.
            fast_path = F.regexp_extract(
                get_field("stats"), r'^\{"numRecords":(\d+)[,}]', 1
            )
            fallback = F.get_json_object(get_field("stats"), "$.numRecords")
            return F.coalesce(F.nullif(fast_path, F.lit("")), fallback).try_cast(
                "bigint"
            )
        case "source_root":
            return get_field("operationParameters.source")
        case "protocol":
            return build_struct(
                min_reader_version="minReaderVersion",
                min_writer_version="minWriterVersion",
            )
        case "meta_data":
            return build_struct(
                id="id",
                description="description",
                partition_columns="partitionColumns",
                configuration="configuration",
                created_time="createdTime",
            )
        case _:
            return get_field(fields.split()[0])


def materialize_actions(lines_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse and stage actions with ``FILE_COLUMNS`` and ``extra_columns``, for jobs that read them multiple times."""
    return stage(parse_actions(lines_df, [*FILE_COLUMNS, *extra_columns]).drop("line"))


def may_contain(word: str) -> Column:
    """Return a cheap prefilter matching every raw line that may contain ``word``, which must consist of letters."""
    return F.col("line").contains(word) | F.col("line").contains("\\u")
