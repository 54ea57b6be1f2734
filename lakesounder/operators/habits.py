"""How each table is written to, summed up from its whole transaction log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesounder.functions import units
from lakesounder.functions.columns import coalesce_zero, total
from lakesounder.operators.files import SMALL_FILE_BYTES
from lakesounder.operators.logs import is_action, max_timestamp
from lakesounder.scaling.scratch import materialize
from lakesounder.sources.log_actions import ADD, MALFORMED, METADATA, REMOVE
from lakesounder.sources.schemas import COMMIT_KEY

# Operations that rewrite a whole file to change a few of its rows.
ROW_LEVEL_OPERATIONS = ("DELETE", "MERGE", "UPDATE")


def summarize_write_patterns(actions: DataFrame, min_days: float = 7.0) -> DataFrame:
    """Return each log's row-level commit share, daily net bytes, removed bytes and small files, and ``date_column``.

    The first commit is treated as the initial load and excluded. Rates are measured up to the latest commit in any
    log, so they decay for inactive tables, and over at least ``min_days``, so they are not inflated for new tables.
    """
    totals = materialize(_log_totals(actions))
    days = F.greatest(
        units.days_between("first_commit", max_timestamp(totals, "last_commit")),
        F.lit(min_days),
    )
    # Use the table's average file size for remove actions that have no size.
    removed_bytes = F.col("removed_bytes") + F.col("unsized_removes") * coalesce_zero(
        F.try_divide("all_bytes", "all_files")
    )
    return totals.select(
        "table_root",
        "date_column",
        F.try_divide("row_level_commits", "named_commits").alias("row_level_share"),
        ((F.col("added_bytes") - removed_bytes) / days).alias("net_bytes_per_day"),
        (removed_bytes / days).alias("removed_bytes_per_day"),
        (F.col("small_files") / days).alias("small_files_per_day"),
    )


def _first_date_column() -> Column:
    """Return the name of the first date column, falling back to ``date(<name>)`` for the first timestamp column."""
    fields = F.from_json(
        "table_schema", "fields array<struct<name string, type string>>"
    )["fields"]

    def first_column_of_type(*types: str) -> Column:
        return F.get(F.filter(fields, lambda field: field["type"].isin(*types)), 0)[
            "name"
        ]

    timestamp_as_date = F.concat(
        F.lit("date("), first_column_of_type("timestamp", "timestamp_ntz"), F.lit(")")
    )
    return F.coalesce(first_column_of_type("date"), timestamp_as_date).alias(
        "date_column"
    )


def _log_totals(actions: DataFrame) -> DataFrame:
    after_initial_load = F.col("version") > 0
    is_incremental_add = is_action(ADD) & after_initial_load
    aggregates = {
        "all_files": F.count_if(is_action(ADD)),
        "all_bytes": total("size_bytes", is_action(ADD)),
        "added_bytes": total("size_bytes", is_incremental_add),
        "small_files": F.count_if(
            is_incremental_add & (F.col("size_bytes") < SMALL_FILE_BYTES)
        ),
        "removed_bytes": total("size_bytes", is_action(REMOVE)),
        "unsized_removes": F.count_if(is_action(REMOVE) & F.col("size_bytes").isNull()),
        "named_commits": F.count_if(
            F.col("operation").isNotNull() & after_initial_load
        ),
        "row_level_commits": F.count_if(
            F.col("operation").isin(*ROW_LEVEL_OPERATIONS) & after_initial_load
        ),
    }
    # Selecting the latest date column forces a sort, so defer it until each table is aggregated to a few rows.
    return (
        actions.filter(~is_action(MALFORMED))
        .select(
            *COMMIT_KEY,
            "committed_at",
            "action",
            "path",
            "size_bytes",
            "operation",
            _first_date_column(),
        )
        .distinct()
        .groupBy("table_root", "date_column")
        .agg(
            F.min("committed_at").alias("first_commit"),
            F.max("committed_at").alias("last_commit"),
            F.max(F.when(is_action(METADATA), F.col("version"))).alias(
                "schema_version"
            ),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
        .groupBy("table_root")
        .agg(
            F.min("first_commit").alias("first_commit"),
            F.max("last_commit").alias("last_commit"),
            F.max_by("date_column", "schema_version").alias("date_column"),
            *(F.sum(name).alias(name) for name in aggregates),
        )
    )
