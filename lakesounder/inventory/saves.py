"""Upsert logic for the four core inventory tables.

A save overwrites matching rows in full, inserts new ones and never deletes, so dropped tables remain until their
inventory table is dropped and rebuilt. Saves are idempotent and accept any number of runs, with the same result as
saving the runs one at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesounder.functions import paths
from lakesounder.functions.columns import total
from lakesounder.inventory.partitioning import partition_by_group
from lakesounder.inventory.store import MergeFunction, Inventory, SavedTable, Step
from lakesounder.operators import merging
from lakesounder.scaling.joins import join_lookup
from lakesounder.scaling.skew import SALTED_KEY, repartition_with_salt, row_count
from lakesounder.sources.schemas import DATABASE_KEY, TABLE_KEY

DATABASES = "db_details"
TABLES = "db_tables"
TABLE_STATS = "tbl_details"
FILE_STATS = "tbl_file_details"

_FILE_COLUMNS = (
    "path",
    "run_id",
    "table_path",
    "size_bytes",
    "sub_path",
    "partition_dir",
    "delta_log_dir",
)


def upsert_into(
    table: SavedTable, source: DataFrame, keys: Sequence[str], step: Step | None = None
) -> None:
    """Upsert a source whose keys are known to be unique and non-null."""
    table.merge(
        source, lambda existing_df, rows: merging.upsert(existing_df, rows, keys), step
    )


def validate_and_upsert(
    table: SavedTable,
    quarantine_table: SavedTable,
    source: DataFrame,
    keys: Sequence[str],
    per_run: bool = False,
) -> None:
    """Upsert an unvalidated source, quarantining rows with a null or conflicting key.

    With ``per_run`` the source may contain several runs: keys conflict only within a run, and the latest run is kept.
    """
    validated_df = merging.with_rejection_reason(
        source, keys, ["run_id"] if per_run else []
    )
    quarantine_table.merge(
        validated_df.dropna(subset="reason"),
        lambda existing_df, rows: existing_df.unionByName(rows).distinct(),
    )
    accepted_df = validated_df.filter(F.col("reason").isNull()).drop("reason")
    upsert_into(
        table,
        merging.get_latest_per_key(accepted_df, keys) if per_run else accepted_df,
        keys,
    )


def _make_latest_run_upsert(
    keys: Sequence[str], *tie_breakers: Column, group: Column | None = None
) -> MergeFunction:
    """Build an upsert function that never overwrites a row from a later run, so late and replayed runs are safe.

    For a large table, pass a ``group`` derived from the keys to merge in salted partitions of bounded size.
    """

    def upsert_latest(existing_df: DataFrame, rows: DataFrame) -> DataFrame:
        combined_df = existing_df.withColumn("_saved", F.lit(True)).unionByName(
            rows.withColumn("_saved", F.lit(False))
        )
        dedup_keys = keys
        if group is not None:
            combined_df = repartition_with_salt(
                combined_df, group, F.struct(*keys), row_count(combined_df)
            )
            dedup_keys = [SALTED_KEY, *keys]
        return merging.get_latest_per_key(
            combined_df, dedup_keys, *tie_breakers, F.asc("_saved")
        ).drop("_saved", SALTED_KEY)

    return upsert_latest


def save_databases(
    inventory: Inventory, databases: DataFrame, step: Step | None = None
) -> None:
    """Upsert database listings. ``processed_flag`` is set by downstream jobs; each listing resets it to 0."""
    source_df = (
        databases.select(*DATABASE_KEY)
        .distinct()
        .withColumn("processed_flag", F.lit(0))
    )
    upsert_into(inventory.table(DATABASES), source_df, DATABASE_KEY, step)


def save_tables(
    inventory: Inventory, tables: DataFrame, step: Step | None = None
) -> None:
    """Upsert the table names from ``tables.listed_tables``."""
    upsert_into(
        inventory.table(TABLES), tables.select(*TABLE_KEY).distinct(), TABLE_KEY, step
    )


def save_table_stats(
    inventory: Inventory, stats: DataFrame, step: Step | None = None
) -> None:
    """Upsert ``tables.table_stats``. A table that was dropped or failed keeps its last successful row."""
    source_df = stats.select(*TABLE_KEY, *stats.drop(*TABLE_KEY).columns)
    inventory.table(TABLE_STATS).merge(
        source_df, _make_latest_run_upsert(TABLE_KEY), step
    )


def save_file_stats(
    inventory: Inventory, stats: DataFrame, step: Step | None = None
) -> None:
    """Idempotently upsert ``files.file_stats`` by path. A file in nested tables is assigned to the innermost one."""
    innermost_first = (F.length("table_path").desc(), F.asc("table_path"))
    # Nested tables list the same path under several table_paths, so its partition must be derived from the path alone.
    root = paths.infer_table_root("path")
    merge_fn = _make_latest_run_upsert(["path"], *innermost_first, group=root)
    inventory.table(FILE_STATS).merge(
        stats.select(*_FILE_COLUMNS),
        merge_fn,
        step,
        partition_by_group(root, spread_by="path"),
    )


def rebuild(inventory: Inventory, name: str, rows: DataFrame) -> None:
    """Create or replace a table with the given rows. Use this to purge stale rows from the inventory."""
    inventory.table(name).rebuild(rows)


def count_saved_files_per_table(inventory: Inventory) -> DataFrame:
    """Count the saved files per ``table_path``."""
    return (
        inventory.table(FILE_STATS)
        .read()
        .groupBy("table_path")
        .agg(F.count("*").alias("file_count"))
    )


def summarize_databases(inventory: Inventory) -> DataFrame:
    """Aggregate table counts, current bytes and saved files per database, counting shared table locations once."""
    stats_df = inventory.table(TABLE_STATS).read()
    table_counts_df = (
        inventory.table(TABLES)
        .read()
        .groupBy(*DATABASE_KEY)
        .agg(F.count("*").alias("table_count"))
    )
    sizes_df = stats_df.groupBy(*DATABASE_KEY).agg(
        F.count("*").alias("described_count"),
        total("size_bytes").alias("current_bytes"),
    )
    location_totals_df = (
        inventory.table(FILE_STATS)
        .read()
        .groupBy(F.col("table_path").alias("location"))
        .agg(F.count("*").alias("files"), F.sum("size_bytes").alias("bytes"))
    )
    locations_df = stats_df.select(*DATABASE_KEY, "location").dropna().distinct()
    file_totals_df = (
        join_lookup(locations_df, location_totals_df, ["location"], "database_name")
        .groupBy(*DATABASE_KEY)
        .agg(F.sum("files").alias("saved_files"), F.sum("bytes").alias("saved_bytes"))
    )
    summary_df = inventory.table(DATABASES).read()
    for metrics_df in (table_counts_df, sizes_df, file_totals_df):
        summary_df = summary_df.join(metrics_df, list(DATABASE_KEY), "left")
    return summary_df.fillna(0)
