"""Reports that load all of a lake's runs into an empty inventory and read the result back from storage."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesounder.inventory import Inventory, archive, mirror, periods, saves
from lakesounder.operators import files, tables, walks
from lakesounder.operators.runs import is_latest_run
from lakesounder.plans.batches import split_run_batches
from lakesounder.sources.lake import Lake
from lakesounder.sources.schemas import COMMIT_KEY, RUN_TABLE_KEY, TABLE_KEY

TABLES_BY_ID = "tables_by_id"
TABLES_BY_ID_REJECTS = "tables_by_id_rejects"


def _build_inventory(
    save_batch: Callable[[Inventory, DataFrame], None], df: DataFrame
) -> Inventory:
    inventory = Inventory.scratch(df.sparkSession)
    for batch_filter in split_run_batches(df):
        save_batch(inventory, df.filter(batch_filter))
    return inventory


def save_databases(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Save and return every database listed by any run."""
    return (
        _build_inventory(saves.save_databases, Lake(spark, lake_dir).databases)
        .table(saves.DATABASES)
        .read()
    )


def save_tables(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Save and return the name of every table and permanent view listed by any run."""
    listed_tables = tables.listed_tables(Lake(spark, lake_dir).listings)
    return _build_inventory(saves.save_tables, listed_tables).table(saves.TABLES).read()


def tables_per_database(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Rank databases by their number of saved tables."""
    return tables.tables_per_database(save_tables(spark, lake_dir))


def save_table_stats(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Save and return each table's statistics from the latest run that described it successfully."""
    stats = tables.table_stats(Lake(spark, lake_dir).details)
    return (
        _build_inventory(saves.save_table_stats, stats).table(saves.TABLE_STATS).read()
    )


def top_tables(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return the ten largest tables in the inventory."""
    return tables.top_tables(save_table_stats(spark, lake_dir))


def _build_file_inventory(spark: SparkSession, lake_dir: str) -> Inventory:
    return _build_inventory(
        saves.save_file_stats,
        files.file_stats(walks.listed_files(Lake(spark, lake_dir).entries)),
    )


def save_file_stats(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Save and return the latest record for every file path ever listed."""
    return _build_file_inventory(spark, lake_dir).table(saves.FILE_STATS).read()


def saved_files_per_table(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Count each table's files in the inventory."""
    return saves.count_saved_files_per_table(_build_file_inventory(spark, lake_dir))


def sync_file_inventory(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Sync and return the file mirror table, removing files once a listing confirms they were deleted."""
    lake = Lake(spark, lake_dir)
    inventory = Inventory.scratch(spark)
    for batch_filter in split_run_batches(lake.entries):
        mirror.sync_files(
            inventory,
            lake.entries.filter(batch_filter),
            lake.failures.filter(batch_filter),
        )
    return inventory.table(mirror.FILE_MIRROR).read()


def table_stats_history(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Save and return the SCD Type 2 history of each table's id, location, file count and size."""
    inventory = _build_inventory(
        periods.save_stats_history, Lake(spark, lake_dir).details
    )
    return inventory.table(periods.STATS_HISTORY).read().drop("run_ids")


def _build_inventory_by_table_id(spark: SparkSession, lake_dir: str) -> Inventory:
    def upsert_batch(inventory: Inventory, batch_df: DataFrame) -> None:
        target = inventory.table(TABLES_BY_ID)
        quarantine = inventory.table(TABLES_BY_ID_REJECTS)
        saves.validate_and_upsert(target, quarantine, batch_df, ["id"], per_run=True)

    described = Lake(spark, lake_dir).details.filter(F.col("error").isNull())
    return _build_inventory(
        upsert_batch,
        described.select("id", *RUN_TABLE_KEY, "location", "num_files", "size_bytes"),
    )


def upsert(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return an inventory upserted by table id, which is stable across renames. Reject null or conflicting ids."""
    return _build_inventory_by_table_id(spark, lake_dir).table(TABLES_BY_ID).read()


def upsert_rejects(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return the rows rejected by the upsert on table id, with the rejection reason."""
    return (
        _build_inventory_by_table_id(spark, lake_dir).table(TABLES_BY_ID_REJECTS).read()
    )


def create_if_absent(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Create and return a baseline of the tables known before the latest run. Later runs leave it unchanged."""
    listed_tables = tables.listed_tables(Lake(spark, lake_dir).listings)
    baseline = Inventory.scratch(spark).table("baseline_tables")
    for batch_filter in split_run_batches(listed_tables):
        baseline.create_if_absent(
            listed_tables.filter(batch_filter).select(*TABLE_KEY).distinct()
        )
    return baseline.read()


def reset_inventory(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return the saved statistics after dropping and rebuilding them from the latest run to remove stale rows."""
    details = Lake(spark, lake_dir).details
    stats = tables.table_stats(details)
    in_latest_run = is_latest_run(details)
    inventory = Inventory.scratch(spark)
    saves.save_table_stats(inventory, stats.filter(~in_latest_run))

    saves.rebuild(inventory, saves.TABLE_STATS, stats.filter(in_latest_run))

    # A reopened inventory sees the rebuilt table, so create_if_absent cannot restore the old rows.
    table = inventory.reopened().table(saves.TABLE_STATS)
    table.create_if_absent(stats.filter(~in_latest_run))
    return table.read().select(
        *TABLE_KEY, "run_id", "location", "num_files", "size_bytes"
    )


def load_log_actions(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Save and return the typed log actions, together with the quarantined lines that could not be parsed."""
    inventory = Inventory.scratch(spark)
    archive.load_log_actions(inventory, Lake(spark, lake_dir).log_lines)
    return archive.read_saved_actions(inventory).select(
        *COMMIT_KEY,
        "committed_at",
        "action",
        "full_path",
        "size_bytes",
        "data_change",
        "num_records",
        "operation",
    )
