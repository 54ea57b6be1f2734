"""Collect one profiler run from a live catalog and storage, and append the results to the raw tables."""

from __future__ import annotations

from enum import IntEnum
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakesounder.operators.listings import rescan_plan
from lakesounder.operators.tables import DELTA
from lakesounder.plans.batches import build_name_filter
from lakesounder.plans.log_archive import archive_stored_logs
from lakesounder.plans.stored_logs import StoredLogs
from lakesounder.scaling.frames import create_local_df, run_concurrently
from lakesounder.scaling.scratch import materialize
from lakesounder.sources.catalog import (
    catalog_entries,
    list_databases,
    list_tables_in_databases,
)
from lakesounder.sources.lake import Lake, new_run_id
from lakesounder.sources.listing import list_storage
from lakesounder.sources.schemas import RAW_TABLES, TABLE_KEY


class CollectionDepth(IntEnum):
    """How much metadata a run collects. Each level includes the previous ones and is sufficient for one profile."""

    # Database and table names, for the catalog profile.
    NAMES = 1
    # Table details, for the database profile. Only recent log files are read from storage.
    DETAILS = 2
    # Each table's recursive file listing and new log commits, for the table profile and all other reports.
    STORAGE = 3


def conform_to_raw_schema(df: DataFrame, table: str, run_id: int) -> DataFrame:
    """Add ``run_id`` and apply the raw table's schema. Columns are matched by name, and missing ones are null."""
    return df.withColumn("run_id", F.lit(run_id)).to(
        StructType.fromDDL(RAW_TABLES[table])
    )


def describe_catalog_tables(
    table_names: DataFrame, run_id: int
) -> tuple[DataFrame, StoredLogs]:
    """Return the ``table_details`` rows and transaction logs of the given catalog tables.

    A location with a transaction log is treated as a Delta table regardless of its catalog format. Other tables get no
    file count or size here; ``files.describe_plain_tables`` derives those from a listing.
    """
    entries = catalog_entries(table_names)
    stored_logs = StoredLogs(entries)
    details = conform_to_raw_schema(
        stored_logs.complete(entries) if stored_logs else entries,
        "table_details",
        run_id,
    )
    is_missing_log = (F.col("format") == DELTA) & F.col("num_files").isNull()
    error = F.coalesce("error", F.when(is_missing_log, "transaction log: unreadable"))
    return (
        materialize(
            details.withColumns({"name": F.concat_ws(".", *TABLE_KEY), "error": error})
        ),
        stored_logs,
    )


def collect_run(
    lake: Lake,
    catalog: str | None = None,
    database: str | None = None,
    depth: CollectionDepth = CollectionDepth.STORAGE,
    skip_unchanged: bool = False,
) -> int:
    """Collect metadata for a catalog or one of its databases, append it to the raw tables and return the run ID.

    With ``skip_unchanged``, a directory is not scanned if its table is unchanged since its last complete scan.
    Nothing is appended until the directory scans finish, and the ``profile_runs`` row is written last.
    """
    spark, run_id = lake.spark, new_run_id()
    databases = list_databases(spark, catalog).filter(
        build_name_filter(database=database)
    )
    if database is not None and databases.isEmpty():
        raise LookupError(f"There is no database {database}")
    tables = list_tables_in_databases(databases)
    outputs = {
        "database_listings": databases,
        "table_listings": tables.withColumn("is_temporary", F.lit(False)),
    }
    if depth >= CollectionDepth.DETAILS:
        details, stored_logs = describe_catalog_tables(tables, run_id)
        outputs["table_details"] = details
        if depth >= CollectionDepth.STORAGE:
            outputs |= _walk_folders(lake, details, skip_unchanged)
            archive_stored_logs(lake, stored_logs, run_id)

    def append_output(table: str) -> None:
        df = (
            outputs[table]
            if table in outputs
            else create_local_df(spark, [], RAW_TABLES[table])
        )
        conform_to_raw_schema(df, table, run_id).write.mode("append").parquet(
            lake.path_of(table)
        )

    # Create missing raw tables even if this run has no rows for them, so every report's input exists.
    tables_to_write = [
        table for table in RAW_TABLES if table in outputs or not lake.has(table)
    ]
    run_concurrently(
        spark, *(partial(append_output, table) for table in tables_to_write)
    )
    outputs["profile_runs"] = spark.range(1).select(
        F.timestamp_millis(F.lit(run_id)).alias("started_at")
    )
    append_output("profile_runs")
    return run_id


def _walk_folders(
    lake: Lake, details: DataFrame, skip_unchanged: bool
) -> dict[str, DataFrame]:
    tables_to_scan = details
    if skip_unchanged and lake.has("profile_runs"):
        tables_to_scan = rescan_plan(
            details, lake.entries, lake.failures, lake.runs
        ).filter("rescan")
    listing = list_storage(
        tables_to_scan.select(F.col("location").alias("table_path")),
        skip_unreadable=True,
    )
    return {"storage_entries": listing.entries, "listing_failures": listing.failures}
