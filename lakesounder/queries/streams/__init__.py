"""Reports that replay all of a lake's rows through a streaming job and return its sink table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakesounder.inventory import Inventory, saves
from lakesounder.sources.lake import Lake
from lakesounder.sources.schemas import TABLE_KEY
from lakesounder.streaming import logs, profiles
from lakesounder.streaming.runner import StreamJob, replay


def _replay_and_read_table(
    spark: SparkSession, lake_dir: str, job: StreamJob, table_name: str
) -> DataFrame:
    inventory = Inventory.scratch(spark)
    replay(job, Lake(spark, lake_dir), inventory)
    return inventory.table(table_name).read()


def stream_table_stats(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Compute table statistics incrementally from a stream of table details."""
    stats = _replay_and_read_table(
        spark, lake_dir, profiles.TableStatsStream(), saves.TABLE_STATS
    )
    metric_columns = (
        "num_files",
        "size_bytes",
        "size_gb",
        "avg_file_size_mb",
        "partition_flag",
    )
    return stats.select(*TABLE_KEY, "run_id", *metric_columns)


def stream_storage_footprint(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Compute each table's storage totals incrementally from a stream of listing entries."""
    return _replay_and_read_table(
        spark, lake_dir, profiles.FootprintStream(), profiles.FOOTPRINT
    )


def stream_live_snapshot(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Compute each table's current file count and size incrementally from a stream of log lines."""
    return _replay_and_read_table(
        spark, lake_dir, logs.LiveSnapshotStream(), logs.LIVE_SNAPSHOT
    )


def stream_daily_writes(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Aggregate commits, files and bytes written per table and day from a stream of log lines."""
    return _replay_and_read_table(
        spark,
        lake_dir,
        logs.WriteActivityStream([logs.DAILY_WRITES]),
        logs.DAILY_WRITES,
    )


def stream_write_sessions(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Sessionize each table's writes from a stream of log lines. Gaps between sessions can be used for maintenance."""
    return _replay_and_read_table(
        spark,
        lake_dir,
        logs.WriteActivityStream([logs.WRITE_SESSIONS]),
        logs.WRITE_SESSIONS,
    )


def stream_small_file_alerts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Generate alerts from a stream of log lines for tables that receive many small files within a day."""
    return _replay_and_read_table(
        spark,
        lake_dir,
        logs.WriteActivityStream([logs.SMALL_FILE_ALERTS]),
        logs.SMALL_FILE_ALERTS,
    )
