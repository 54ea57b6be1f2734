"""Reports on delta tables, from their transaction logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesounder.operators import commits, schema_history, sharing, snapshots
from lakesounder.sources.lake import Lake
from lakesounder.sources.log_actions import (
    COMMIT_INFO,
    FILE_COLUMNS,
    METADATA,
    may_contain,
    parse_actions,
    materialize_actions,
)


def describe_table(
    spark: SparkSession, lake_dir: str, table_root: str | None = None
) -> DataFrame:
    """Return the current file count, size, identity, partitioning and protocol of one or all Delta tables."""
    lake = Lake(spark, lake_dir)
    table_filter = (
        F.lit(True)
        if table_root is None
        else F.col("table_root") == table_root.rstrip("/")
    )
    details = snapshots.Snapshots(
        lake.log_lines.filter(table_filter), lake.checkpoints.filter(table_filter)
    ).describe()
    return details.withColumn(
        "partition_columns", F.array_join("partition_columns", ",")
    ).drop("properties")


def log_health(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Flag corrupt or slow-to-load logs: missing commits, truncated lines, and invalid or stale checkpoints."""
    lake = Lake(spark, lake_dir)
    return snapshots.log_health(parse_actions(lake.log_lines, []), lake.checkpoints)


def checkpoint_audit(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Check whether the files in each table's latest checkpoint exactly match those derived from its commits."""
    lake = Lake(spark, lake_dir)
    return snapshots.checkpoint_audit(
        materialize_actions(lake.log_lines), lake.checkpoints
    )


def row_counts_from_log(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return the row count of each Delta table without scanning its data."""
    return snapshots.row_counts_from_log(
        materialize_actions(Lake(spark, lake_dir).log_lines, "num_records")
    )


def live_partition_stats(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return the file count, size and row count of each leaf partition in the current version."""
    actions = materialize_actions(
        Lake(spark, lake_dir).log_lines, "num_records", "partition_values"
    )
    return snapshots.live_partition_stats(actions)


def snapshot_history(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return the file count and size of each table version, with the operation that created it."""
    return commits.snapshot_history(
        materialize_actions(Lake(spark, lake_dir).log_lines, "operation")
    )


def stale_table_details(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Descriptions whose figures disagree with the transaction log as it stood at the time."""
    lake = Lake(spark, lake_dir)
    return commits.stale_table_details(
        lake.details, snapshot_history(spark, lake_dir), lake.runs
    )


def write_churn_by_operation(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Aggregate bytes added and removed per table and operation to show which operations leave old versions."""
    return commits.write_churn_by_operation(
        materialize_actions(Lake(spark, lake_dir).log_lines, "operation")
    )


def unusual_commits(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Find commits whose write volume is a high or low outlier for their table and operation."""
    return commits.unusual_commits(
        parse_actions(Lake(spark, lake_dir).log_lines, [*FILE_COLUMNS, "operation"])
    )


def schema_changes(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Find commits that changed a table's columns, partitioning or properties."""
    lines = Lake(spark, lake_dir).log_lines.filter(
        may_contain(METADATA) | may_contain(COMMIT_INFO)
    )
    return schema_history.schema_changes(
        parse_actions(lines, ["operation", "meta_data", "table_schema"])
    )


def clone_lineage(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Trace each clone through any intermediate clones to its original source table."""
    lines = Lake(spark, lake_dir).log_lines.filter(may_contain(sharing.CLONE_OPERATION))
    return sharing.clone_lineage(parse_actions(lines, ["operation", "source_root"]))


def shared_storage_groups(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Group tables that share files, so they can be vacuumed together and their storage counted once."""
    return sharing.shared_storage_groups(
        materialize_actions(Lake(spark, lake_dir).log_lines)
    )


def borrowed_files(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Report the source files that shallow clones reference, and which a VACUUM of the source table would delete."""
    return sharing.borrowed_files(materialize_actions(Lake(spark, lake_dir).log_lines))
