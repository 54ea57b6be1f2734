"""Plans for maintenance, from the listings and the transaction logs together. Nothing is deleted or rewritten."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakesounder.operators import (
    advice,
    cleanup,
    habits,
    sharing,
    tables,
    time_travel,
    walks,
)
from lakesounder.sources.lake import Lake
from lakesounder.sources.log_actions import materialize_actions


def storage_breakdown(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Break down each table's directory into live, removed, log, hidden and untracked files."""
    lake = Lake(spark, lake_dir)
    return cleanup.storage_breakdown(
        lake.entries, materialize_actions(lake.log_lines), lake.runs
    )


def missing_live_files(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Find files referenced by a table's current version but missing from its listing."""
    lake = Lake(spark, lake_dir)
    return cleanup.missing_live_files(
        lake.entries, materialize_actions(lake.log_lines), lake.failures, lake.runs
    )


def time_travel_horizon(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return the oldest version from which each table's history can still be read."""
    lake = Lake(spark, lake_dir)
    return time_travel.time_travel_horizon(
        lake.entries, materialize_actions(lake.log_lines), lake.failures, lake.runs
    )


def orphaned_storage(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Find directories that contained files when last listed but are not referenced by any current table."""
    lake = Lake(spark, lake_dir)
    latest_listings = tables.filter_latest_run_per_database(
        lake.listings, lake.databases
    )
    return sharing.orphaned_storage(
        latest_listings, lake.details, lake.entries, materialize_actions(lake.log_lines)
    )


def vacuum_dry_run(spark: SparkSession, lake_dir: str) -> DataFrame:
    """List the files that VACUUM would delete with a seven-day retention period."""
    lake = Lake(spark, lake_dir)
    return cleanup.vacuum_dry_run(
        lake.entries, materialize_actions(lake.log_lines), lake.runs
    )


def retention_what_if(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Compute how many bytes of old versions each retention period would reclaim or retain."""
    return cleanup.retention_what_if(
        materialize_actions(Lake(spark, lake_dir).log_lines)
    )


def compaction_plan(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Group the small live files in each directory into compaction tasks of at most 128 MB."""
    return cleanup.compaction_plan(materialize_actions(Lake(spark, lake_dir).log_lines))


def recommend_table_layout(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Recommend partition columns, a target file size and maintenance schedules for each table."""
    lake = Lake(spark, lake_dir)
    files = walks.newest_data_files(lake.entries)
    actions = materialize_actions(lake.log_lines, "operation", "table_schema")
    vacuum_impact = cleanup.estimate_vacuum_impact(lake.entries, actions, lake.runs)
    return advice.recommend_table_layout(
        lake.details, files, habits.summarize_write_patterns(actions), vacuum_impact
    )
