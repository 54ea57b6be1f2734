"""File reports based on listings of table directories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakesounder.operators import chargeback, copies, files, listings, tables, walks
from lakesounder.operators.runs import is_latest_run
from lakesounder.sources.lake import Lake


def file_stats(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Classify each listed file as a partition file, a log file or neither."""
    return files.file_stats(walks.distinct_files(Lake(spark, lake_dir).entries))


def table_files(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Join each described table to the files found at its location."""
    lake = Lake(spark, lake_dir)
    return files.table_files(lake.details, lake.entries)


def files_by_size(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Rank each listed file by size within its table and within its run."""
    return files.files_by_size(walks.distinct_files(Lake(spark, lake_dir).entries))


def storage_footprint(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return the file count and size of each table's directory, including old versions and the transaction log."""
    return files.storage_footprint(walks.distinct_files(Lake(spark, lake_dir).entries))


def vacuum_opportunities(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Compare each table's current size with its storage footprint across all versions."""
    stats = tables.table_stats(Lake(spark, lake_dir).details)
    return files.vacuum_opportunities(stats, storage_footprint(spark, lake_dir))


def storage_chargeback(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Attribute each stored file once per run to the team that owns its directory."""
    lake = Lake(spark, lake_dir)
    return chargeback.storage_chargeback(lake.entries, lake.details, lake.runs)


def describe_plain_tables(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Files, size and last change of the tables that have no transaction log."""
    lake = Lake(spark, lake_dir)
    return files.describe_plain_tables(lake.details, lake.entries)


def small_file_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Count each table's small files and estimate its file count after compaction."""
    return files.small_file_report(
        walks.newest_data_files(Lake(spark, lake_dir).entries)
    )


def file_size_histogram(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Bin each table's files by size to show the distribution that an average hides."""
    return files.file_size_histogram(
        walks.newest_data_files(Lake(spark, lake_dir).entries)
    )


def storage_age_tiers(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Break down each table's storage by file age to find candidates for a cheaper storage tier."""
    lake = Lake(spark, lake_dir)
    return files.storage_age_tiers(
        walks.distinct_files(walks.get_latest_entries(lake.entries)), lake.runs
    )


def folder_sizes(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return the recursive file count and size of every directory in each table."""
    return files.folder_sizes(walks.get_latest_entries(Lake(spark, lake_dir).entries))


def duplicate_files(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Find duplicate data files across the lake and the bytes used by the copies."""
    listed_files = walks.listed_files(
        walks.get_latest_entries(Lake(spark, lake_dir).entries)
    )
    return copies.duplicate_files(walks.data_files(listed_files))


def listing_coverage(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Flag incomplete listings, whose totals are undercounted because of unreadable directories."""
    lake = Lake(spark, lake_dir)
    return listings.listing_coverage(lake.entries, lake.failures)


def file_churn(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Report added, removed, rewritten and unchanged files between consecutive listings of a table."""
    return listings.file_churn(Lake(spark, lake_dir).entries)


def rescan_plan(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Determine which table directories the next run must rescan and which it can skip."""
    lake = Lake(spark, lake_dir)
    return listings.rescan_plan(
        lake.details.filter(is_latest_run(lake.runs)),
        lake.entries,
        lake.failures,
        lake.runs,
    )
