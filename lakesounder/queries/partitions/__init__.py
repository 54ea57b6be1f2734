"""Partition reports based on listings of table directories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakesounder.operators import candidates, partitions, walks
from lakesounder.scaling.frames import ensure_parallelism
from lakesounder.sources.lake import Lake

PROFILED_TABLES = ("lineitem", "orders", "events")


def partition_count(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Count each table's first-level partitions on storage."""
    # Duplicate entries do not affect the partition count, so skip deduplication to avoid a shuffle.
    listed_files = walks.listed_files(Lake(spark, lake_dir).entries)
    return partitions.partition_count(partitions.sub_path_totals(listed_files))


def partition_skew(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return the size, file count and average file size of each first-level partition, largest first."""
    return partitions.partition_skew(
        partitions.sub_path_totals(walks.distinct_files(Lake(spark, lake_dir).entries))
    )


def partition_skew_score(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Score each table's partition skew to identify the most skewed tables."""
    return partitions.partition_skew_score(
        walks.newest_data_files(Lake(spark, lake_dir).entries)
    )


def approx_crowded_partitions(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Find hot partitions that each contain at least 1% of a run's partition files."""
    return partitions.find_hot_partitions(
        partitions.sub_path_totals(walks.distinct_files(Lake(spark, lake_dir).entries))
    )


def partition_key_profile(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Profile the values, largest value and null partition of each partition key at each level."""
    folder_totals = partitions.folder_totals(
        walks.newest_data_files(Lake(spark, lake_dir).entries)
    )
    return partitions.partition_key_profile(folder_totals)


def partition_layout_check(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Check whether each table's directory layout matches its declared partition columns."""
    lake = Lake(spark, lake_dir)
    folder_totals = partitions.folder_totals(
        walks.data_files(walks.distinct_files(lake.entries))
    )
    return partitions.partition_layout_check(lake.details, folder_totals)


def partition_candidates(
    spark: SparkSession, lake_dir: str, names: tuple[str, ...] = PROFILED_TABLES
) -> DataFrame:
    """Evaluate each column of the named Parquet tables as a partition key, by cardinality and skew."""
    lake = Lake(spark, lake_dir)
    tables = {
        name: ensure_parallelism(spark.read.parquet(lake.path_of(name)))
        for name in names
    }
    return candidates.partition_candidates(tables)
