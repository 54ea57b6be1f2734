"""Per-table recommendations for partitioning, target file size, and vacuum and compaction schedules."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesounder.functions import paths, units
from lakesounder.functions.columns import coalesce_zero
from lakesounder.operators.files import SMALL_FILE_BYTES
from lakesounder.operators.merging import get_latest_per_key
from lakesounder.operators.tables import (
    declared_partition_columns,
    described,
    filter_latest_run_per_database,
)
from lakesounder.scaling.scratch import materialize
from lakesounder.sources.schemas import TABLE_KEY


@dataclass(frozen=True)
class LayoutPolicy:
    """Heuristic thresholds for layout recommendations."""

    # A partition level justifies its extra files only if its average partition is at least this large...
    min_partition_bytes: int = units.GB
    # ...and no single partition exceeds this fraction of the table.
    max_partition_share: float = 0.8
    # Target file count. File size scales with table size in powers of two, clamped to the bounds below.
    files_per_table: int = 4000
    min_file_bytes: int = 128 * units.MB
    max_file_bytes: int = units.GB
    # Halve the target file size if at least this fraction of commits are row-level, since those rewrite whole files.
    row_level_share: float = 0.5
    # Vacuum before removed files reach this fraction of the table size; compact before this many small files accumulate.
    tolerated_waste: float = 0.1
    tolerated_small_files: int = 50
    # Available maintenance intervals in days, in ascending order.
    schedules: tuple[int, ...] = (1, 7, 30, 90)


DEFAULT_POLICY = LayoutPolicy()


def recommend_table_layout(
    details: DataFrame,
    files: DataFrame,
    write_patterns: DataFrame,
    vacuum_impact: DataFrame,
    policy: LayoutPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return one row of recommendations and supporting metrics for each existing table that has a location.

    ``files`` holds the data files from the latest listings. ``write_patterns`` comes from
    ``habits.summarize_write_patterns`` and ``vacuum_impact`` from ``cleanup.estimate_vacuum_impact``. The ``vacuum_now``
    and ``compact_now`` flags reflect the current backlog, while the schedules reflect ongoing writes. A schedule is null
    if the log shows no need for it. Vacuum is never recommended for a table with ``endangered_files``, since it would
    break another table.
    """
    folder_totals = materialize(_aggregate_folder_totals(files))
    # A single small file in a folder has nothing to be compacted with.
    mergeable_files = F.sum(F.greatest(F.col("small_files") - 1, F.lit(0))).alias(
        "mergeable_files"
    )
    storage_totals = folder_totals.groupBy("location").agg(
        F.sum("bytes").alias("listed_bytes"), mergeable_files
    )
    tables = materialize(
        _get_current_tables(details)
        .join(storage_totals, "location", "left")
        .withColumn("size_bytes", F.coalesce("size_bytes", "listed_bytes"))
    )
    table_profiles = (
        tables.join(
            _recommend_partition_depth(tables, folder_totals, policy),
            list(TABLE_KEY),
            "left",
        )
        .withColumn("table_root", paths.without_trailing_slashes("location"))
        .join(
            write_patterns.join(vacuum_impact, "table_root", "full"),
            "table_root",
            "left",
        )
        .fillna(0, ["deletable_bytes", "endangered_files"])
        .withColumn("partition_advice", _recommend_partitioning(policy))
    )

    recommended_cols = (
        F.when(F.col("partition_advice") == "partition", F.array("date_column"))
        .when(F.col("partition_advice") == "unknown", F.col("declared"))
        .otherwise(F.slice("declared", 1, coalesce_zero("worthwhile_depth")))
    )
    vacuum_threshold_bytes = F.col("size_bytes") * policy.tolerated_waste
    can_vacuum = F.col("endangered_files") == 0
    days_until_vacuum = F.try_divide(vacuum_threshold_bytes, "removed_bytes_per_day")
    days_until_compaction = F.try_divide(
        F.lit(policy.tolerated_small_files), "small_files_per_day"
    )
    return table_profiles.select(
        *TABLE_KEY,
        "location",
        F.array_join("declared", ",").alias("partition_columns"),
        "partition_advice",
        F.array_join(recommended_cols, ",").alias("recommended_partition_columns"),
        units.integer_divide(_target_file_bytes(policy), units.MB)
        .cast("int")
        .alias("target_file_mb"),
        (
            can_vacuum
            & (F.col("deletable_bytes") > coalesce_zero(vacuum_threshold_bytes))
        ).alias("vacuum_now"),
        F.when(can_vacuum, _choose_schedule(days_until_vacuum, policy)).alias(
            "vacuum_every_days"
        ),
        (F.col("mergeable_files") >= policy.tolerated_small_files).alias("compact_now"),
        _choose_schedule(days_until_compaction, policy).alias("compact_every_days"),
        "size_bytes",
        "listed_bytes",
        "deletable_bytes",
        "endangered_files",
        "mergeable_files",
        "row_level_share",
        "removed_bytes_per_day",
        "small_files_per_day",
    )


def _get_current_tables(details: DataFrame) -> DataFrame:
    """Return the latest valid details of each table in its database's latest run, even if that run failed to describe it."""
    latest_details = get_latest_per_key(
        described(details, "location", "size_bytes", declared_partition_columns()),
        TABLE_KEY,
    )
    current_keys = filter_latest_run_per_database(details).select(*TABLE_KEY).distinct()
    return (
        latest_details.dropna(subset="location")
        .join(current_keys, list(TABLE_KEY))
        .drop("run_id")
    )


def _aggregate_folder_totals(files: DataFrame) -> DataFrame:
    folder = paths.parent_folder("relative_path").alias("folder")
    return files.groupBy(F.col("table_path").alias("location"), folder).agg(
        F.sum("size_bytes").alias("bytes"),
        F.count_if(F.col("size_bytes") < SMALL_FILE_BYTES).alias("small_files"),
    )


def _recommend_partition_depth(
    tables: DataFrame, folder_totals: DataFrame, policy: LayoutPolicy
) -> DataFrame:
    """Return, per table, the largest number of leading partition columns that meets the size and skew thresholds.

    Partition counts come from storage. Table size comes from the current version, since storage includes old versions.
    """

    def explode_prefixes(array_col: Column) -> Column:
        return F.explode(
            F.transform(array_col, lambda _, index: F.slice(array_col, 1, index + 1))
        )

    level_stats = (
        folder_totals.withColumn(
            "segments", explode_prefixes(paths.folder_segments("folder"))
        )
        .groupBy("location", "segments")
        .agg(F.sum("bytes").alias("bytes"))
        .groupBy("location", F.transform("segments", paths.partition_key).alias("keys"))
        .agg(
            F.count("*").alias("partitions"),
            F.try_divide(F.max("bytes"), F.sum("bytes")).alias("largest_share"),
        )
    )
    meets_min_size = (
        F.col("size_bytes") / F.col("partitions") >= policy.min_partition_bytes
    )
    return (
        tables.withColumn("keys", explode_prefixes(F.col("declared")))
        .join(level_stats, ["location", "keys"])
        .filter(meets_min_size & (F.col("largest_share") <= policy.max_partition_share))
        .groupBy(*TABLE_KEY)
        .agg(F.max(F.array_size("keys")).alias("worthwhile_depth"))
    )


def _recommend_partitioning(policy: LayoutPolicy) -> Column:
    """Return the recommended partitioning action for a table.

    One of ``keep``, ``coarsen`` (drop trailing partition columns), ``unpartition``, ``partition`` (by day, when daily
    growth reaches the minimum partition size) or ``unknown``. The result is ``unknown`` if a table needs daily
    partitioning but has no date column, or if a large partitioned table has no file listing.
    """
    declared_depth = F.array_size("declared")
    recommended_depth = coalesce_zero("worthwhile_depth")
    needs_daily_partitions = F.col("net_bytes_per_day") >= policy.min_partition_bytes
    daily_partition_advice = F.when(
        F.col("date_column").isNotNull(), "partition"
    ).otherwise("unknown")
    return (
        F.when(
            declared_depth == 0,
            F.when(needs_daily_partitions, daily_partition_advice).otherwise("keep"),
        )
        .when(F.col("size_bytes") < policy.min_partition_bytes, "unpartition")
        .when(F.col("listed_bytes").isNull(), "unknown")
        .when(recommended_depth == declared_depth, "keep")
        .when(recommended_depth > 0, "coarsen")
        .otherwise("unpartition")
    )


def _target_file_bytes(policy: LayoutPolicy) -> Column:
    scaled_bytes = units.power_of_two_floor(
        units.integer_divide(coalesce_zero("size_bytes"), policy.files_per_table)
    )
    clamped_bytes = F.least(
        F.greatest(scaled_bytes, F.lit(policy.min_file_bytes)),
        F.lit(policy.max_file_bytes),
    )
    return F.when(
        F.col("row_level_share") >= policy.row_level_share,
        units.integer_divide(clamped_bytes, 2),
    ).otherwise(clamped_bytes)


def _choose_schedule(days_until_due: Column, policy: LayoutPolicy) -> Column:
    """Return the longest interval within ``days_until_due``, falling back to the shortest, or null if never due."""
    longest_interval = F.array_max(
        F.filter(F.lit(list(policy.schedules)), lambda days: days <= days_until_due)
    )
    return F.when(
        days_until_due.isNotNull(),
        F.coalesce(longest_interval, F.lit(policy.schedules[0])),
    )
