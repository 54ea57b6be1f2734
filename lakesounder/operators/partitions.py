"""Reports on the physical partition layout in storage. ``files`` is the output of ``walks.distinct_files``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesounder.functions import paths, units
from lakesounder.functions.columns import total
from lakesounder.operators import walks
from lakesounder.operators.tables import declared_partition_columns, described
from lakesounder.scaling.joins import join_lookup
from lakesounder.scaling.ordering import (
    median_of_ranked,
    with_row_number,
    with_row_number_and_count,
)
from lakesounder.scaling.scratch import materialize, stage
from lakesounder.sources.schemas import RUN_TABLE_KEY, WALK_KEY


def sub_path_totals(files: DataFrame) -> DataFrame:
    """Aggregate ``file_count`` and ``size_bytes`` by walk and first path segment, flagging ``strict`` partitions.

    Files matching neither the loose nor the strict rule share a null ``sub_path``, so a flat table is a single row.
    """
    segment = paths.first_segment("relative_path")
    is_strict = paths.in_partition_folder("relative_path")
    return files.groupBy(
        *WALK_KEY,
        F.when(paths.counts_as_partition(segment) | is_strict, segment).alias(
            "sub_path"
        ),
    ).agg(
        F.count("*").alias("file_count"),
        F.sum("size_bytes").alias("size_bytes"),
        F.bool_or(is_strict).alias("strict"),
    )


def partition_count(sub_paths: DataFrame) -> DataFrame:
    """Count each walk's first-level partitions under the loose and strict rules, from ``sub_path_totals``."""
    return sub_paths.groupBy(*WALK_KEY).agg(
        F.count_if(paths.counts_as_partition("sub_path")).alias("partitions_count"),
        F.count_if("strict").alias("strict_partitions_count"),
    )


def partition_skew(sub_paths: DataFrame) -> DataFrame:
    """Rank first-level partitions in ``sub_path_totals`` largest first, with size, file count and average file size."""
    partitions = sub_paths.filter(paths.counts_as_partition("sub_path")).drop("strict")
    return with_row_number(
        partitions, WALK_KEY, [F.desc("size_bytes"), "sub_path"], "sort_position"
    ).select(
        *WALK_KEY,
        "sub_path",
        units.bytes_to_mb("size_bytes").alias("partition_mb"),
        F.col("file_count").alias("files_per_partition"),
        units.average_file_mb("size_bytes", "file_count", places=3).alias(
            "avg_file_size_mb"
        ),
        "sort_position",
    )


def find_hot_partitions(sub_paths: DataFrame, min_percent: int = 1) -> DataFrame:
    """Return the partitions that hold at least ``min_percent`` of a run's partition files, from ``sub_path_totals``.

    Counts are exact. Deduplicating the entries is the expensive step, so approximate counting would save nothing.
    """
    partitions = sub_paths.filter(paths.counts_as_partition("sub_path")).select(
        *WALK_KEY, "sub_path", "file_count"
    )
    partitions = materialize(partitions)
    run_totals = partitions.groupBy("run_id").agg(
        F.sum("file_count").alias("run_files")
    )
    return (
        partitions.join(F.broadcast(run_totals), "run_id")
        .filter(F.col("file_count") * 100 >= F.col("run_files") * min_percent)
        .select(
            "run_id",
            "table_path",
            "sub_path",
            "run_files",
            F.col("file_count").alias("file_estimate"),
        )
    )


def partition_skew_score(files: DataFrame) -> DataFrame:
    """Compute each table's largest and median ``key=value`` partition size, their ratio and the Gini coefficient.

    The Gini coefficient is defined over all pairs of partitions but computed from ranks: the partition at position
    p of n, largest first, is the larger in n - p pairs and the smaller in p - 1.
    """
    sizes = sub_path_totals(files.filter(paths.in_partition_folder("relative_path")))
    ranked = with_row_number_and_count(
        sizes.select("table_path", "sub_path", "size_bytes"),
        ["table_path"],
        [F.desc("size_bytes"), "sub_path"],
    )
    pair_weight = (F.col("group_rows") + 1 - 2 * F.col("position")).cast(
        "decimal(18,0)"
    )
    scores = ranked.groupBy("table_path").agg(
        F.count("*").alias("partitions"),
        F.min_by("sub_path", "position").alias("largest_partition"),
        F.max("size_bytes").alias("largest_bytes"),
        median_of_ranked("size_bytes").alias("median_bytes"),
        F.sum(pair_weight * F.col("size_bytes").cast("decimal(19,0)"))
        .cast("double")
        .alias("differences"),
        F.sum("size_bytes").cast("double").alias("table_bytes"),
    )
    return scores.withColumns(
        {
            "skew_ratio": F.try_divide("largest_bytes", "median_bytes"),
            "gini": F.try_divide(
                "differences", F.col("partitions") * F.col("table_bytes")
            ),
        }
    ).drop("differences", "table_bytes")


def folder_totals(files: DataFrame) -> DataFrame:
    """Aggregate file count, bytes and minimum relative path by walk and folder, excluding files in subfolders."""
    return files.groupBy(
        *WALK_KEY, paths.parent_folder("relative_path").alias("folder")
    ).agg(
        F.count("*").alias("file_count"),
        F.sum("size_bytes").alias("size_bytes"),
        F.min("relative_path").alias("first_file"),
    )


def partition_key_profile(folders: DataFrame) -> DataFrame:
    """Profile ``folder_totals`` by table, level and partition key: cardinality, top value by size and null bytes."""
    group_keys = ["table_path", "level", "partition_key"]
    value_totals = (
        folders.select(
            "*", F.posexplode(paths.folder_segments("folder")).alias("index", "segment")
        )
        .filter(paths.is_key_value("segment"))
        .withColumns(
            {
                "level": F.col("index") + 1,
                "partition_key": paths.partition_key("segment"),
            }
        )
        .groupBy(*group_keys, paths.partition_value("segment").alias("value"))
        .agg(
            F.sum("file_count").alias("file_count"),
            F.sum("size_bytes").alias("size_bytes"),
        )
    )
    has_value = F.col("value").isNotNull()
    return value_totals.groupBy(*group_keys).agg(
        F.sum("file_count").alias("file_count"),
        F.sum("size_bytes").alias("total_bytes"),
        F.count("value").alias("distinct_values"),
        total("size_bytes", ~has_value).alias("null_bytes"),
        F.min(F.when(has_value, F.struct(-F.col("size_bytes"), "value")))[
            "value"
        ].alias("top_value"),
        F.max(F.when(has_value, F.col("size_bytes"))).alias("top_value_bytes"),
    )


def partition_layout_check(details: DataFrame, folders: DataFrame) -> DataFrame:
    """Check ``folder_totals`` against each table's declared partition columns, and count the misplaced files.

    Each folder is checked once per distinct layout declared for its location, regardless of how many tables share it.
    """
    folders = stage(folders)
    layout_key = [*WALK_KEY, "declared"]
    tables = described(
        details, F.col("location").alias("table_path"), declared_partition_columns()
    )
    tables = materialize(walks.filter_walked_tables(tables, folders))

    # zip_with pads the shorter array with nulls, so a folder of the wrong depth also fails the check.
    matches = F.zip_with(
        paths.folder_segments("folder"),
        "declared",
        lambda segment, key: segment.startswith(F.concat(key, F.lit("="))),
    )
    is_misplaced = ~F.col("fits")
    layout_stats = (
        join_lookup(folders, tables.select(*layout_key).distinct(), WALK_KEY, "folder")
        .withColumn("fits", F.forall(matches, lambda match: match.eqNullSafe(True)))
        .groupBy(*layout_key)
        .agg(
            F.array_size("declared").alias("declared_levels"),
            F.sum("file_count").alias("data_files"),
            F.count_if(F.col("fits") & (F.col("folder") != "")).alias(
                "leaf_partitions"
            ),
            total("file_count", is_misplaced).alias("misplaced_files"),
            total("size_bytes", is_misplaced).alias("misplaced_bytes"),
            F.min(F.when(is_misplaced, F.col("first_file"))).alias("first_misplaced"),
        )
    )
    return tables.join(layout_stats, layout_key).select(
        *RUN_TABLE_KEY, *layout_stats.drop(*layout_key).columns
    )
