"""Reports on files listed by directory walks. ``files`` is the output of ``walks.distinct_files`` or a subset of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakesounder.functions import paths, units
from lakesounder.functions.columns import flag, total
from lakesounder.operators import walks
from lakesounder.operators.runs import with_run_metadata
from lakesounder.operators.tables import DELTA, described
from lakesounder.scaling.joins import Lookup
from lakesounder.scaling.ordering import (
    with_row_number_in_few_groups,
    with_totals_by_step,
)
from lakesounder.sources.schemas import RUN_TABLE_KEY, WALK_KEY

SMALL_FILE_BYTES = 32 * units.MB
TARGET_FILE_BYTES = 128 * units.MB

# Pairs of tier name and exclusive upper bound on file age in days. Older files are cold.
AGE_TIERS = (("hot", 7), ("warm", 30), ("cool", 180))


def file_stats(files: DataFrame) -> DataFrame:
    """Classify each file as a partition file, log file or neither by the first segment of its relative path.

    ``partition_dir`` uses the lenient rule, which treats a root file such as ``_SUCCESS`` as a partition but not a
    folder such as ``fmt=parquet``. ``strict_partition_dir`` requires a ``key=value`` folder.
    """
    return files.withColumn("sub_path", walks.sub_path()).select(
        *WALK_KEY,
        walks.full_path(),
        "size_bytes",
        "sub_path",
        flag(paths.counts_as_partition("sub_path")).alias("partition_dir"),
        flag(paths.is_log_folder("sub_path")).alias("delta_log_dir"),
        flag(paths.in_partition_folder("relative_path")).alias("strict_partition_dir"),
    )


def table_files(details: DataFrame, entries: DataFrame) -> DataFrame:
    """Join each described table to the files listed at its location in the same run."""
    tables = Lookup(
        walks.filter_walked_tables(
            described(details, F.col("location").alias("table_path")), entries
        ),
        WALK_KEY,
    )
    return tables.join(
        walks.distinct_files(entries), "relative_path", skewed_like=entries
    ).select(
        *RUN_TABLE_KEY,
        "table_path",
        walks.full_path(),
        paths.entry_name("relative_path").alias("name"),
        "size_bytes",
        F.timestamp_millis("modification_time").alias("modified_at"),
    )


def files_by_size(files: DataFrame, max_file_count: int | None = None) -> DataFrame:
    """Rank files by descending size, both within their run and within their walk.

    If ``max_file_count``, an upper bound on the number of files, is given, each task sorts a bounded number of rows.
    """
    # The full path is the tiebreaker, but it is only built for the comparison and in the final projection.
    sort_keys = [
        F.desc("size_bytes"),
        paths.below("table_path", "relative_path"),
        "table_path",
    ]
    file_sizes = files.select(*WALK_KEY, "relative_path", "size_bytes")
    ranked_in_run = with_row_number_in_few_groups(
        file_sizes,
        ["run_id"],
        sort_keys,
        "sort_position",
        max_file_count,
        walks.entry_order(),
    )
    # Files have the same relative order in a walk as in its run, so reuse the run rank instead of comparing paths again.
    ranked = with_totals_by_step(
        ranked_in_run,
        WALK_KEY,
        "sort_position",
        {"table_position": F.lit(1)},
        max_file_count,
    )
    return ranked.select(
        *WALK_KEY, walks.full_path(), "size_bytes", "sort_position", "table_position"
    )


def storage_footprint(files: DataFrame) -> DataFrame:
    """Return the total file count and size of the table folder per walk, including all versions and the log."""
    totals = files.groupBy(*WALK_KEY).agg(
        F.count("*").alias("total_file_count"),
        F.sum("size_bytes").alias("total_size_bytes"),
    )
    return totals.withColumn("total_size_gb", units.gigabytes("total_size_bytes"))


def join_walk_stats(
    tables: DataFrame, walk_stats: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join tables to per-walk statistics on ``run_id`` and ``location``.

    Files are pre-aggregated per walk, so even a very large table is a single row. Skew from many tables sharing one
    location is left to AQE.
    """
    return tables.join(
        walk_stats.withColumnRenamed("table_path", "location"),
        ["run_id", "location"],
        how,
    )


def vacuum_opportunities(stats: DataFrame, footprint: DataFrame) -> DataFrame:
    """Compare each table's current size and file count with its storage footprint.

    The difference includes the log and files still within retention, so it indicates which tables to investigate, not
    what is safe to delete.
    """
    return join_walk_stats(stats.dropna(subset="location"), footprint).select(
        *RUN_TABLE_KEY,
        "format",
        "location",
        F.col("size_gb").alias("table_size_gb"),
        F.col("num_files").alias("table_file_count"),
        "total_size_gb",
        "total_file_count",
    )


def data_file_totals(entries: DataFrame) -> DataFrame:
    """Return data file count, size and latest modification time per walk, with zero totals if it has no data files."""
    is_data = paths.is_file("relative_path", "size_bytes") & ~paths.is_hidden(
        "relative_path"
    )
    return (
        walks.deduplicate_entries(walks.listed_entries(entries))
        .withColumn("is_data", is_data)
        .groupBy(*WALK_KEY)
        .agg(
            F.count_if("is_data").alias("num_files"),
            total("size_bytes", F.col("is_data")).alias("size_bytes"),
            F.timestamp_millis(
                F.max(F.when(F.col("is_data"), F.col("modification_time")))
            ).alias("last_modified"),
        )
    )


def describe_plain_tables(details: DataFrame, entries: DataFrame) -> DataFrame:
    """File count, size and last change of the tables that have no transaction log, from the walks of their folders."""
    non_delta_tables = described(
        details.filter(F.col("format") != DELTA), "format", "location"
    ).dropna(subset="location")
    walk_keys = non_delta_tables.select(
        F.col("location").alias("table_path"), "run_id"
    ).distinct()
    return join_walk_stats(
        non_delta_tables, data_file_totals(walks.filter_by_walks(entries, walk_keys))
    ).select(
        *RUN_TABLE_KEY,
        "format",
        "num_files",
        "size_bytes",
        units.average_file_mb("size_bytes", "num_files").alias("avg_file_size_mb"),
        "last_modified",
    )


def small_file_report(
    files: DataFrame,
    small_bytes: int = SMALL_FILE_BYTES,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Report each table's small file totals and its target file count after compacting each folder."""
    is_small = F.col("size_bytes") < small_bytes
    folder_totals = files.groupBy(
        "table_path", paths.parent_folder("relative_path")
    ).agg(
        F.count("*").alias("data_files"),
        F.sum("size_bytes").alias("data_bytes"),
        F.count_if(is_small).alias("small_files"),
        total("size_bytes", is_small).alias("small_bytes"),
    )
    target_files = F.greatest(
        units.integer_divide(F.col("data_bytes") + (target_bytes - 1), target_bytes),
        F.lit(1),
    )
    return folder_totals.groupBy("table_path").agg(
        *(
            F.sum(name).alias(name)
            for name in ("data_files", "data_bytes", "small_files", "small_bytes")
        ),
        (F.sum("small_files") / F.sum("data_files")).alias("small_share"),
        F.sum(target_files).alias("target_files"),
    )


def file_size_histogram(files: DataFrame) -> DataFrame:
    """Return file and byte totals per table in power-of-two size buckets, at most 64 rows per table."""
    buckets = files.groupBy(
        "table_path", units.power_of_two_floor("size_bytes").alias("bucket_bytes")
    ).agg(F.count("*").alias("file_count"), F.sum("size_bytes").alias("total_bytes"))
    table_window = Window.partitionBy("table_path")
    share = F.sum("file_count").over(table_window.orderBy("bucket_bytes")) / F.sum(
        "file_count"
    ).over(table_window)
    return buckets.withColumn("cumulative_file_share", share)


def storage_age_tiers(files: DataFrame, runs: DataFrame) -> DataFrame:
    """Return file and byte totals per table and age tier, based on file age at listing time.

    Files with a null, zero or future modification time are assigned to the ``unknown`` tier.
    """
    modified_micros = F.try_multiply("modification_time", F.lit(1000))
    age_micros = F.unix_micros("started_at") - F.when(
        modified_micros > 0, modified_micros
    )
    tier = F.when(F.col("age").isNull() | (F.col("age") < 0), "unknown")
    for name, max_age_days in AGE_TIERS:
        tier = tier.when(F.col("age") < max_age_days * units.MICROS_PER_DAY, name)
    tier_totals = (
        with_run_metadata(files, runs, "started_at")
        .withColumn("age", age_micros)
        .groupBy("table_path", tier.otherwise("cold").alias("tier"))
        .agg(F.count("*").alias("file_count"), F.sum("size_bytes").alias("total_bytes"))
    )
    walk_bytes = F.sum("total_bytes").over(Window.partitionBy("table_path"))
    return tier_totals.withColumn("byte_share", F.try_divide("total_bytes", walk_bytes))


def folder_sizes(entries: DataFrame) -> DataFrame:
    """Return recursive file and byte totals for every folder, given the raw entries of one walk per table.

    Files are pre-aggregated by parent folder, and only those totals are rolled up to ancestor folders.
    """
    is_file = paths.is_file("relative_path", "size_bytes")
    folder_path = F.when(is_file, paths.parent_folder("relative_path")).otherwise(
        F.col("relative_path")
    )
    direct_totals = (
        walks.deduplicate_entries(walks.listed_entries(entries))
        .groupBy("table_path", F.concat(F.lit("/"), folder_path).alias("own_folder"))
        .agg(F.count_if(is_file).alias("files"), F.sum("size_bytes").alias("bytes"))
    )
    return (
        direct_totals.select(
            "*",
            F.posexplode(paths.folder_prefixes("own_folder")).alias("depth", "folder"),
        )
        .groupBy("table_path", "folder", "depth")
        .agg(
            F.sum("files").alias("file_count"),
            F.sum("bytes").alias("total_bytes"),
            total("files", F.col("folder") == F.col("own_folder")).alias(
                "direct_files"
            ),
        )
    )
