"""Coverage, file churn and rescan planning for directory walks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakesounder.functions import paths
from lakesounder.functions.columns import coalesce_zero, total
from lakesounder.operators import walks
from lakesounder.operators.runs import with_run_metadata
from lakesounder.scaling.joins import join_lookup
from lakesounder.scaling.skew import SALTED_KEY, row_count
from lakesounder.sources.schemas import WALK_KEY


def entry_counts(entries: DataFrame) -> DataFrame:
    """Return ``file_count`` and ``folder_count`` for each walk."""
    is_file = paths.is_file("relative_path", "size_bytes")
    return (
        walks.deduplicate_entries(walks.listed_entries(entries))
        .groupBy(*WALK_KEY)
        .agg(
            F.count_if(is_file).alias("file_count"),
            F.count_if(~is_file).alias("folder_count"),
        )
    )


def listing_coverage(entries: DataFrame, failures: DataFrame) -> DataFrame:
    """Classify each attempted walk as complete, partial (unreadable subfolder) or failed (unreadable root)."""
    failure_stats = failures.groupBy(*WALK_KEY).agg(
        F.count_distinct("path").alias("failed_folders"),
        F.min("error").alias("first_error"),
        F.bool_or(F.col("path") == paths.below("table_path", F.lit(""))).alias(
            "root_failed"
        ),
    )
    status = (
        F.when(F.col("root_failed"), "failed")
        .when(F.col("failed_folders") > 0, "partial")
        .otherwise("complete")
    )
    counts = [
        coalesce_zero(name).alias(name)
        for name in ("file_count", "folder_count", "failed_folders")
    ]
    attempts = entry_counts(entries).join(failure_stats, list(WALK_KEY), "full")
    return attempts.select(*WALK_KEY, status.alias("status"), *counts, "first_error")


def filter_in_unreadable_folders(
    candidates: DataFrame, failures: DataFrame
) -> DataFrame:
    """Return the (table_path, run_id, path) rows whose path is under a folder that the walk could not read.

    Joining on each path's folder prefixes avoids comparing it with every failure in its walk.
    """
    prefixes = candidates.select(
        *WALK_KEY, "path", F.explode(paths.folder_prefixes("path")).alias("folder")
    )
    unreadable = failures.select(*WALK_KEY, F.col("path").alias("folder")).distinct()
    return (
        join_lookup(prefixes, unreadable, [*WALK_KEY, "folder"], "path", "left_semi")
        .drop("folder")
        .distinct()
    )


def file_churn(entries: DataFrame) -> DataFrame:
    """Count added, removed, changed and unchanged files between consecutive walks of each table.

    A single shuffle by path deduplicates entries and finds each file's previous observation. Only the aggregates are
    joined to the walk sequence: a file is in both walks if its previous observation is from the earlier one, and every
    other file was added or removed.
    """
    files = walks.deduplicate_entries_bounded(
        walks.listed_files(entries), row_count(entries)
    )
    file_window = Window.partitionBy(SALTED_KEY, "table_path", "relative_path").orderBy(
        "run_id"
    )
    lag_columns = {
        f"seen_{name}": F.lag(name).over(file_window)
        for name in ("run_id", "size_bytes", "modification_time")
    }
    same_mtime = F.col("seen_modification_time").eqNullSafe(F.col("modification_time"))
    file_totals = (
        files.withColumns(lag_columns)
        .groupBy(*WALK_KEY, "seen_run_id")
        .agg(
            F.count("*").alias("files"),
            F.sum("size_bytes").alias("bytes"),
            F.sum("seen_size_bytes").alias("seen_bytes"),
            F.count_if(
                same_mtime & (F.col("seen_size_bytes") == F.col("size_bytes"))
            ).alias("same_files"),
        )
    )

    table_window = Window.partitionBy("table_path").orderBy("run_id")
    walk_sequence = (
        entries.select(*WALK_KEY)
        .distinct()
        .withColumn("previous_run_id", F.lag("run_id").over(table_window))
    )
    in_both_walks = F.col("seen_run_id") == F.col("previous_run_id")
    walk_totals = (
        walk_sequence.join(file_totals, list(WALK_KEY), "left")
        .groupBy(*WALK_KEY, "previous_run_id")
        .agg(
            *(total(name).alias(name) for name in ("files", "bytes")),
            *(
                total(name, in_both_walks).alias(f"kept_{name}")
                for name in ("files", "bytes", "seen_bytes")
            ),
            total("same_files", in_both_walks).alias("same_files"),
        )
    )
    return walk_totals.select(
        *WALK_KEY,
        "previous_run_id",
        (F.col("files") - F.col("kept_files")).alias("new_files"),
        (F.col("bytes") - F.col("kept_bytes")).alias("new_bytes"),
        (F.lag("files").over(table_window) - F.col("kept_files")).alias("gone_files"),
        (F.lag("bytes").over(table_window) - F.col("kept_seen_bytes")).alias(
            "gone_bytes"
        ),
        (F.col("kept_files") - F.col("same_files")).alias("changed_files"),
        "same_files",
    ).dropna(subset="previous_run_id")


def rescan_plan(
    details: DataFrame, entries: DataFrame, failures: DataFrame, runs: DataFrame
) -> DataFrame:
    """Determine whether each location in a single run's ``details`` needs a rescan, and why."""
    locations = (
        details.filter(F.col("error").isNull() & F.col("location").isNotNull())
        .groupBy(F.col("location").alias("table_path"))
        .agg(F.max("last_modified").alias("last_modified"))
    )
    latest_walks = with_run_metadata(
        entry_counts(walks.get_latest_entries(entries)), runs, "started_at"
    )
    latest_failures = failures.groupBy("table_path").agg(
        F.max("run_id").alias("failed_run_id")
    )
    reason = (
        F.when(F.col("run_id").isNull(), "never_listed")
        .when(F.col("failed_run_id") >= F.col("run_id"), "incomplete")
        .when(F.col("last_modified").isNull(), "unknown")
        .when(F.col("last_modified") > F.col("started_at"), "modified")
        .otherwise("current")
    )
    return (
        locations.join(latest_walks, "table_path", "left")
        .join(latest_failures, "table_path", "left")
        .select(
            F.col("table_path").alias("location"),
            F.col("run_id").alias("walk_run_id"),
            (F.col("file_count") + F.col("folder_count")).alias("entry_count"),
            reason.alias("reason"),
            (reason != "current").alias("rescan"),
        )
    )
