"""Reports on write activity over time, built on ``commit_totals``, which returns one row per commit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakesounder.functions import units
from lakesounder.functions.columns import flag, total
from lakesounder.operators.logs import is_action
from lakesounder.sources.log_actions import ADD, REMOVE
from lakesounder.sources.schemas import COMMIT_KEY

TINY_FILE_BYTES = units.MB
SESSION_GAP_MINUTES = 30
TIMED_COMMIT_KEY = (*COMMIT_KEY, "committed_at")
# Action type of the row that represents the commit itself.
COMMIT = "commit"

_SESSION_METRICS = ("commits", "files_added", "bytes_added")


def commit_totals(actions: DataFrame) -> DataFrame:
    """Aggregate additions and removals per commit from its ``COMMIT`` row and actions. Input must be deduplicated.

    The metrics are additive, so partial totals for a commit can be summed.
    """
    is_add = is_action(ADD)
    is_tiny_add = is_add & (F.col("size_bytes") < TINY_FILE_BYTES)
    return actions.groupBy(*TIMED_COMMIT_KEY).agg(
        F.count_if(is_action(COMMIT)).alias("commits"),
        F.count_if(is_add).alias("files_added"),
        total("size_bytes", is_add).alias("bytes_added"),
        total("size_bytes", is_add & ~F.col("data_change")).alias("rewritten_bytes"),
        F.count_if(is_action(REMOVE)).alias("files_removed"),
        F.count_if(is_tiny_add).alias("tiny_files"),
        total("size_bytes", is_tiny_add).alias("tiny_bytes"),
    )


def daily_writes(commits: DataFrame) -> DataFrame:
    """Sum commits, files and bytes per table and UTC day. Rewritten bytes are those written without a data change."""
    metrics = (
        "commits",
        "files_added",
        "bytes_added",
        "rewritten_bytes",
        "files_removed",
    )
    return commits.groupBy(
        "table_root", units.utc_date("committed_at").alias("commit_date")
    ).agg(*(F.sum(name).alias(name) for name in metrics))


def small_file_alerts(commits: DataFrame, min_files: int = 10) -> DataFrame:
    """Return the 24-hour sliding windows (6-hour slide) in which a table received at least ``min_files`` tiny files."""
    return (
        commits.filter(F.col("tiny_files") > 0)
        .withColumn("window", F.window("committed_at", "24 hours", "6 hours"))
        .groupBy("table_root", F.col("window.start").alias("window_start"))
        .agg(
            *(F.sum(name).alias(name) for name in ("tiny_files", "tiny_bytes")),
            F.count("*").alias("commits"),
        )
        .filter(F.col("tiny_files") >= min_files)
    )


def highest_alerts(saved: DataFrame, fresh: DataFrame) -> DataFrame:
    """Merge alerts per table and window. Metrics never decrease, so the maximum of each is the most complete value."""
    max_metrics = (
        F.max(name).alias(name) for name in ("tiny_files", "tiny_bytes", "commits")
    )
    return (
        saved.unionByName(fresh).groupBy("table_root", "window_start").agg(*max_metrics)
    )


def write_sessions(
    commits: DataFrame, max_pause_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Sessionize each table's commits, starting a new session after any gap longer than ``max_pause_minutes``."""
    return merge_sessions(commits_to_sessions(commits), max_pause_minutes)


def commits_to_sessions(commits: DataFrame) -> DataFrame:
    """Convert each commit to a single-commit session."""
    session_bounds = (
        F.col("committed_at").alias(name)
        for name in ("first_commit_at", "last_commit_at")
    )
    return commits.select("table_root", *session_bounds, *_SESSION_METRICS)


def merge_sessions(
    sessions: DataFrame, max_pause_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Merge each table's sessions that overlap or are at most ``max_pause_minutes`` apart.

    Sessions are pre-aggregated by start time into buckets of that length. The window function that merges buckets
    therefore processes only one row per bucket, regardless of the table's commit volume.
    """
    gap_micros = max_pause_minutes * units.MICROS_PER_MINUTE
    agg_exprs = [
        F.min("first_commit_at").alias("first_commit_at"),
        F.max("last_commit_at").alias("last_commit_at"),
        *(F.sum(name).alias(name) for name in _SESSION_METRICS),
    ]
    buckets = sessions.groupBy(
        "table_root", units.time_bucket("first_commit_at", gap_micros).alias("slot")
    ).agg(*agg_exprs)
    table_window = Window.partitionBy("table_root").orderBy("slot")
    prev_end = F.max("last_commit_at").over(
        table_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets.withColumn(
            "starts_session",
            flag(
                F.unix_micros("first_commit_at") - F.unix_micros(prev_end) > gap_micros
            ),
        )
        .withColumn("session", F.sum("starts_session").over(table_window))
        .groupBy("table_root", "session")
        .agg(*agg_exprs)
        .drop("session")
    )
