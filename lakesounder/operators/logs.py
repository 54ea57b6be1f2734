"""What all reports on transaction logs build on. ``actions`` is the output of ``log_actions.parse_actions``.

No log is replayed commit by commit. A file's state follows from the highest version that adds it and the highest
that removes it, which is an aggregate by file: it ignores order and repeats, and spreads a huge table over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesounder.functions.columns import ColumnLike, as_column
from lakesounder.scaling.joins import join_lookup
from lakesounder.sources.log_actions import ADD, MALFORMED, REMOVE
from lakesounder.sources.schemas import COMMIT_KEY

FILE_KEY = ("table_root", "path")


def is_action(*action_types: str) -> Column:
    """Check whether the row's action is one of ``action_types``."""
    return F.col("action").isin(*action_types)


def file_actions(actions: DataFrame) -> DataFrame:
    """Return the add and remove actions that have a path."""
    return actions.filter(is_action(ADD, REMOVE) & F.col("path").isNotNull())


def max_timestamp(df: DataFrame, column: str) -> Column:
    """Return the maximum of a timestamp column as a literal. Used instead of the current time for reproducibility."""
    return F.timestamp_micros(
        F.lit(df.agg(F.unix_micros(F.max(column))).first()[0]).cast("bigint")
    )


def log_version_ranges(actions: DataFrame) -> DataFrame:
    """Return each log's ``first_version``, ``last_version``, ``commit_count`` and ``has_malformed`` flag."""
    return _aggregate_version_ranges(
        actions.groupBy(*COMMIT_KEY).agg(
            F.bool_or(is_action(MALFORMED)).alias("has_malformed")
        )
    )


def _aggregate_version_ranges(commits: DataFrame) -> DataFrame:
    return commits.groupBy("table_root").agg(
        F.min("version").alias("first_version"),
        F.max("version").alias("last_version"),
        F.count("*").alias("commit_count"),
        F.bool_or("has_malformed").alias("has_malformed"),
    )


def is_whole() -> Column:
    """Check whether a log in ``log_version_ranges`` is valid: contiguous from version 0, with no malformed lines."""
    return (F.col("commit_count") - 1 == F.col("last_version")) & ~F.col(
        "has_malformed"
    )


def whole_logs(actions: DataFrame, *range_columns: str) -> DataFrame:
    """Return ``table_root`` and the given ``log_version_ranges`` columns for each valid log (see ``is_whole``)."""
    return (
        log_version_ranges(actions)
        .filter(is_whole())
        .select("table_root", *range_columns)
    )


def find_invalid_logs(commits: DataFrame) -> DataFrame:
    """Return the ``table_root`` of each invalid log, given one row per commit with a ``has_malformed`` flag."""
    return _aggregate_version_ranges(commits).filter(~is_whole()).select("table_root")


def filter_valid_logs(actions: DataFrame) -> DataFrame:
    """Keep only actions from valid logs, since table state cannot be reconstructed from an invalid one."""
    invalid_logs = log_version_ranges(actions).filter(~is_whole()).select("table_root")
    return join_lookup(
        actions, invalid_logs, ["table_root"], F.struct("version", "path"), "left_anti"
    )


def file_state_aggregates(*add_columns: str) -> list[Column]:
    """Build per-file aggregates for ``added_version``, ``removed_version`` and ``add_columns`` from the latest add."""
    added_version, removed_version = (
        F.when(is_action(action), F.col("version")) for action in (ADD, REMOVE)
    )
    return [
        F.max(added_version).alias("added_version"),
        F.max(removed_version).alias("removed_version"),
        *(F.max_by(name, added_version).alias(name) for name in add_columns),
    ]


def removal_time() -> Column:
    """Build the per-file aggregate ``removed_at``: the commit time of the latest version that removes the file."""
    return F.max_by("committed_at", F.when(is_action(REMOVE), F.col("version"))).alias(
        "removed_at"
    )


def is_live(
    added_version: ColumnLike = "added_version",
    removed_version: ColumnLike = "removed_version",
) -> Column:
    """Check whether a file is in the current version. An add takes precedence over a remove in the same commit."""
    return F.coalesce(
        as_column(added_version) >= F.coalesce(removed_version, added_version),
        F.lit(False),
    )


def live_files(
    actions: DataFrame, add_columns: Sequence[str] = ("size_bytes",)
) -> DataFrame:
    """Return the files in each table's current version, with ``add_columns`` from each file's latest add action."""
    states = (
        file_actions(actions)
        .groupBy(*FILE_KEY)
        .agg(*file_state_aggregates(*add_columns))
    )
    return states.filter(is_live()).select(*FILE_KEY, *add_columns)


def checkpoint_status(checkpoints: DataFrame) -> DataFrame:
    """Return each log's latest ``checkpoint_version`` with all shards present, and its ``broken_checkpoints`` count."""
    is_complete = (F.size(F.collect_set("shard")) == F.max("shard_count")).alias(
        "complete"
    )
    return (
        checkpoints.groupBy(*COMMIT_KEY)
        .agg(is_complete)
        .groupBy("table_root")
        .agg(
            F.max(F.when(F.col("complete"), F.col("version"))).alias(
                "checkpoint_version"
            ),
            F.count_if(~F.col("complete")).alias("broken_checkpoints"),
        )
    )
