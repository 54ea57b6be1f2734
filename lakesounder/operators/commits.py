"""Commit-level write history of Delta tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesounder.functions import paths
from lakesounder.functions.columns import flag, coalesce_zero, total
from lakesounder.operators import logs
from lakesounder.operators.runs import with_run_metadata
from lakesounder.operators.tables import DELTA, described
from lakesounder.scaling import ordering
from lakesounder.scaling.joins import Lookup, join_lookup
from lakesounder.scaling.scratch import materialize, materialize_with_totals
from lakesounder.scaling.skew import max_rows_per_key
from lakesounder.sources.log_actions import ADD, MALFORMED, REMOVE
from lakesounder.sources.schemas import COMMIT_KEY, RUN_TABLE_KEY

UNKNOWN_OPERATION = "UNKNOWN"


def _aggregate_by_commit(actions: DataFrame, **aggregates: Column) -> DataFrame:
    """Return each commit's timestamp, operation and the named aggregates, which must be additive."""
    # Only one row per commit has the operation. Aggregating that string column forces a sort-based aggregate, so
    # pre-aggregate to two rows per commit with a hash aggregate first.
    partial_totals = actions.groupBy(*COMMIT_KEY, "operation").agg(
        F.max("committed_at").alias("committed_at"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return partial_totals.groupBy(*COMMIT_KEY).agg(
        F.max("committed_at").alias("committed_at"),
        F.max("operation").alias("operation"),
        *(F.sum(name).alias(name) for name in aggregates),
    )


def _aggregate_by_file_and_commit(actions: DataFrame) -> DataFrame:
    return (
        logs.file_actions(actions)
        .groupBy(*logs.FILE_KEY, "version")
        .agg(
            F.bool_or(logs.is_action(ADD)).alias("added"),
            F.bool_or(logs.is_action(REMOVE)).alias("removed"),
            F.max(F.when(logs.is_action(ADD), coalesce_zero("size_bytes"))).alias(
                "added_bytes"
            ),
            F.max(F.when(logs.is_action(REMOVE), F.col("size_bytes"))).alias(
                "removed_bytes"
            ),
        )
    )


def _is_long_log(actions: DataFrame) -> Column:
    return F.col("version") >= max_rows_per_key(actions.sparkSession)


def _get_file_changes(
    actions: DataFrame, value_col: Column, has_long_logs: bool
) -> DataFrame:
    """Return one row per commit and file. ``before`` is the file's last non-null ``value_col`` from an earlier commit.

    Only very long logs can have more changes to one file than a task can handle, so only they incur the overhead of
    processing in blocks.
    """

    def with_previous_state(action_subset: DataFrame, in_blocks: bool) -> DataFrame:
        changes = _aggregate_by_file_and_commit(action_subset)
        return ordering.with_previous_value(
            changes, logs.FILE_KEY, "version", value_col, "before", in_blocks
        )

    if not has_long_logs:
        return with_previous_state(actions, in_blocks=False)
    long_logs = Lookup(
        actions.filter(_is_long_log(actions)).select("table_root").distinct(),
        ["table_root"],
    )
    short_log_actions, long_log_actions = (
        long_logs.join(actions, F.struct("version", "path"), how)
        for how in ("left_anti", "left_semi")
    )
    return with_previous_state(short_log_actions, in_blocks=False).unionByName(
        with_previous_state(long_log_actions, in_blocks=True)
    )


def snapshot_history(actions: DataFrame) -> DataFrame:
    """Return the file count, size and operation of every version of each table with a complete log.

    Each file change is compared with the file's previous state. These differences are summed into a net change per
    commit, and a version's size is the running total of the net changes.
    """
    commit_stats = _aggregate_by_commit(
        actions, malformed=F.count_if(logs.is_action(MALFORMED))
    )
    commits, (long_log_commit_count,) = materialize_with_totals(
        commit_stats, flag(_is_long_log(actions))
    )
    invalid_logs = Lookup(
        logs.find_invalid_logs(
            commits.withColumn("has_malformed", F.col("malformed") > 0)
        ),
        ["table_root"],
    )
    actions = invalid_logs.join(actions, F.struct("version", "path"), "left_anti")
    net_changes = (
        _get_file_changes(
            actions, F.struct("added", "added_bytes"), long_log_commit_count > 0
        )
        .groupBy(*COMMIT_KEY)
        .agg(
            F.count_if("added").alias("files_added"),
            F.count_if("removed").alias("files_removed"),
            F.sum(flag(F.col("added")) - flag(F.col("before.added"))).alias(
                "net_files"
            ),
            F.sum(
                coalesce_zero("added_bytes") - coalesce_zero("before.added_bytes")
            ).alias("net_bytes"),
        )
    )
    commits = (
        invalid_logs.join(commits, "version", "left_anti")
        .join(net_changes, list(COMMIT_KEY), "left")
        .fillna(0)
    )
    running_totals = {"num_files": "net_files", "size_bytes": "net_bytes"}
    if long_log_commit_count:
        history = ordering.with_totals_by_step(
            materialize(commits), ["table_root"], "version", running_totals
        )
    else:
        history = ordering.with_totals_in_small_groups(
            commits, ["table_root"], ["version"], running_totals
        )
    return history.select(
        *COMMIT_KEY,
        "committed_at",
        "operation",
        "files_added",
        "files_removed",
        *running_totals,
    )


def stale_table_details(
    details: DataFrame, history: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return table details whose file count or size differs from ``snapshot_history`` as of the start of their run."""
    root = paths.without_trailing_slashes("location").alias("table_root")
    reported_stats = described(
        details.filter(F.col("format") == DELTA), root, "num_files", "size_bytes"
    )
    reported_stats = reported_stats.dropna(subset="table_root")
    run_starts = with_run_metadata(
        reported_stats.select("table_root", "run_id").distinct(), runs, "started_at"
    )
    versions = materialize(
        history.select(*COMMIT_KEY, "committed_at", "num_files", "size_bytes")
    )
    log_stats = (
        join_lookup(versions, run_starts, ["table_root"], "version")
        .filter(F.col("committed_at") <= F.col("started_at"))
        .groupBy("table_root", "run_id")
        .agg(
            F.max("version").alias("log_version"),
            F.max_by("num_files", "version").alias("log_files"),
            F.max_by("size_bytes", "version").alias("log_bytes"),
        )
    )
    matches_log = F.col("num_files").eqNullSafe(F.col("log_files")) & F.col(
        "size_bytes"
    ).eqNullSafe(F.col("log_bytes"))
    return (
        reported_stats.join(log_stats, ["table_root", "run_id"])
        .filter(~matches_log)
        .select(
            *RUN_TABLE_KEY,
            "num_files",
            "size_bytes",
            "log_version",
            "log_files",
            "log_bytes",
        )
    )


def write_churn_by_operation(actions: DataFrame) -> DataFrame:
    """Return the commit count and the files and bytes added and removed, per table and operation.

    Size is optional in a remove action. If missing, it falls back to the file's last add in an earlier commit.
    """
    actions = actions.filter(~logs.is_action(MALFORMED))
    metrics = {
        "files_added": F.count_if("added"),
        "bytes_added": total("added_bytes"),
        "files_removed": F.count_if("removed"),
        "bytes_removed": total(F.coalesce("removed_bytes", "before"), F.col("removed")),
    }
    commit_stats = (
        _get_file_changes(
            actions,
            F.col("added_bytes"),
            actions.filter(_is_long_log(actions)).count() > 0,
        )
        .groupBy(*COMMIT_KEY)
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    return (
        _aggregate_by_commit(actions)
        .fillna({"operation": UNKNOWN_OPERATION})
        .join(commit_stats, list(COMMIT_KEY), "left")
        .groupBy("table_root", "operation")
        .agg(
            F.count("*").alias("commits"),
            *(total(name).alias(name) for name in metrics),
        )
    )


def unusual_commits(
    actions: DataFrame, factor: int = 10, min_commits: int = 5
) -> DataFrame:
    """Return commits whose added bytes are over ``factor`` times above or below the median per table and operation."""
    relevant_actions = actions.filter(
        logs.is_action(ADD) | F.col("operation").isNotNull()
    )
    distinct_actions = relevant_actions.select(
        *COMMIT_KEY, "committed_at", "operation", "path", "size_bytes"
    ).distinct()
    writes = (
        _aggregate_by_commit(distinct_actions, bytes_added=total("size_bytes"))
        .filter(F.col("bytes_added") > 0)
        .fillna({"operation": UNKNOWN_OPERATION})
        .drop("committed_at")
    )
    writes = materialize(writes)
    group_keys = ["table_root", "operation"]
    medians = (
        ordering.with_row_number_and_count(
            writes, group_keys, ["bytes_added", "version"]
        )
        .filter(F.col("group_rows") >= min_commits)
        .groupBy(*group_keys)
        .agg(ordering.median_of_ranked("bytes_added").alias("usual_bytes"))
    )
    bytes_added = F.col("bytes_added")
    median_bytes = F.col("usual_bytes")
    direction = F.when(bytes_added > median_bytes * factor, "high").when(
        bytes_added < median_bytes / factor, "low"
    )
    return (
        join_lookup(writes, medians, group_keys, "version")
        .select(
            *COMMIT_KEY,
            "operation",
            bytes_added,
            median_bytes,
            (bytes_added / median_bytes).alias("ratio"),
        )
        .withColumn("direction", direction)
        .dropna(subset="direction")
    )
