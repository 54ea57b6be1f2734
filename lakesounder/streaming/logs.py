"""Streams of transaction log lines. Malformed lines are ignored."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesounder.functions import units
from lakesounder.functions.columns import coalesce_zero, total
from lakesounder.inventory import Inventory, SavedTable, Step
from lakesounder.inventory.partitioning import (
    Partitioning,
    partition_by_day,
    partition_by_group,
)
from lakesounder.operators import activity, logs, merging
from lakesounder.scaling.frames import run_concurrently
from lakesounder.scaling.scratch import materialize
from lakesounder.sources.log_actions import (
    ADD,
    FILE_COLUMNS,
    MALFORMED,
    REMOVE,
    parse_actions,
)
from lakesounder.sources.schemas import COMMIT_KEY
from lakesounder.streaming.runner import (
    DIGEST,
    StreamJob,
    row_digest,
    filter_unseen_rows,
    require_earlier_batches,
)

COMMIT_TOTALS = "commit_totals"
COUNTED_ACTIONS = "commit_totals_actions"
DAILY_WRITES = "daily_writes"
SMALL_FILE_ALERTS = "small_file_alerts"
WRITE_SESSIONS = "write_sessions"
LIVE_SNAPSHOT = "live_snapshot"
FILE_STATES = "live_snapshot_files"

ACTIVITY_REPORTS = {
    DAILY_WRITES: activity.daily_writes,
    SMALL_FILE_ALERTS: activity.small_file_alerts,
    WRITE_SESSIONS: activity.write_sessions,
}


def _actions(lines: DataFrame, *extra_columns: str) -> DataFrame:
    return parse_actions(lines, [*FILE_COLUMNS, *extra_columns]).filter(
        ~logs.is_action(MALFORMED)
    )


@dataclass(frozen=True)
class WriteActivityStream(StreamJob):
    """Incrementally updates the selected ``ACTIVITY_REPORTS``, each in a saved table of the same name.

    All tables are partitioned by time. A duplicate line has the same timestamp as the original, so a batch is
    deduplicated against only the digests for its own dates, however late it arrives. New actions are added to the
    per-commit totals and to the reports for those dates. A late commit may merge two sessions.
    """

    name = "write_activity"
    source = "log_lines"

    reports: Sequence[str] = tuple(ACTIVITY_REPORTS)

    def summarize(self, batch: DataFrame) -> DataFrame:
        # Emit a row for each commit in addition to its adds and removes, so that new commits are counted as well.
        is_file_action = logs.is_action(ADD, REMOVE)
        action_types = F.array_compact(
            F.array(F.lit(activity.COMMIT), F.when(is_file_action, F.col("action")))
        )
        actions = _actions(batch, "data_change").withColumn(
            "action", F.explode(action_types)
        )
        path, size, data_change = (
            F.when(is_file_action, F.col(name))
            for name in (*FILE_COLUMNS, "data_change")
        )
        return actions.groupBy(
            *activity.TIMED_COMMIT_KEY,
            "action",
            row_digest(*COMMIT_KEY, "action", path),
        ).agg(F.max(size).alias("size_bytes"), F.max(data_change).alias("data_change"))

    def apply(self, inventory: Inventory, summary: DataFrame, step: Step) -> None:
        totals = inventory.table(COMMIT_TOTALS)
        digests = inventory.table(COUNTED_ACTIONS)
        require_earlier_batches(step, totals, digests)
        by_commit_day = partition_by_day(units.utc_date("committed_at"))
        new_actions = materialize(filter_unseen_rows(summary, digests, by_commit_day))
        increments = materialize(activity.commit_totals(new_actions))

        totals.merge(
            increments,
            partial(merging.add_up, keys=activity.TIMED_COMMIT_KEY),
            step,
            by_commit_day,
        )
        updates = (
            partial(_update_report, inventory.table(name), totals, increments, step)
            for name in self.reports
        )
        run_concurrently(inventory.spark, *updates)
        # Write the digests last, so a batch retried before they are saved identifies the same actions as new.
        digests.extend(
            new_actions.select("committed_at", DIGEST),
            DataFrame.unionByName,
            step,
            by_commit_day,
        )


def _report_partitioning(report_name: str) -> Partitioning:
    if report_name == WRITE_SESSIONS:
        # Sessions are partitioned by end date. An affected session may end just before a new commit or any time after.
        return partition_by_day(
            units.utc_date("last_commit_at"), before=1, after=math.inf
        )
    return partition_by_day(
        F.col("commit_date")
        if report_name == DAILY_WRITES
        else units.utc_date("window_start")
    )


def _update_report(
    table: SavedTable, totals: SavedTable, increments: DataFrame, step: Step
) -> None:
    build_report = ACTIVITY_REPORTS[table.name]
    partitioning = _report_partitioning(table.name)
    if table.last_step(step.writer) != step.number - 1:
        # The report is new or has missed batches, so do a full refresh to backfill the dates outside this batch.
        table.replace(build_report(totals.read()), step, partitioning)
    elif table.name == SMALL_FILE_ALERTS:
        # Windows below the threshold are not saved, so recompute from the totals. Windows can span adjacent days.
        nearby_totals = totals.read_near(
            increments,
            partition_by_day(units.utc_date("committed_at"), before=1, after=1),
        )
        table.merge(
            materialize(build_report(nearby_totals)),
            activity.highest_alerts,
            step,
            partitioning,
        )
    elif table.name == WRITE_SESSIONS:
        table.merge(
            activity.commits_to_sessions(increments),
            _merge_sessions,
            step,
            partitioning,
        )
    else:
        table.merge(
            build_report(increments),
            partial(merging.add_up, keys=["table_root", "commit_date"]),
            step,
            partitioning,
        )


def _merge_sessions(saved: DataFrame, arrived: DataFrame) -> DataFrame:
    return activity.merge_sessions(saved.unionByName(arrived))


class LiveSnapshotStream(StreamJob):
    """Incrementally updates each table's current version, file count and size, without describing the table again.

    A state table, partitioned by table, stores the latest add and remove version of each file. Each batch updates a
    table's metrics by the net change in the state of the files it references. Duplicate or stale actions have no
    effect.
    """

    name = LIVE_SNAPSHOT
    source = "log_lines"

    def summarize(self, batch: DataFrame) -> DataFrame:
        # Non-file actions are grouped under a null path and contribute only their version.
        state_aggs = logs.file_state_aggregates("size_bytes")
        return (
            _actions(batch)
            .groupBy(*logs.FILE_KEY)
            .agg(*state_aggs, F.max("version").alias("version"))
        )

    def apply(self, inventory: Inventory, summary: DataFrame, step: Step) -> None:
        snapshot = inventory.table(LIVE_SNAPSHOT)
        file_states = inventory.table(FILE_STATES)
        require_earlier_batches(step, snapshot, file_states)
        file_updates = summary.dropna(subset="path")
        by_table = partition_by_group("table_root", spread_by="path")
        saved_states = (
            file_states.read_near(file_updates, by_table)
            if file_states.exists()
            else file_updates.limit(0)
        )
        # Write the snapshot first, so the state table only changes once a retry would skip the snapshot update.
        snapshot.merge(
            _compute_snapshot_changes(saved_states, summary),
            _apply_snapshot_changes,
            step,
            partition_by_group("table_root"),
            near=summary,
        )
        file_states.extend(file_updates, _merge_file_states, step, by_table)


def _compute_snapshot_changes(saved_states: DataFrame, arrived: DataFrame) -> DataFrame:
    """Return each table's net change in live file count and size after applying the ``arrived`` file states."""

    def size_if_live(row_filter: Column) -> Column:
        added, removed = (
            F.when(row_filter, F.col(name))
            for name in ("added_version", "removed_version")
        )
        return F.when(
            logs.is_live(F.max(added), F.max(removed)),
            coalesce_zero(F.max_by("size_bytes", added)),
        )

    file_sizes = (
        saved_states.join(arrived, list(logs.FILE_KEY), "left_semi")
        .withColumn("known", F.lit(True))
        .unionByName(arrived, allowMissingColumns=True)
        .groupBy(*logs.FILE_KEY)
        .agg(
            F.max("version").alias("version"),
            size_if_live(F.col("known")).alias("before"),
            size_if_live(F.lit(True)).alias("after"),
        )
    )
    return file_sizes.groupBy("table_root").agg(
        F.max("version").alias("version"),
        (F.count("after") - F.count("before")).alias("num_files"),
        (total("after") - total("before")).alias("size_bytes"),
    )


def _apply_snapshot_changes(saved: DataFrame, changes: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("num_files", "size_bytes")]
    return (
        saved.unionByName(changes)
        .groupBy("table_root")
        .agg(F.max("version").alias("version"), *sums)
    )


def _merge_file_states(saved: DataFrame, arrived: DataFrame) -> DataFrame:
    max_versions = [
        F.max(name).alias(name)
        for name in ("added_version", "removed_version", "version")
    ]
    latest_size = F.max_by("size_bytes", "added_version").alias("size_bytes")
    return (
        saved.unionByName(arrived)
        .groupBy(*logs.FILE_KEY)
        .agg(*max_versions, latest_size)
    )
