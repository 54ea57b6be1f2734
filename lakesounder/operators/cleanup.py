"""Estimate the storage cost of old versions and the gains from vacuum and compaction. No files are modified."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesounder.functions import paths, units
from lakesounder.functions.columns import total
from lakesounder.operators import logs, walks
from lakesounder.operators.files import SMALL_FILE_BYTES, TARGET_FILE_BYTES
from lakesounder.operators.listings import filter_in_unreadable_folders
from lakesounder.operators.runs import with_run_metadata
from lakesounder.operators.sharing import (
    find_cross_table_live_files,
    find_unprotected_references,
)
from lakesounder.scaling.joins import Lookup
from lakesounder.scaling.ordering import with_running_totals
from lakesounder.scaling.scratch import materialize
from lakesounder.sources.schemas import WALK_KEY

DEFAULT_RETENTION_HOURS = 7 * 24
RETENTION_CHOICES_DAYS = (0, 1, 7, 30, 90)


def _reconcile(
    entries: DataFrame, actions: DataFrame, runs: DataFrame, as_of_walk: bool
) -> DataFrame:
    """Reconcile each table's latest walk with its complete log, returning one row per file found in either.

    ``listed_bytes`` is null if the walk did not find the file. With ``as_of_walk``, commits after the walk's start
    are ignored. A single shuffle by file combines both sources, deduplicates them and resolves each file's state.
    """
    latest_walks = walks.get_latest_walks(entries).withColumn(
        "table_root", paths.without_trailing_slashes("table_path")
    )
    walks_with_logs = with_run_metadata(
        latest_walks.join(logs.whole_logs(actions), "table_root"), runs, "started_at"
    )
    walk_lookup = Lookup(walks_with_logs, ["table_root"])
    walk_entries = walk_lookup.narrowed(lambda df: df.select(*WALK_KEY), WALK_KEY).join(
        entries, "path", "left_semi"
    )
    listed_files = walks.listed_files(walk_entries).withColumnRenamed(
        "size_bytes", "listed_bytes"
    )

    file_actions = walk_lookup.join(
        logs.file_actions(actions), F.struct("version", "path")
    )
    if as_of_walk:
        file_actions = file_actions.filter(F.col("committed_at") <= F.col("started_at"))
    file_actions = (
        file_actions.withColumns(
            {
                "absolute": paths.is_absolute("path"),
                "full_path": paths.resolve_log_path("table_root", "path"),
            }
        )
        .filter(~F.col("absolute") | paths.is_under_root("full_path", "table_root"))
        .withColumn("relative_path", paths.relative_to("full_path", "table_root"))
        .select(
            *WALK_KEY,
            "relative_path",
            "action",
            "version",
            "committed_at",
            "size_bytes",
            "absolute",
        )
    )
    return (
        listed_files.unionByName(file_actions, allowMissingColumns=True)
        .groupBy(*WALK_KEY, "relative_path")
        .agg(
            F.max("listed_bytes").alias("listed_bytes"),
            F.max("modification_time").alias("modification_time"),
            *logs.file_state_aggregates("size_bytes", "absolute"),
            logs.removal_time(),
        )
    )


def storage_breakdown(
    entries: DataFrame, actions: DataFrame, runs: DataFrame
) -> DataFrame:
    """Break down each table's latest walk into log, live, removed, hidden and untracked files."""
    category = (
        F.when(paths.is_log_folder(paths.first_segment("relative_path")), "log")
        .when(logs.is_live(), "live")
        .when(F.col("removed_version").isNotNull(), "removed")
        .when(paths.is_hidden("relative_path"), "hidden")
        .otherwise("untracked")
    )
    return (
        _reconcile(entries, actions, runs, as_of_walk=True)
        .dropna(subset="listed_bytes")
        .groupBy("table_path", category.alias("category"), "run_id")
        .agg(
            F.count("*").alias("file_count"), F.sum("listed_bytes").alias("total_bytes")
        )
    )


def missing_live_files(
    entries: DataFrame, actions: DataFrame, failures: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return files that were live at the time of a table's latest walk but are absent from its listing.

    The reason is ``unlisted`` if the file is in an unreadable folder, otherwise ``missing``.
    """
    missing_files = materialize(
        _reconcile(entries, actions, runs, as_of_walk=True)
        .filter(logs.is_live() & ~F.col("absolute") & F.col("listed_bytes").isNull())
        .select(
            "table_path", walks.full_path(), "run_id", "size_bytes", "added_version"
        )
    )
    unlisted_files = filter_in_unreadable_folders(missing_files, failures).withColumn(
        "reason", F.lit("unlisted")
    )
    return missing_files.join(
        unlisted_files, ["table_path", "path", "run_id"], "left"
    ).fillna({"reason": "missing"})


def vacuum_dry_run(
    entries: DataFrame,
    actions: DataFrame,
    runs: DataFrame,
    retention_hours: int = DEFAULT_RETENTION_HOURS,
) -> DataFrame:
    """Return the data files that a vacuum at the time of the latest walk would delete.

    Files that are live in any log, even an invalid one, are excluded because clones and nested tables reference
    files in other tables' folders. Untracked files of unknown age are also excluded.
    """
    return (
        expired_files(entries, actions, runs, retention_hours)
        .filter(~F.col("is_needed"))
        .drop("is_needed")
    )


def estimate_vacuum_impact(
    entries: DataFrame, actions: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return ``deletable_bytes`` (as in ``vacuum_dry_run``) and ``endangered_files`` per ``table_root``.

    ``endangered_files`` counts files that other tables reference but that this table's vacuum, which reads only its own
    log, would delete now or when their retention period expires.
    """
    is_needed = F.col("is_needed")
    walk_totals = (
        expired_files(entries, actions, runs)
        .groupBy("table_path")
        .agg(
            total("size_bytes", ~is_needed).alias("deletable_bytes"),
            F.count_if(is_needed).alias("endangered_files"),
        )
    )
    unprotected_counts = (
        find_unprotected_references(actions)
        .groupBy("table_root")
        .agg(F.count("*").alias("endangered_files"))
    )
    return (
        walk_totals.withColumn(
            "table_root", paths.without_trailing_slashes("table_path")
        )
        .unionByName(unprotected_counts, allowMissingColumns=True)
        .groupBy("table_root")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("deletable_bytes", "endangered_files")
            )
        )
    )


def expired_files(
    entries: DataFrame,
    actions: DataFrame,
    runs: DataFrame,
    retention_hours: int = DEFAULT_RETENTION_HOURS,
) -> DataFrame:
    """Return files past retention according to their table's log. ``is_needed`` flags those live in another table."""
    is_removed = F.col("removed_at").isNotNull()
    modified_micros = F.when(
        F.col("modification_time") > 0, F.try_multiply("modification_time", F.lit(1000))
    )
    retention_start = F.coalesce(F.unix_micros("removed_at"), modified_micros)
    cutoff = F.unix_micros("started_at") - retention_hours * units.MICROS_PER_HOUR
    data_files = walks.data_files(
        _reconcile(entries, actions, runs, as_of_walk=False).dropna(
            subset="listed_bytes"
        )
    )
    expired = with_run_metadata(data_files, runs, "started_at").filter(
        ~logs.is_live() & (retention_start < cutoff)
    )
    candidates = expired.select(
        "table_path",
        walks.full_path(),
        F.col("listed_bytes").alias("size_bytes"),
        F.when(is_removed, "removed").otherwise("untracked").alias("reason"),
        F.timestamp_micros(retention_start).alias("since"),
    )
    referenced = (
        find_cross_table_live_files(actions)
        .select("path", F.lit(True).alias("is_needed"))
        .distinct()
    )
    return (
        candidates.join(referenced, "path", "left")
        .select(*candidates.columns, "is_needed")
        .fillna({"is_needed": False})
    )


def retention_what_if(
    actions: DataFrame, choices_days: Sequence[int] = RETENTION_CHOICES_DAYS
) -> DataFrame:
    """Summarize the removed files that each retention period would expire or retain, per table with a complete log.

    Ages are measured from the latest commit across all logs, so the result does not depend on the current time.
    """
    removed_files = (
        logs.file_actions(logs.filter_valid_logs(actions))
        .groupBy(*logs.FILE_KEY)
        .agg(*logs.file_state_aggregates("size_bytes"), logs.removal_time())
        .filter(F.col("added_version").isNotNull() & ~logs.is_live())
    )
    age_micros = F.unix_micros(
        logs.max_timestamp(actions, "committed_at")
    ) - F.unix_micros("removed_at")
    is_expired = age_micros >= F.col("retention_days") * units.MICROS_PER_DAY
    return (
        removed_files.withColumn(
            "retention_days", F.explode(F.lit(sorted(set(choices_days))))
        )
        .groupBy("table_root", "retention_days")
        .agg(
            F.count_if(is_expired).alias("expired_files"),
            total("size_bytes", is_expired).alias("expired_bytes"),
            F.count_if(~is_expired).alias("kept_files"),
            total("size_bytes", ~is_expired).alias("kept_bytes"),
        )
    )


def compaction_plan(
    actions: DataFrame,
    small_bytes: int = SMALL_FILE_BYTES,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Group the small live files of each folder into rewrite tasks of at most ``target_bytes``.

    Files are sorted by path, and a new task starts every ``target_bytes - small_bytes`` of cumulative size. Each file
    is assigned by its start offset, so one that crosses a boundary cannot push its task over the target. Files
    referenced from another table and folders with only one small file are skipped.
    """
    if target_bytes < 2 * small_bytes:
        raise ValueError("A rewrite task must have room for at least two small files")
    candidates = (
        logs.live_files(logs.filter_valid_logs(actions))
        .filter(~paths.is_absolute("path") & (F.col("size_bytes") < small_bytes))
        .select(
            *logs.FILE_KEY,
            paths.through_last_slash("path").alias("folder"),
            "size_bytes",
        )
    )
    file_offsets = with_running_totals(
        candidates,
        ["table_root", "folder"],
        ["path"],
        running={"end": "size_bytes"},
        totals={"files": F.lit(1)},
    )
    group_no = (
        units.integer_divide(
            F.col("end") - F.col("size_bytes"), target_bytes - small_bytes
        )
        + 1
    )
    return file_offsets.filter(F.col("files") > 1).select(
        *candidates.columns, group_no.alias("group_no")
    )
