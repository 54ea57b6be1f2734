"""Collecting transaction logs from storage into the raw tables, where they outlive their files.

The raw table ``log_files`` lists each archived commit and checkpoint with a digest of its files' names, sizes and
times, so a collection reads only what is new or was replaced, whatever its version. Nothing is ever rewritten. A
collection ends by appending one file to ``log_collections``, which makes its rows count and names the rows that they
supersede; ``Lake`` hides those, and the rows of collections that never ended.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakesounder.functions.columns import flag
from lakesounder.operators.snapshots import Snapshots
from lakesounder.plans.stored_logs import StoredLogs
from lakesounder.scaling.frames import create_local_df, run_concurrently
from lakesounder.scaling.joins import Lookup
from lakesounder.scaling.scratch import materialize
from lakesounder.sources import log_files
from lakesounder.sources.lake import Lake, new_run_id
from lakesounder.sources.log_actions import METADATA, may_contain, parse_actions
from lakesounder.sources.schemas import COLLECTED_BY, COMMIT_KEY, LOG_UNIT_KEY, SCHEMAS


class LogCollection(NamedTuple):
    run_id: int
    # The ``table_root`` and ``error`` of each log directory that could not be listed. Its archive is left unchanged.
    failures: DataFrame


def archive_logs(lake: Lake, locations: DataFrame) -> LogCollection:
    """Archive the transaction log at each table ``location``. Safe to rerun after an interruption."""
    stored_logs = StoredLogs(locations)
    run_id = new_run_id()
    archive_stored_logs(lake, stored_logs, run_id)
    return LogCollection(run_id, stored_logs.failures)


def archive_stored_logs(lake: Lake, stored_logs: StoredLogs, run_id: int) -> None:
    """Archive new or replaced commits and latest checkpoints. A recreated table supersedes its location's archive.

    A file that cannot be read in full is deferred to the next collection run rather than partially archived.
    """
    for table in ("log_lines", "log_checkpoints", "log_files", "log_collections"):
        if not lake.has(table):
            _append(
                lake, table, create_local_df(lake.spark, [], SCHEMAS[table]), run_id
            )

    files = stored_logs.files_to_archive.withColumn(
        "is_checkpoint", F.col("shard").isNotNull()
    )
    current_digests = files.groupBy(*LOG_UNIT_KEY).agg(
        F.bit_xor(F.xxhash64("path", "size_bytes", "modification_time")).alias("digest")
    )
    archived_digests = _archived_log_files(lake).withColumnsRenamed(
        {"digest": "archived_digest", "table_id": "archived_id"}
    )
    log_units = materialize(
        current_digests.join(archived_digests, list(LOG_UNIT_KEY), "full")
    )

    is_new_or_changed = F.col("digest").isNotNull() & ~F.col("digest").eqNullSafe(
        F.col("archived_digest")
    )
    pending_files = materialize(
        files.join(log_units.filter(is_new_or_changed), list(LOG_UNIT_KEY), "left_semi")
    )
    lines = log_files.drop_unreadable_versions(
        log_files.read_commits(pending_files), "line"
    )
    checkpoints = log_files.read_checkpoints(pending_files)
    log_units = materialize(
        log_units.join(
            _extract_table_ids(lines, checkpoints), list(LOG_UNIT_KEY), "left"
        )
    )

    outputs = {
        "log_lines": lines,
        "log_checkpoints": checkpoints,
        "log_files": log_units.filter("is_read"),
    }
    run_concurrently(
        lake.spark,
        *(partial(_append, lake, table, df, run_id) for table, df in outputs.items()),
    )

    recreated_tables = Lookup(_made_anew(log_units), ["table_root"])
    replaced_units = recreated_tables.join(
        log_units.filter(F.col("digest") != F.col("archived_digest")),
        "version",
        "left_anti",
    )
    commit_marker = create_local_df(lake.spark, [{}], SCHEMAS["log_collections"])
    for superseded in (recreated_tables.facts, replaced_units.select(*LOG_UNIT_KEY)):
        commit_marker = commit_marker.unionByName(superseded, allowMissingColumns=True)
    _append(lake, "log_collections", commit_marker.repartition(1), run_id)


def describe_archive(lake: Lake, run_id: int) -> DataFrame:
    """Return each archived log's total commits, commits added by ``run_id``, and statistics for any reader version."""
    commit_counts = (
        lake.read("log_files", with_collection=True)
        .filter(~F.col("is_checkpoint"))
        .groupBy("table_root")
        .agg(
            F.count("*").alias("commits"),
            F.sum(flag(F.col(COLLECTED_BY) == run_id)).alias("new_commits"),
        )
    )
    snapshot_details = Snapshots(lake.log_lines, lake.checkpoints).describe(
        max_reader_version=None
    )
    stats = snapshot_details.select(
        "table_root", "error", "num_files", "size_bytes", "min_reader_version"
    )
    return commit_counts.join(stats, "table_root")


def _archived_log_files(lake: Lake) -> DataFrame:
    """Return ``log_files`` plus externally loaded commits, which get a placeholder digest that matches no file."""
    external_lines = lake.read("log_lines", with_collection=True).filter(
        F.col(COLLECTED_BY).isNull()
    )
    external_commits = external_lines.select(
        *COMMIT_KEY, F.lit(False).alias("is_checkpoint"), F.lit(0).alias("digest")
    ).distinct()
    return lake.read("log_files").unionByName(
        external_commits, allowMissingColumns=True
    )


def _append(lake: Lake, table: str, rows: DataFrame, run_id: int) -> None:
    output_df = rows.to(StructType.fromDDL(SCHEMAS[table])).withColumn(
        COLLECTED_BY, F.lit(run_id).cast("bigint")
    )
    output_df.write.mode("append").parquet(lake.path_of(table))


def _extract_table_ids(lines: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Return one row per commit or checkpoint read, with an ``is_read`` flag and its ``table_id``, if present."""
    metadata = parse_actions(lines.filter(may_contain(METADATA)), ["meta_data"]).select(
        *COMMIT_KEY, "meta_data.id"
    )
    commits = lines.select(*COMMIT_KEY).unionByName(metadata, allowMissingColumns=True)
    return (
        commits.withColumn("is_checkpoint", F.lit(False))
        .unionByName(
            checkpoints.select(
                *COMMIT_KEY, "meta_data.id", F.lit(True).alias("is_checkpoint")
            )
        )
        # Pre-aggregate because max() on strings needs a sort-based aggregation. Spark would optimize away a distinct().
        .groupBy(*LOG_UNIT_KEY, "id")
        .count()
        .groupBy(*LOG_UNIT_KEY)
        .agg(F.max("id").alias("table_id"), (F.sum("count") > 0).alias("is_read"))
    )


def _made_anew(log_units: DataFrame) -> DataFrame:
    """Return the roots of recreated tables, whose stored log is not a continuation of the archived log.

    A table counts as recreated if no archived file remains unchanged and its log restarts at version 0, ends before the
    archived log, or has a different table ID. Log cleanup, or a copy that only changes timestamps, does not qualify.
    """
    is_stored = F.col("digest").isNotNull()
    is_archived = F.col("archived_digest").isNotNull()

    def max_version(condition: Column) -> Column:
        return F.max(F.when(condition, F.col("version")))

    def latest_id(col_name: str) -> Column:
        return F.max_by(col_name, F.when(F.col(col_name).isNotNull(), F.col("version")))

    has_unchanged_files = F.count_if(F.col("digest") == F.col("archived_digest")) > 0
    has_restarted = F.bool_or(is_stored & (F.col("version") == 0)) & F.bool_or(
        is_archived
    )
    has_diverged = (max_version(is_stored) < max_version(is_archived)) | (
        latest_id("table_id") != latest_id("archived_id")
    )
    status = log_units.groupBy("table_root").agg(
        (~has_unchanged_files & (has_restarted | has_diverged)).alias("is_new")
    )
    return status.filter("is_new").select("table_root")
