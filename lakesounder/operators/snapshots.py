"""The current version of each delta table, from its transaction log alone."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesounder.functions import paths, units
from lakesounder.functions.columns import coalesce_zero, total
from lakesounder.operators import logs
from lakesounder.scaling.joins import Lookup, join_lookup
from lakesounder.scaling.scratch import materialize, stage
from lakesounder.scaling.skew import counted, repartition_by_row_count
from lakesounder.sources.log_actions import (
    ADD,
    FILE_COLUMNS,
    MALFORMED,
    OTHER,
    parse_actions,
)
from lakesounder.sources.schemas import COMMIT_KEY

# Later reader versions may change action semantics, so metrics computed from their logs could be wrong.
SUPPORTED_READER_VERSION = 1


class Snapshots:
    """Current snapshots of all tables in the given log lines and checkpoint rows.

    Log replay starts from each table's latest complete checkpoint; earlier commits are not parsed.
    """

    def __init__(self, lines: DataFrame, checkpoints: DataFrame) -> None:
        checkpoint_versions = logs.checkpoint_status(checkpoints).select(
            "table_root", "checkpoint_version"
        )
        self._starts = Lookup(checkpoint_versions, ["table_root"])
        actions, get_count = counted(
            _actions_since_checkpoint(lines, checkpoints, self._starts)
        )
        self._actions = stage(actions)
        self._action_count = get_count()

    def live_files(self) -> DataFrame:
        """Return the files in each current snapshot. Only reliable for tables where ``describe`` reports no error."""
        return logs.live_files(
            repartition_by_row_count(
                logs.file_actions(self._actions), logs.FILE_KEY, self._action_count
            )
        )

    def describe(
        self, max_reader_version: int | None = SUPPORTED_READER_VERSION
    ) -> DataFrame:
        """Return each table's version, file count, size, identity, partitioning, protocol and properties.

        A table with an unreliable log gets an ``error`` and null details, without affecting other tables:
        ``gap`` for a missing commit, ``malformed`` for a malformed line, or ``protocol`` if it requires a reader newer
        than ``max_reader_version``. Pass None to skip the protocol check.
        """
        size_aggs = [
            F.count("*").alias("num_files"),
            F.sum("size_bytes").alias("size_bytes"),
        ]
        has_metadata_or_protocol = (
            F.col("meta_data").isNotNull() | F.col("protocol").isNotNull()
        )
        tables = _aggregate_per_table(
            _summarize_commits(self._actions),
            self.live_files().groupBy("table_root").agg(*size_aggs),
            self._actions.filter(has_metadata_or_protocol).select(
                *COMMIT_KEY, "meta_data", "protocol"
            ),
            self._starts.facts,
        )
        version = F.greatest("last_version", "checkpoint_version")
        expected_version = F.coalesce("checkpoint_version", F.lit(-1)) + coalesce_zero(
            "applied_commits"
        )
        error = (
            F.when(version.isNull() | (version != expected_version), "gap")
            .when(F.col("has_malformed"), "malformed")
            .when(
                F.col("protocol.min_reader_version") > F.lit(max_reader_version),
                "protocol",
            )
        )
        default_partition_columns = F.when(
            F.col("meta_data").isNotNull(), F.array().cast("array<string>")
        )
        detail_columns = {
            "num_files": coalesce_zero("num_files"),
            "size_bytes": coalesce_zero("size_bytes"),
            "id": F.col("meta_data.id"),
            "description": F.col("meta_data.description"),
            "created_at": F.timestamp_millis("meta_data.created_time"),
            "partition_columns": F.coalesce(
                "meta_data.partition_columns", default_partition_columns
            ),
            "min_reader_version": F.col("protocol.min_reader_version"),
            "min_writer_version": F.col("protocol.min_writer_version"),
            "last_modified": F.col("last_modified"),
            "properties": F.col("meta_data.configuration"),
        }
        return tables.withColumns({"version": version, "error": error}).select(
            "table_root",
            "version",
            "error",
            *(
                F.when(F.col("error").isNull(), column).alias(name)
                for name, column in detail_columns.items()
            ),
        )


def _actions_since_checkpoint(
    lines: DataFrame, checkpoints: DataFrame, checkpoint_lookup: Lookup
) -> DataFrame:
    """Union each table's checkpoint actions with the actions of later commits, which are flagged as ``applied``.

    The commit at the checkpoint version keeps only its timestamp, used as the last modified time if no commit follows.
    """
    start_version = F.coalesce("checkpoint_version", F.lit(-1))
    recent_lines = (
        checkpoint_lookup.join(lines, F.struct("version", "line"), "left")
        .filter(F.col("version") >= start_version)
        .withColumn("applied", F.col("version") > start_version)
        .withColumn("line", F.when(F.col("applied"), F.col("line")).otherwise("{}"))
    )
    commit_actions = parse_actions(
        recent_lines, [*FILE_COLUMNS, "meta_data", "protocol"]
    ).drop("line", "checkpoint_version")
    checkpoint_actions = (
        checkpoint_lookup.join(checkpoints, "add_file.path")
        .filter(F.col("version") == start_version)
        .select(
            *COMMIT_KEY,
            F.when(F.col("add_file").isNotNull(), ADD).otherwise(OTHER).alias("action"),
            "add_file.path",
            F.col("add_file.size").alias("size_bytes"),
            "meta_data",
            "protocol",
        )
    )
    return commit_actions.unionByName(checkpoint_actions, allowMissingColumns=True)


def _summarize_commits(actions: DataFrame) -> DataFrame:
    return actions.groupBy(*COMMIT_KEY).agg(
        F.max("committed_at").alias("committed_at"),
        F.bool_or("applied").alias("applied"),
        F.bool_or(logs.is_action(MALFORMED)).alias("has_malformed"),
    )


def _aggregate_per_table(*dfs: DataFrame) -> DataFrame:
    """Union and aggregate each table's commits, size, metadata and checkpoint, which avoids three joins."""

    def get_latest_non_null(name: str) -> Column:
        return F.max_by(name, F.when(F.col(name).isNotNull(), F.col("version")))

    unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    return unioned.groupBy("table_root").agg(
        F.max("version").alias("last_version"),
        get_latest_non_null("committed_at").alias("last_modified"),
        F.count_if("applied").alias("applied_commits"),
        *(get_latest_non_null(name).alias(name) for name in ("meta_data", "protocol")),
        *(
            F.max(name).alias(name)
            for name in (
                "has_malformed",
                "num_files",
                "size_bytes",
                "checkpoint_version",
            )
        ),
    )


def log_health(actions: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Count each log's missing commits, malformed lines, broken checkpoints and commits that a reader must replay."""
    malformed_line = F.when(logs.is_action(MALFORMED), F.col("line"))
    commits = materialize(
        actions.groupBy(*COMMIT_KEY).agg(
            F.count_distinct(malformed_line).alias("malformed_lines")
        )
    )
    return (
        join_lookup(
            commits,
            logs.checkpoint_status(checkpoints),
            ["table_root"],
            "version",
            "left",
        )
        .groupBy("table_root")
        .agg(
            F.min("version").alias("first_version"),
            F.max("version").alias("last_version"),
            F.count("*").alias("commit_count"),
            (F.max("version") - F.min("version") - F.count("*") + 1).alias(
                "missing_versions"
            ),
            F.sum("malformed_lines").alias("malformed_lines"),
            F.max("checkpoint_version").alias("checkpoint_version"),
            coalesce_zero(F.max("broken_checkpoints")).alias("broken_checkpoints"),
            F.count_if(
                F.col("version") > F.coalesce("checkpoint_version", F.lit(-1))
            ).alias("commits_to_replay"),
        )
    )


def checkpoint_audit(actions: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Reconcile each valid log, file by file, against the latest complete checkpoint within its version range.

    Readers skip the commits before a checkpoint, so an incorrect one silently drops data or restores deleted data.
    """
    candidate_checkpoints = join_lookup(
        checkpoints,
        logs.whole_logs(actions, "last_version"),
        ["table_root"],
        "add_file.path",
    )
    status = logs.checkpoint_status(
        candidate_checkpoints.filter(F.col("version") <= F.col("last_version"))
    )
    checkpoint_lookup = Lookup(
        status.select("table_root", "checkpoint_version").dropna(), ["table_root"]
    )

    checkpoint_files = checkpoint_lookup.join(
        checkpoints.filter(F.col("add_file").isNotNull()), "add_file.path"
    )
    checkpoint_files = checkpoint_files.filter(
        F.col("version") == F.col("checkpoint_version")
    )
    checkpoint_files = checkpoint_files.select(
        "table_root", "add_file.path", F.col("add_file.size").alias("stored_bytes")
    ).distinct()
    actions_to_replay = checkpoint_lookup.join(
        actions, F.struct("version", "path")
    ).filter(F.col("version") <= F.col("checkpoint_version"))
    size_in_checkpoint = F.col("stored_bytes")
    size_in_log = F.col("size_bytes")
    counts = (
        checkpoint_files.join(
            logs.live_files(actions_to_replay), list(logs.FILE_KEY), "full"
        )
        .groupBy("table_root")
        .agg(
            F.count_if(size_in_checkpoint == size_in_log).alias("agreed_files"),
            F.count_if(size_in_checkpoint.isNull()).alias("omitted_files"),
            F.count_if(size_in_log.isNull()).alias("extra_files"),
            F.count_if(size_in_checkpoint != size_in_log).alias("resized_files"),
        )
    )
    return checkpoint_lookup.facts.join(counts, "table_root", "left").fillna(0)


def row_counts_from_log(actions: DataFrame) -> DataFrame:
    """Compute row counts from file statistics for tables with valid logs. Unknown if any live file lacks statistics."""
    counts = (
        logs.live_files(actions, ["num_records"])
        .groupBy("table_root")
        .agg(
            F.count("*").alias("live_files"),
            F.count_if(F.col("num_records").isNull()).alias("files_without_stats"),
            total("num_records").alias("known_rows"),
        )
    )
    row_count_millions = F.when(
        F.col("files_without_stats") == 0, units.millions("known_rows")
    )
    return (
        logs.whole_logs(actions)
        .join(counts, "table_root", "left")
        .fillna(0)
        .withColumn("row_count_mm", row_count_millions)
    )


def _partition_spec() -> Column:
    values = F.col("partition_values")
    pairs = F.transform(
        F.sort_array(F.map_keys(values)),
        lambda key: F.concat(
            key, F.lit("="), F.coalesce(values[key], F.lit(paths.NULL_PARTITION))
        ),
    )
    return F.concat_ws("/", pairs)


def live_partition_stats(actions: DataFrame) -> DataFrame:
    """Compute file, byte and row counts for each leaf partition in the current snapshot, to show partition skew."""
    actions_with_spec = logs.filter_valid_logs(actions).withColumn(
        "partition_spec", _partition_spec()
    )
    partitions = materialize(
        logs.live_files(
            actions_with_spec, ["size_bytes", "num_records", "partition_spec"]
        )
        .groupBy("table_root", "partition_spec")
        .agg(
            F.count("*").alias("file_count"),
            total("size_bytes").alias("size_bytes"),
            F.when(F.count("num_records") == F.count("*"), F.sum("num_records")).alias(
                "row_count"
            ),
        )
    )
    table_bytes = partitions.groupBy("table_root").agg(
        F.sum("size_bytes").alias("table_bytes")
    )
    return (
        join_lookup(partitions, table_bytes, ["table_root"], "partition_spec")
        .withColumn("byte_share", F.try_divide("size_bytes", "table_bytes"))
        .drop("table_bytes")
    )
