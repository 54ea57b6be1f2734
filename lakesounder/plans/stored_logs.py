"""Describing delta tables from the transaction logs in their folders."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesounder.functions import paths
from lakesounder.operators import logs
from lakesounder.operators.snapshots import Snapshots
from lakesounder.operators.tables import DELTA
from lakesounder.scaling.joins import join_lookup
from lakesounder.scaling.scratch import materialize
from lakesounder.sources import log_files
from lakesounder.sources.schemas import TABLE_KEY

# Version 2 only adds column mapping, which affects no files or rows. Later versions can hide rows via deletion vectors.
MAX_READER_VERSION = 2

_IN_CATALOG_AND_LOG = ("description", "created_at", "partition_columns", "properties")
_IN_LOG_ONLY = (
    "id",
    "last_modified",
    "num_files",
    "size_bytes",
    "min_reader_version",
    "min_writer_version",
)


class StoredLogs:
    """The transaction logs at each ``location``. Directories are listed once, and each file is read at most once."""

    def __init__(self, locations: DataFrame) -> None:
        self.files, self.failures = log_files.find_log_files(locations)

    def __bool__(self) -> bool:
        return not (self.files.isEmpty() and self.failures.isEmpty())

    @cached_property
    def _recent_files(self) -> DataFrame:
        """Each log's latest complete checkpoint and the commits from that version on, or all commits if it has none."""
        status = logs.checkpoint_status(self.files.dropna(subset="shard"))
        start_version = F.coalesce("checkpoint_version", F.lit(-1))
        is_required = (F.col("version") == start_version) | (
            F.col("shard").isNull() & (F.col("version") > start_version)
        )
        files_with_status = join_lookup(
            self.files, status, ["table_root"], "path", "left"
        )
        return materialize(
            files_with_status.filter(is_required).select(*self.files.columns)
        )

    @property
    def files_to_archive(self) -> DataFrame:
        """All commits and each log's latest complete checkpoint."""
        return self.files.filter(F.col("shard").isNull()).unionByName(
            self._recent_files.dropna(subset="shard")
        )

    @cached_property
    def _snapshots(self) -> Snapshots:
        recent_files = self._recent_files
        return Snapshots(
            log_files.read_commits(recent_files).drop("error"),
            log_files.read_checkpoints(recent_files),
        )

    def describe(self) -> DataFrame:
        """Return ``Snapshots.describe`` for every log. A log with no usable files gets the error ``gap``.

        A log directory that could not be listed gets the error ``unreadable``, followed by the cause.
        """
        snapshot_details = self._snapshots.describe(MAX_READER_VERSION)
        details = (
            self.files.select("table_root")
            .distinct()
            .join(snapshot_details, "table_root", "left")
        )
        details = details.withColumn(
            "error", F.when(F.col("version").isNull(), "gap").otherwise(F.col("error"))
        )
        unreadable_logs = self.failures.withColumn(
            "error", F.concat(F.lit("unreadable: "), "error")
        )
        return details.unionByName(unreadable_logs, allowMissingColumns=True)

    def live_files(self) -> DataFrame:
        """Return the ``table_root`` and full ``path`` of each live file in the snapshots reported by ``describe``."""
        full_path = paths.resolve_log_path("table_root", "path").alias("path")
        return self._snapshots.live_files().select("table_root", full_path)

    def complete(self, catalog_entries: DataFrame) -> DataFrame:
        """Enrich catalog entries with transaction log metadata, which takes precedence over catalog values."""
        details = self.describe()
        logs_by_root = details.select(
            "table_root", F.struct(*details.columns).alias("log")
        )
        tables = catalog_entries.withColumn(
            "table_root", paths.without_trailing_slashes("location")
        )
        return join_lookup(
            tables, logs_by_root, ["table_root"], F.struct(*TABLE_KEY), "left"
        ).select(
            *TABLE_KEY,
            F.when(F.col("log").isNotNull(), DELTA)
            .otherwise(F.col("format"))
            .alias("format"),
            "location",
            *(
                F.coalesce(f"log.{name}", name).alias(name)
                for name in _IN_CATALOG_AND_LOG
            ),
            *(f"log.{name}" for name in _IN_LOG_ONLY),
            F.coalesce(
                "error", F.concat(F.lit("transaction log: "), "log.error")
            ).alias("error"),
        )
