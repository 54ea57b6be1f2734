"""Read the raw data lake metadata collected by profiler runs."""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesounder.functions.columns import coalesce_zero
from lakesounder.scaling.frames import ensure_parallelism
from lakesounder.scaling.joins import join_lookup
from lakesounder.sources.schemas import COLLECTED_BY, LOG_UNIT_KEY, SCHEMAS
from lakesounder.sources.storage import StoragePath


def new_run_id() -> int:
    """Generate a run ID from the current time in epoch milliseconds, so a crashed run's ID is never reused."""
    return time.time_ns() // 10**6


@dataclass(frozen=True)
class Lake:
    """A directory with one Parquet file or directory per raw table, named ``<table>.parquet``.

    The tables are append-only. Rows may arrive late and, except in ``profile_runs``, may be duplicated.
    """

    spark: SparkSession
    folder: str
    # Filters out rows from earlier runs, so a scheduled job does not have to reprocess the full history.
    since_run: int | None = None

    def path_of(self, table: str) -> str:
        """Return the path of a raw table."""
        return f"{str(self.folder).rstrip('/')}/{table}.parquet"

    def has(self, table: str) -> bool:
        """Return whether the table exists. No tables exist before the first run."""
        return StoragePath(self.spark, self.path_of(table)).exists()

    def read(self, table: str, with_collection: bool = False) -> DataFrame:
        """Read a raw table with its declared schema. For collected logs, exclude uncommitted and superseded rows."""
        if table.startswith("log_") and self.has("log_collections"):
            df = self._still_counting(table)
            return df if with_collection else df.drop(COLLECTED_BY)
        df = self.spark.read.schema(SCHEMAS[table]).parquet(self.path_of(table))
        if self.since_run is None or "run_id" not in df.columns:
            return df
        return df.filter(df.run_id >= self.since_run)

    def _still_counting(self, table: str) -> DataFrame:
        """Read a log table, excluding rows from incomplete collections and rows superseded by a later collection."""
        df, collections_df = (
            self.spark.read.schema(f"{SCHEMAS[name]}, {COLLECTED_BY} bigint").parquet(
                self.path_of(name)
            )
            for name in (table, "log_collections")
        )
        superseded_counts_by_run = dict(
            collections_df.groupBy(COLLECTED_BY).agg(F.count("table_root")).collect()
        )
        collected_by = coalesce_zero(COLLECTED_BY)
        valid_df = df.filter(collected_by.isin(0, *superseded_counts_by_run))
        if not any(superseded_counts_by_run.values()):
            return valid_df
        if "is_checkpoint" not in df.columns:
            valid_df = valid_df.withColumn(
                "is_checkpoint", F.lit(table == "log_checkpoints")
            )
        supersedes_full_log = F.col("version").isNull()
        for join_keys, condition in (
            (["table_root"], supersedes_full_log),
            (LOG_UNIT_KEY, ~supersedes_full_log),
        ):
            latest_df = (
                collections_df.filter(condition)
                .groupBy(*join_keys)
                .agg(F.max(COLLECTED_BY).alias("superseded_by"))
            )
            joined_df = join_lookup(
                valid_df, latest_df, join_keys, F.struct(*df.columns), "left"
            )
            valid_df = joined_df.filter(
                collected_by >= coalesce_zero("superseded_by")
            ).drop("superseded_by")
        return valid_df.select(*df.columns)

    @property
    def runs(self) -> DataFrame:
        """One row per profiler run; a later run has a greater ``run_id``."""
        return self.read("profile_runs")

    @property
    def databases(self) -> DataFrame:
        """The databases each run found."""
        return self.read("database_listings")

    @property
    def listings(self) -> DataFrame:
        """The tables and views each run found."""
        return self.read("table_listings")

    @property
    def details(self) -> DataFrame:
        """The metadata of each table, or the error if describing it failed."""
        return self.read("table_details")

    @property
    def entries(self) -> DataFrame:
        """The files and directories under the table locations that each run listed."""
        return self.read("storage_entries")

    @property
    def failures(self) -> DataFrame:
        """The directories that could not be listed."""
        return self.read("listing_failures")

    @property
    def log_lines(self) -> DataFrame:
        """One row per line of each commit file in the tables' transaction logs."""
        # Logs compress so well that even a small file is expensive to parse.
        return ensure_parallelism(self.read("log_lines"))

    @property
    def checkpoints(self) -> DataFrame:
        """The rows of recent transaction log checkpoints."""
        return self.read("log_checkpoints")
