"""Reading transaction logs from real storage into log lines and checkpoint rows. No Delta library is needed."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lakesounder.functions import paths
from lakesounder.scaling.joins import Lookup, join_lookup
from lakesounder.scaling.scratch import materialize
from lakesounder.sources import storage_tasks
from lakesounder.sources.listing import list_storage, repartition_for_io
from lakesounder.sources.schemas import COMMIT_KEY

SPLIT_BYTES = 32 * 2**20

# Delta log file names: <version>.json, <version>.checkpoint[.<shard>.<shard count>].parquet.
_LOG_FILE = r"^(\d{20})\.(?:json|checkpoint(?:\.(\d{10})\.(\d{10}))?\.parquet)$"


class LogListing(NamedTuple):
    # The commit and checkpoint files. Only checkpoints have a ``shard``.
    files: DataFrame
    # The ``table_root`` and ``error`` of each log folder that may exist but failed to list. Excluded from ``files``.
    failures: DataFrame


def find_log_files(locations: DataFrame) -> LogListing:
    """List the log folder of each ``location``, skipping data files. Only a missing folder is treated as "no log"."""
    log_folders = locations.select(
        paths.below("location", F.lit(paths.LOG_FOLDER)).alias("table_path")
    )
    listing = list_storage(log_folders, skip_unreadable=True)
    table_root = paths.without_trailing_slashes(
        paths.through_last_slash("table_path")
    ).alias("table_root")
    is_log_folder = F.col("path") == paths.below("table_path", F.lit(""))
    unreadable = listing.failures.where(
        is_log_folder & ~F.col("error").startswith(storage_tasks.NOT_FOUND)
    )
    failures = Lookup(
        unreadable.groupBy(table_root).agg(F.min("error").alias("error")),
        ["table_root"],
    )
    entries = failures.join(
        listing.entries.withColumn("table_root", table_root), "path", "left_anti"
    )
    file_name = paths.relative_to("path", "table_path")
    version, shard, shard_count = (
        F.regexp_extract(file_name, _LOG_FILE, group) for group in (1, 2, 3)
    )
    is_checkpoint = file_name.endswith(".parquet")
    files = entries.where(file_name.rlike(_LOG_FILE)).select(
        "table_root",
        version.try_cast("bigint").alias("version"),
        F.when(is_checkpoint, F.coalesce(shard.try_cast("int"), F.lit(1))).alias(
            "shard"
        ),
        F.when(is_checkpoint, F.coalesce(shard_count.try_cast("int"), F.lit(1))).alias(
            "shard_count"
        ),
        "path",
        "size_bytes",
        "modification_time",
    )
    return LogListing(files, failures.facts)


def read_commits(log_files: DataFrame) -> DataFrame:
    """Read the lines of the commit files in ``log_files``, using the file modification time as the commit timestamp.

    An empty file, or one that cannot be fully read, produces an empty (and therefore malformed) line with an ``error``.
    """
    splits = _split_into_byte_ranges(
        log_files.where(F.col("shard").isNull()), "modification_time"
    )
    lines = _run_storage_task(
        splits, storage_tasks.read_commits, storage_tasks.COMMIT_LINES_SCHEMA
    )
    committed_at = F.timestamp_millis("modification_time").alias("committed_at")
    return materialize(lines.select(*COMMIT_KEY, committed_at, "line", "error"))


def read_checkpoints(log_files: DataFrame) -> DataFrame:
    """Read the checkpoint files in ``log_files``. A checkpoint with any unreadable shard is dropped entirely."""
    splits = _split_into_byte_ranges(
        log_files.dropna(subset="shard"), "shard", "shard_count"
    )
    rows = _run_storage_task(
        splits, storage_tasks.read_checkpoints, storage_tasks.CHECKPOINT_ROWS_SCHEMA
    )
    add_file = F.struct(
        F.col("`add.path`").alias("path"),
        F.col("`add.size`").alias("size"),
        F.col("`add.modificationTime`").alias("modification_time"),
    )
    meta_data = F.struct(
        F.col("`metaData.id`").alias("id"),
        F.col("`metaData.description`").alias("description"),
        F.col("`metaData.partitionColumns`").alias("partition_columns"),
        F.to_json("`metaData.configuration`").alias("configuration"),
        F.col("`metaData.createdTime`").alias("created_time"),
    )
    protocol = F.struct(
        F.col("`protocol.minReaderVersion`").alias("min_reader_version"),
        F.col("`protocol.minWriterVersion`").alias("min_writer_version"),
    )
    return drop_unreadable_versions(materialize(rows), "`add.path`").select(
        *COMMIT_KEY,
        "shard",
        "shard_count",
        F.when(add_file["path"].isNotNull(), add_file).alias("add_file"),
        F.when(meta_data["id"].isNotNull(), meta_data).alias("meta_data"),
        F.when(protocol["min_reader_version"].isNotNull(), protocol).alias("protocol"),
    )


def count_rows(data_files: DataFrame) -> DataFrame:
    """Return the ``row_count`` from the Parquet footer at each absolute ``path``, or null if it cannot be read."""
    return _run_storage_task(
        data_files.select("path"),
        storage_tasks.count_rows,
        storage_tasks.ROW_COUNTS_SCHEMA,
    )


def _split_into_byte_ranges(files: DataFrame, *columns: str) -> DataFrame:
    """Split each file into ``SPLIT_BYTES`` ranges, one per row, for parallel reads. The last has a null ``end``."""
    start_offsets = F.sequence(
        F.lit(0), F.greatest(F.col("size_bytes") - 1, F.lit(0)), F.lit(SPLIT_BYTES)
    )
    end_offset = F.col("start") + SPLIT_BYTES
    return files.withColumn("start", F.explode(start_offsets)).select(
        *COMMIT_KEY,
        *columns,
        "path",
        "start",
        F.when(end_offset < F.col("size_bytes"), end_offset).alias("end"),
    )


def _run_storage_task(files: DataFrame, task: Callable, schema: pa.Schema) -> DataFrame:
    return repartition_for_io(files, files.count()).mapInArrow(
        task, from_arrow_schema(schema)
    )


def drop_unreadable_versions(rows: DataFrame, spread_by: str) -> DataFrame:
    """Drop all rows of any table version that has at least one row with an ``error``."""
    failed_versions = (
        rows.where(F.col("error").isNotNull()).select(*COMMIT_KEY).distinct()
    )
    return join_lookup(rows, failed_versions, COMMIT_KEY, spread_by, "left_anti").drop(
        "error"
    )
