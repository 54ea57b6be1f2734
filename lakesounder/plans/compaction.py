"""Compact the small files of a Parquet table into fewer, larger files without changing its rows.

A plain Parquet table has no transaction log to swap files atomically, but the catalog can update a partition's location
in one step. Each eligible partition is therefore rewritten to a hidden subdirectory of the table, validated, and only
then relocated. Readers see either all old files or all new ones, and a job interrupted at any point is safe to rerun.
Existing files are never modified, moved or deleted; superseded files are reported to the table's owner.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lakesounder.functions import paths, units
from lakesounder.functions.columns import total
from lakesounder.operators.files import SMALL_FILE_BYTES
from lakesounder.plans.table_profile import UnknownTableError
from lakesounder.scaling.frames import create_local_df
from lakesounder.scaling.joins import join_lookup
from lakesounder.scaling.ordering import with_row_number, with_running_totals
from lakesounder.scaling.scratch import materialize
from lakesounder.sources import catalog as live_catalog
from lakesounder.sources import log_files, storage_tasks
from lakesounder.sources.listing import list_storage, repartition_for_io
from lakesounder.sources.schemas import TABLE_KEY
from lakesounder.sources.storage import StoragePath

TARGET_FILE_BYTES = 128 * units.MB
# Name prefix of the output directory that each compaction creates under the table location.
COMPACTED_FOLDER = "_compacted"

# Surrogate ID for rewritten partitions. Partition values cannot name the new directories: Spark turns month=01 into month=1.
_PART = "_compacted_partition"


class CompactionError(RuntimeError):
    """The table cannot be compacted safely and was left unchanged."""


class CompactionResult(NamedTuple):
    # One row per partition: sub_path, files_before, bytes_before, files_after, bytes_after and current location.
    partitions: DataFrame
    # The sub_path, path and size_bytes of each file that the table no longer references.
    superseded: DataFrame


def compact_table(
    spark: SparkSession,
    database: str,
    table_name: str,
    small_bytes: int = SMALL_FILE_BYTES,
    target_bytes: int = TARGET_FILE_BYTES,
) -> CompactionResult:
    """In each partition with two or more files below ``small_bytes``, merge those into files of about ``target_bytes``.

    The partition's remaining files are copied byte for byte. Other partitions are not relocated, nor are those whose
    small files contain no rows. An unpartitioned table is one partition with an empty ``sub_path``. Concurrent writes
    are not allowed. Raises ``CompactionError`` if the table is not Parquet or has a transaction log, if the rewritten
    rows do not match the source rows, or if a change to the source files is detected.
    """
    if not 0 < small_bytes <= target_bytes:
        raise ValueError(
            "The size of a small file must be positive, and no larger than the target"
        )
    table_key = (spark.catalog.currentCatalog(), database, table_name)
    table = _require_plain_parquet_table(spark, table_key)
    folders = live_catalog.partition_folders(spark, table_key)
    files_before = files_after = list_partition_files(folders)

    is_small = F.col("size_bytes") < small_bytes
    eligible_partitions = (
        files_before.where(is_small)
        .groupBy("sub_path")
        .count()
        .where(F.col("count") > 1)
    )
    partitions = materialize(eligible_partitions.select("sub_path"))
    if not partitions.isEmpty():
        partitions = with_row_number(partitions, [], ["sub_path"], _PART)
        files = join_lookup(files_before, partitions, ["sub_path"], "path")
        output_dir = StoragePath(spark, table.location).new_folder(COMPACTED_FOLDER)
        target_uri = (output_dir / "partitions").uri
        location = F.concat(
            F.lit(f"{target_uri}/{_PART}="), F.col(_PART).cast("string")
        ).alias("location")
        try:
            compacted_ids = _merge_bins(
                table, _assign_bins(files.where(is_small), target_bytes), target_uri
            )
            _copy_files(
                join_lookup(
                    files.where(~is_small), compacted_ids, [_PART], "path"
                ).select("*", location)
            )
            if _rows_differ(files_before, list_partition_files(folders)):
                raise CompactionError(
                    f"{database}.{table_name} was written to during its compaction"
                )
        except Exception:
            output_dir.remove()
            raise
        live_catalog.relocate_partitions(
            table_key,
            partitions.join(compacted_ids, _PART).select("sub_path", location),
        )
        folders = live_catalog.partition_folders(spark, table_key)
        files_after = list_partition_files(folders)

    stats = folders.join(_partition_totals(files_before, "before"), "sub_path", "left")
    stats = stats.join(
        _partition_totals(files_after, "after"), "sub_path", "left"
    ).fillna(0)
    return CompactionResult(
        stats.select(*stats.drop("location").columns, "location"),
        files_before.join(files_after, "path", "left_anti").select(
            "sub_path", "path", "size_bytes"
        ),
    )


def _require_plain_parquet_table(
    spark: SparkSession, name: tuple[str, str, str]
) -> Row:
    names_df = create_local_df(
        spark, [dict(zip(TABLE_KEY, name))], live_catalog.TABLE_NAMES_SCHEMA
    )
    table = live_catalog.catalog_entries(names_df).first()
    display_name = ".".join(name[1:])
    if table.error:
        raise UnknownTableError(f"Cannot describe {display_name}: {table.error}")
    if table.format != "parquet":
        raise CompactionError(
            f"{display_name} has the format {table.format}, not parquet"
        )
    if (StoragePath(spark, table.location) / paths.LOG_FOLDER).exists():
        raise CompactionError(
            f"{display_name} has a transaction log, which only its own writer may change"
        )
    spark.catalog.refreshTable(live_catalog.quoted(*name))
    return table


def list_partition_files(folders: DataFrame) -> DataFrame:
    """List the files currently visible to readers in each partition directory (sub_path, location)."""
    locations = folders.withColumnRenamed("location", "table_path")
    files = (
        list_storage(locations)
        .files()
        .where((F.col("relative_path") == F.col("name")) & ~paths.is_hidden("name"))
    )
    partition_files = join_lookup(files, locations, ["table_path"], "name").withColumn(
        "path", paths.below("table_path", "name")
    )
    return materialize(
        partition_files.select("sub_path", "path", "name", "size_bytes", "modified_at")
    )


def _assign_bins(small_files: DataFrame, target_bytes: int) -> DataFrame:
    """Pack files into bins in path order, numbering ``bin`` from 1 across all partitions."""
    running_totals = with_running_totals(
        small_files, [_PART], ["path"], {"so_far": "size_bytes"}
    )
    bin_index = F.floor((F.col("so_far") - F.col("size_bytes")) / target_bytes).alias(
        "slot"
    )
    binned_files = running_totals.select(_PART, "path", "size_bytes", bin_index)
    bins = with_row_number(
        binned_files.select(_PART, "slot").distinct(), [], [_PART, "slot"], "bin"
    )
    return materialize(binned_files.join(bins, [_PART, "slot"]).drop("slot"))


def _merge_bins(table: Row, binned_files: DataFrame, target_uri: str) -> DataFrame:
    """Write one file per bin, validate row counts and checksums, and return the IDs of partitions with output rows."""
    spark = binned_files.sparkSession
    source_df = spark.table(live_catalog.quoted(*(table[field] for field in TABLE_KEY)))
    data_schema = source_df.drop(*table.partition_columns).schema
    row_struct = F.struct(*map(live_catalog.quoted, data_schema.names)).alias("row")
    file_metadata = source_df.metadataColumn("_metadata")
    expected_row_count = (
        log_files.count_rows(binned_files).agg(total("row_count")).first()[0]
    )
    num_bins, max_file_bytes = binned_files.agg(
        F.max("bin"), F.max("size_bytes")
    ).first()

    # The size filter is pushed down to the file listing, so large files are never opened.
    path = paths.resolve_log_path(F.lit(""), file_metadata["file_path"]).alias("path")
    rows = join_lookup(
        source_df.where(file_metadata["file_size"] <= max_file_bytes).select(
            row_struct, path
        ),
        binned_files,
        ["path"],
        "path",
    )
    rows_by_bin = rows.repartitionById(num_bins, F.col("bin").cast("int"))
    rows_by_bin.select("row.*", _PART).write.partitionBy(_PART).parquet(target_uri)

    output_checksums = materialize(
        _checksums(
            spark.read.schema(data_schema.add(_PART, "long"))
            .parquet(target_uri)
            .select(row_struct, _PART)
        )
    )
    if output_checksums.agg(total("rows")).first()[
        0
    ] != expected_row_count or _rows_differ(_checksums(rows), output_checksums):
        raise CompactionError(
            f"The new files of {table.table_name} do not hold the rows of the old ones"
        )
    return output_checksums.select(_PART)


def _checksums(rows: DataFrame) -> DataFrame:
    """Compute the row count and checksum of each partition.

    Rows are hashed as strings because maps are not hashable. JSON distinguishes null from 'null'; the cast preserves
    microseconds.
    """
    row_hash = F.xxhash64(F.col("row").cast("string"), F.to_json("row")).cast(
        "decimal(38,0)"
    )
    return rows.groupBy(_PART).agg(
        F.count("*").alias("rows"), F.sum(row_hash).alias("checksum")
    )


def _copy_files(files: DataFrame) -> None:
    """Copy each file to its ``location``, preserving the file name."""
    expected_copies = files.select(
        "path", paths.below("location", "name").alias("copy"), "size_bytes"
    )
    if num_files := expected_copies.count():
        schema = from_arrow_schema(storage_tasks.COPIES_SCHEMA)
        if _rows_differ(
            expected_copies,
            repartition_for_io(expected_copies, num_files).mapInArrow(
                storage_tasks.copy_files, schema
            ),
        ):
            raise CompactionError("A large file was not copied whole")


def _rows_differ(left_df: DataFrame, right_df: DataFrame) -> bool:
    """Return whether two DataFrames of distinct rows differ, evaluating each only once."""
    return (
        left_df.unionByName(right_df)
        .groupBy(*left_df.columns)
        .count()
        .where(F.col("count") != 2)
        .count()
        > 0
    )


def _partition_totals(files: DataFrame, suffix: str) -> DataFrame:
    file_count = F.count("*").alias(f"files_{suffix}")
    total_bytes = total("size_bytes").alias(f"bytes_{suffix}")
    return files.groupBy("sub_path").agg(file_count, total_bytes)
