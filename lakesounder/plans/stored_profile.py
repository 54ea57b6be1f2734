"""Profile tables by name directly from a live catalog: read their metadata, list their files and count their rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesounder.functions import paths, units
from lakesounder.functions.columns import total
from lakesounder.inventory import Inventory
from lakesounder.operators import files, tables, walks
from lakesounder.plans.collection import conform_to_raw_schema, describe_catalog_tables
from lakesounder.plans.compaction import COMPACTED_FOLDER, list_partition_files
from lakesounder.plans.stored_logs import StoredLogs
from lakesounder.plans.table_profile import REPORTS, TableProfile, UnknownTableError
from lakesounder.scaling.frames import create_local_df, run_concurrently, union_all
from lakesounder.scaling.joins import Lookup, join_lookup
from lakesounder.scaling.ordering import with_row_number
from lakesounder.scaling.scratch import materialize
from lakesounder.sources import log_files
from lakesounder.sources.catalog import TABLE_NAMES_SCHEMA, partition_folders, quoted
from lakesounder.sources.lake import new_run_id
from lakesounder.sources.listing import list_storage
from lakesounder.sources.schemas import TABLE_KEY

STORED_REPORTS = ("overview", "errors", "partition_rows", *REPORTS)


@dataclass(frozen=True)
class StoredProfile:
    # One row per table: row count, partition count, and file totals for the current version and the whole directory.
    overview: DataFrame
    # Detailed reports built from the same listing.
    reports: TableProfile
    # Row counts per Delta partition directory, for the current version and for all stored files.
    partition_rows: DataFrame
    # Tables that could not be profiled, with their error messages.
    errors: DataFrame

    def report(self, name: str) -> DataFrame:
        """Return one of ``STORED_REPORTS`` by name."""
        return getattr(self.reports if name in REPORTS else self, name)

    def save(self, inventory: Inventory) -> None:
        """Overwrite the table ``live_<name>`` for each report in ``STORED_REPORTS``."""

        def save_report(name: str) -> None:
            inventory.table(f"live_{name}").replace(self.report(name))

        run_concurrently(
            inventory.spark, *(partial(save_report, name) for name in STORED_REPORTS)
        )


def profile_stored_tables(
    spark: SparkSession,
    database: str,
    table_names: Sequence[str],
    catalog: str | None = None,
    skip_unreadable: bool = False,
) -> StoredProfile:
    """Profile tables in the live catalog without modifying them.

    Raises an error for an unknown table, a view, a corrupt log or a directory that cannot be listed. With
    ``skip_unreadable``, such tables are reported in ``errors`` and the remaining tables are still profiled.
    """
    catalog, run_id = catalog or spark.catalog.currentCatalog(), new_run_id()
    table_keys = (
        dict(zip(TABLE_KEY, (catalog, database, name))) for name in set(table_names)
    )
    details, stored_logs = describe_catalog_tables(
        create_local_df(spark, table_keys, TABLE_NAMES_SCHEMA), run_id
    )
    if not skip_unreadable and (failure := details.dropna(subset="error").first()):
        raise UnknownTableError(
            f"Cannot describe {database}.{failure.table_name}: {failure.error}"
        )
    is_readable = F.col("error").isNull()
    listing = list_storage(
        details.filter(is_readable).select(F.col("location").alias("table_path")),
        skip_unreadable,
    )
    entries = conform_to_raw_schema(listing.entries, "storage_entries", run_id)
    listing_errors = listing.failures.groupBy(
        F.col("table_path").alias("location")
    ).agg(F.min("error").alias("unlisted"))
    details = details.join(listing_errors, "location", "left").withColumn(
        "error", F.coalesce("error", "unlisted")
    )
    details = materialize(details)
    errors = details.filter(~is_readable).select(*TABLE_KEY, "error")
    details = details.filter(is_readable)

    details = _with_compacted_totals(details, entries)
    reports = TableProfile.pin(details, entries)
    file_row_counts = _files_with_row_counts(
        details.filter(F.col("format") == tables.DELTA), reports, stored_logs
    )
    file_totals = files.data_file_totals(entries).withColumnsRenamed(
        {"num_files": "files", "size_bytes": "bytes"}
    )
    row_counts = materialize(_row_counts(details, file_row_counts))
    stats = reports.table_details.join(row_counts, "table_name")
    for walk_stats in (file_totals, reports.walk_totals):
        stats = files.join_walk_stats(stats, walk_stats, "left")

    # Tables without a location, such as those in an external database, get null storage statistics instead of zeros.
    zero_if_has_location = F.when(F.col("location").isNotNull(), 0)
    overview = stats.select(
        "table_name",
        "format",
        "row_count",
        units.millions("row_count").alias("row_count_mm"),
        "partition_flag",
        F.coalesce("strict_partitions_count", zero_if_has_location).alias(
            "strict_partitions_count"
        ),
        F.coalesce("num_files", "files", zero_if_has_location).alias("num_files"),
        F.coalesce("size_bytes", "bytes", zero_if_has_location).alias("size_bytes"),
        F.coalesce("total_file_count", zero_if_has_location).alias("total_file_count"),
        F.coalesce("total_size_bytes", zero_if_has_location).alias("total_size_bytes"),
    )
    partition_rows = _partition_rows(
        details.join(row_counts, "table_name"), file_row_counts
    )
    return StoredProfile(overview, reports, partition_rows, errors)


def _with_compacted_totals(details: DataFrame, entries: DataFrame) -> DataFrame:
    """Compute file totals for compacted tables from their catalog partition locations, to exclude superseded files."""
    spark = details.sparkSession
    compacted_locations = entries.filter(
        F.col("name").startswith(COMPACTED_FOLDER)
    ).select(F.col("table_path").alias("location"))
    table_keys = (
        details.filter(F.col("format") == "parquet")
        .join(compacted_locations, "location", "left_semi")
        .select(*TABLE_KEY)
    )
    for table_key in table_keys.collect():
        totals = (
            list_partition_files(partition_folders(spark, table_key))
            .agg(F.count("*"), total("size_bytes"))
            .first()
        )
        is_target = F.col("table_name") == table_key.table_name
        stats = zip(("num_files", "size_bytes"), totals)
        details = details.withColumns(
            {
                key: F.when(is_target, value).otherwise(F.col(key))
                for key, value in stats
            }
        )
    return details


def _files_with_row_counts(
    delta_tables: DataFrame, reports: TableProfile, stored_logs: StoredLogs
) -> DataFrame:
    """Return each Delta table's stored and live files, with ``is_live`` and the Parquet footer's ``row_count``."""
    if not stored_logs:
        schema = "table_name string, relative_path string, size_bytes bigint, is_live boolean, row_count bigint"
        return create_local_df(delta_tables.sparkSession, [], schema)
    root = paths.without_trailing_slashes("location").alias("table_root")
    table_lookup = Lookup(
        delta_tables.select("table_name", F.col("location").alias("table_path"), root),
        ["table_path"],
    )
    stored_files = table_lookup.join(reports.files, "relative_path").withColumn(
        "path", walks.full_path()
    )
    live_files = table_lookup.narrowed(lambda df: df, ["table_root"]).join(
        stored_logs.live_files(), "path"
    )
    all_files = stored_files.join(
        live_files.select("table_name", "path", F.lit(True).alias("is_live")),
        ["table_name", "path"],
        "full",
    )
    all_files = materialize(all_files.fillna({"is_live": False}))
    data_paths = (
        all_files.filter(F.col("is_live") | ~paths.is_hidden("relative_path"))
        .select("path")
        .distinct()
    )
    return materialize(all_files.join(log_files.count_rows(data_paths), "path", "left"))


def _live_row_count() -> Column:
    """Return an aggregate expression that sums the row counts of live files, or null if any has an unreadable footer."""
    is_live = F.col("is_live")
    return F.when(
        F.count_if(is_live & F.col("row_count").isNull()) == 0,
        total("row_count", is_live),
    )


def _row_counts(details: DataFrame, file_row_counts: DataFrame) -> DataFrame:
    """Count rows per table, using live file footers for Delta tables and a Spark count for the rest.

    Scanning a Delta table's directory directly would also count rows from old versions.
    """
    spark = details.sparkSession
    is_delta = F.col("format").eqNullSafe(tables.DELTA)
    delta_files = (
        details.filter(is_delta)
        .select("table_name")
        .unionByName(file_row_counts, allowMissingColumns=True)
    )
    counts = [
        delta_files.groupBy("table_name").agg(_live_row_count().alias("row_count"))
    ]
    if non_delta_keys := details.filter(~is_delta).select(*TABLE_KEY).collect():
        counts.append(
            tables.row_counts(
                {key.table_name: spark.table(quoted(*key)) for key in non_delta_keys}
            )
        )
    return union_all([df.select("table_name", "row_count") for df in counts])


def _partition_rows(
    table_row_counts: DataFrame, file_row_counts: DataFrame
) -> DataFrame:
    partition_stats = (
        file_row_counts.filter(paths.in_partition_folder("relative_path"))
        .groupBy("table_name", walks.sub_path())
        .agg(
            _live_row_count().alias("live_rows"),
            total("row_count").alias("stored_rows"),
            F.count("*").alias("files_per_partition"),
            F.sum("size_bytes").alias("partition_bytes"),
        )
    )
    ranked_partitions = with_row_number(
        partition_stats,
        ["table_name"],
        [F.desc("partition_bytes"), "sub_path"],
        "sort_position",
    )
    table_stats = table_row_counts.select(
        "table_name", "format", "min_reader_version", "row_count"
    )
    return join_lookup(
        ranked_partitions, table_stats, ["table_name"], "sub_path"
    ).select(
        "table_name",
        "sub_path",
        *table_stats.columns[1:],
        *ranked_partitions.columns[2:],
    )
