"""Table reports based on catalog listings and table details."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakesounder.operators import history, merging, sharing, tables
from lakesounder.sources.lake import Lake
from lakesounder.sources.schemas import TABLE_KEY

COUNTED_TABLES = ("lineitem", "orders", "events", "storage_entries", "log_lines")


def _current_stats(spark: SparkSession, lake_dir: str) -> DataFrame:
    return merging.get_latest_per_key(table_stats(spark, lake_dir), TABLE_KEY)


def list_databases(spark: SparkSession, lake_dir: str) -> DataFrame:
    """List the databases found by each run."""
    return Lake(spark, lake_dir).databases.distinct()


def list_tables(spark: SparkSession, lake_dir: str) -> DataFrame:
    """List the tables and permanent views found by each run."""
    return tables.listed_tables(Lake(spark, lake_dir).listings)


def catalog_tables(spark: SparkSession, lake_dir: str) -> DataFrame:
    """List the tables in each catalog as of the latest run that scanned it."""
    lake = Lake(spark, lake_dir)
    return tables.current_tables(lake.databases, lake.listings)


def table_stats(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return the size in GB, average file size and partitioning of each described table, per run."""
    return tables.table_stats(Lake(spark, lake_dir).details)


def describe_database(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return each listed table with its details, or the reason they are missing."""
    lake = Lake(spark, lake_dir)
    return tables.describe_database(lake.listings, lake.details)


def row_count_millions(
    spark: SparkSession, lake_dir: str, names: tuple[str, ...] = COUNTED_TABLES
) -> DataFrame:
    """Return row counts, exact and in millions, for the named Parquet tables in ``lake_dir``, regardless of schema."""
    lake = Lake(spark, lake_dir)
    empty_schema = StructType()
    return tables.row_counts(
        {
            name: spark.read.schema(empty_schema).parquet(lake.path_of(name))
            for name in names
        }
    )


def storage_rollup(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Roll up table count, file count and size to the database, catalog and lake levels, per run."""
    return tables.storage_rollup(table_stats(spark, lake_dir))


def top_tables_per_database(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return each database's ten largest tables and their share of its size, using the latest statistics."""
    return tables.top_tables_per_database(_current_stats(spark, lake_dir))


def storage_concentration(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Rank all tables by their latest size, with running totals to show which account for most of the storage."""
    return tables.storage_concentration(_current_stats(spark, lake_dir))


def table_property_usage(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Aggregate table count and size per table property and value, for team chargeback and configuration audits."""
    return tables.table_property_usage(Lake(spark, lake_dir).details)


def overlapping_locations(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Find tables with identical or nested locations."""
    return sharing.overlapping_locations(Lake(spark, lake_dir).details)


def catalog_changes(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Find tables that were added, dropped, renamed or recreated between consecutive runs."""
    lake = Lake(spark, lake_dir)
    return history.catalog_changes(lake.listings, lake.details, lake.runs)


def stale_inventory_rows(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Find tables that are still in the inventory but no longer listed in the catalog."""
    lake = Lake(spark, lake_dir)
    return history.stale_inventory_rows(lake.listings, lake.details, lake.runs)


def table_growth(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Compute the change in each table's size and file count since it was last described."""
    lake = Lake(spark, lake_dir)
    return history.table_growth(lake.details, lake.runs)


def forecast_table_size(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Estimate each table's daily growth and forecast its size 30 days ahead, for capacity planning."""
    lake = Lake(spark, lake_dir)
    return history.forecast_table_size(lake.details, lake.runs)
