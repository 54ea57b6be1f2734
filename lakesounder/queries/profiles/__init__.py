"""End-to-end profiling jobs. Each reads the whole lake and writes to an empty inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakesounder.inventory import Inventory, saves
from lakesounder.plans import (
    catalog_profile,
    database_profile,
    lake_refresh,
    table_profile,
)
from lakesounder.sources.lake import Lake


def profile_catalog(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Save the databases and tables of all catalogs, then rank the databases by table count."""
    profile = catalog_profile.profile_catalog(
        Lake(spark, lake_dir), Inventory.scratch(spark), catalog=None
    )
    return profile.tables_per_database


def profile_database(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Save the table statistics of all databases, then return the ten largest tables."""
    return database_profile.profile_database(
        Lake(spark, lake_dir), Inventory.scratch(spark)
    ).top_tables


def profile_table(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Save the file statistics and reports of all tables, then return a summary of each table."""
    return table_profile.profile_tables(
        Lake(spark, lake_dir), Inventory.scratch(spark)
    ).summary


def profile_lake_with_restart(
    spark: SparkSession, lake_dir: str, saves_before_stop: int = 3
) -> DataFrame:
    """Stop a full inventory refresh partway, resume it from persisted state only, then summarize each database."""
    lake = Lake(spark, lake_dir)
    inventory = Inventory.scratch(spark)
    lake_refresh.refresh_lake(lake, inventory, "initial", max_saves=saves_before_stop)
    reopened_inventory = inventory.reopened()
    lake_refresh.refresh_lake(lake, reopened_inventory, "initial")
    return saves.summarize_databases(reopened_inventory)
