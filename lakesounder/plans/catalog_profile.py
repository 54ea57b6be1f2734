"""Catalog profiling: list the existing databases and tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from lakesounder.inventory import Inventory, saves
from lakesounder.operators import tables
from lakesounder.operators.runs import is_latest_run
from lakesounder.plans.batches import SaveSpec, Progress, build_name_filter
from lakesounder.sources.lake import Lake

DEFAULT_CATALOG = "hive_metastore"


@dataclass(frozen=True)
class CatalogProfile:
    # Results of the latest run, also registered as the temporary views ``run_databases`` and ``run_tables``.
    databases: DataFrame
    tables: DataFrame
    # Databases ranked by table count across the entire inventory.
    tables_per_database: DataFrame


def profile_catalog(
    lake: Lake,
    inventory: Inventory,
    catalog: str | None = DEFAULT_CATALOG,
    progress: Progress | None = None,
) -> CatalogProfile:
    """Save the databases and tables of one catalog (all catalogs if None) and rank the saved databases.

    Saves are idempotent, so an interrupted job is safe to rerun.
    """
    databases = lake.databases.filter(build_name_filter(catalog))
    listed_tables = tables.listed_tables(
        lake.listings.filter(build_name_filter(catalog))
    )
    save_specs = SaveSpec(saves.DATABASES, saves.save_databases, databases), SaveSpec(
        saves.TABLES, saves.save_tables, listed_tables
    )
    (progress or Progress()).save(inventory, *save_specs)
    is_latest = is_latest_run(
        databases.select("run_id").union(
            lake.listings.filter(build_name_filter(catalog)).select("run_id")
        )
    )
    profile = CatalogProfile(
        databases.filter(is_latest).distinct(),
        listed_tables.filter(is_latest),
        tables.tables_per_database(inventory.table(saves.TABLES).read()),
    )
    profile.databases.createOrReplaceTempView("run_databases")
    profile.tables.createOrReplaceTempView("run_tables")
    return profile
