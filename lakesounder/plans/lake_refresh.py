"""Scheduled, resumable refresh of the catalog, database and table profiles for the entire lake."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import functions as F

from lakesounder.functions.columns import coalesce_zero
from lakesounder.inventory import Inventory, Step, saves
from lakesounder.plans.batches import Progress, SaveLimitReached
from lakesounder.plans.catalog_profile import CatalogProfile, profile_catalog
from lakesounder.plans.database_profile import DatabaseProfile, profile_database
from lakesounder.plans.table_profile import TableProfile, profile_tables
from lakesounder.scaling.frames import union_all
from lakesounder.sources.lake import Lake


class LakeProfile(NamedTuple):
    catalogs: CatalogProfile
    databases: DatabaseProfile
    tables: TableProfile


def refresh_lake(
    lake: Lake, inventory: Inventory, refresh_id: str, max_saves: int | None = None
) -> LakeProfile | None:
    """Run all three profiles, including saves, views and reports. Return None if stopped early by ``max_saves``.

    Each of the four core tables records ``refresh_id`` with the lake's latest run ID as a high-water mark. Retrying
    with the same ID after a crash or early stop saves only the remaining tables. A new ID merges all runs again, which
    picks up late-arriving rows. Unlike a standalone profile, the refresh also saves table details and files whose
    table is missing from the rest of their run.
    """
    run_ids = union_all(
        [
            df.select("run_id")
            for df in (lake.databases, lake.listings, lake.details, lake.entries)
        ]
    )
    progress = Progress(
        Step(
            f"refresh {refresh_id}",
            run_ids.agg(coalesce_zero(F.max("run_id"))).first()[0],
        ),
        max_saves,
    )
    try:
        catalogs = profile_catalog(lake, inventory, catalog=None, progress=progress)
        databases = profile_database(
            lake, inventory, only_listed=False, progress=progress
        )
        # Check the save limit first: the table profile materializes the full listing, which a resumed job would repeat.
        progress.require_save(inventory, saves.FILE_STATS)
        tables = profile_tables(
            lake, inventory, only_described=False, progress=progress
        )
        return LakeProfile(catalogs, databases, tables)
    except SaveLimitReached:
        return None
