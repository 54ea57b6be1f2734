"""Database profiling: report the size of each table."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesounder.inventory import Inventory, saves
from lakesounder.operators import tables
from lakesounder.operators.runs import is_latest_run
from lakesounder.plans.batches import SaveSpec, Progress, build_name_filter
from lakesounder.sources.lake import Lake
from lakesounder.sources.schemas import RUN_TABLE_KEY

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class DatabaseProfile:
    # Number of tables described in the latest run.
    detail_count: int
    # The latest run's statistics and undescribed tables; also the views ``run_table_stats`` and ``run_undescribed``.
    table_stats: DataFrame
    undescribed: DataFrame
    # The largest tables across the entire inventory, including other databases.
    top_tables: DataFrame


def profile_database(
    lake: Lake,
    inventory: Inventory,
    database: str | None = None,
    catalog: str | None = None,
    top: int = 10,
    only_listed: bool = True,
    progress: Progress | None = None,
) -> DatabaseProfile:
    """Save table statistics for one database (all databases if None) and report the largest tables.

    With ``only_listed``, a table's statistics are included only if the same run listed the table.
    Saves are idempotent, so an interrupted job is safe to rerun.
    """
    listings = lake.listings.filter(build_name_filter(catalog, database))
    details = lake.details.filter(build_name_filter(catalog, database))
    stats = tables.table_stats(details)
    if only_listed:
        stats = stats.join(
            listings.filter(F.col("database_name") != ""),
            list(RUN_TABLE_KEY),
            "left_semi",
        )
    (progress or Progress()).save(
        inventory, SaveSpec(saves.TABLE_STATS, saves.save_table_stats, stats)
    )

    is_latest = is_latest_run(listings)
    status = tables.description_status(listings, details).filter(is_latest)
    is_described = F.col("status") == "described"
    detail_count, undescribed_count = status.agg(
        F.count_if(is_described), F.count_if(~is_described)
    ).first()
    logger.info(
        "The newest run described %d tables; %d more are in run_undescribed",
        detail_count,
        undescribed_count,
    )
    profile = DatabaseProfile(
        detail_count,
        stats.filter(is_latest),
        status.filter(~is_described).select(*RUN_TABLE_KEY, "status", "error"),
        tables.top_tables(inventory.table(saves.TABLE_STATS).read(), top),
    )
    profile.table_stats.createOrReplaceTempView("run_table_stats")
    profile.undescribed.createOrReplaceTempView("run_undescribed")
    return profile
