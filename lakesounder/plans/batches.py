"""Load a backlog of runs into the inventory in resumable batches."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesounder.inventory import Inventory, Step
from lakesounder.scaling.frames import run_concurrently

logger = logging.getLogger(__name__)


class SaveSpec(NamedTuple):
    """Rows from any number of runs, and the function that saves them to the inventory's ``table``."""

    table: str
    save: Callable[[Inventory, DataFrame, Step | None], None]
    rows: DataFrame


class SaveLimitReached(Exception):
    """Raised when a job reaches its save limit with saves still pending."""


@dataclass
class Progress:
    """Tracks progress so a job can stop and resume. Each table commits ``step`` atomically with its new rows."""

    step: Step | None = None
    saves_left: int | None = None

    def is_saved(self, inventory: Inventory, table: str) -> bool:
        """Return whether the step has already been committed to the table."""
        return self.step is not None and inventory.table(table).includes(self.step)

    def require_save(self, inventory: Inventory, table: str) -> None:
        """Fail fast with ``SaveLimitReached`` if the table's save is pending and no saves are left."""
        if self.saves_left == 0 and not self.is_saved(inventory, table):
            raise SaveLimitReached

    def save(self, inventory: Inventory, *specs: SaveSpec) -> None:
        """Run the saves concurrently, skipping tables that have already committed the step."""
        pending = []
        for spec in specs:
            if self.is_saved(inventory, spec.table):
                inventory.table(spec.table).register()
            else:
                pending.append(spec)
        allowed = pending[: self.saves_left]
        run_concurrently(
            inventory.spark,
            *(partial(spec.save, inventory, spec.rows, self.step) for spec in allowed),
        )
        for spec in allowed:
            logger.info("Saved %s", spec.table)
        if self.saves_left is not None:
            self.saves_left -= len(allowed)
        if len(allowed) < len(pending):
            raise SaveLimitReached


def split_run_batches(df: DataFrame) -> list[Column]:
    """Return filters that split the rows into batches: all earlier runs, then the latest run.

    Saving several runs at once gives the same result as saving them one at a time. History is therefore backfilled in
    a single step, and the latest run is then loaded as a scheduled run would be.
    """
    min_run_id, max_run_id = df.agg(F.min("run_id"), F.max("run_id")).first()
    if min_run_id == max_run_id:
        return [F.lit(True)]
    return [F.col("run_id") < max_run_id, F.col("run_id") >= max_run_id]


def build_name_filter(
    catalog: str | None = None, database: str | None = None, table: str | None = None
) -> Column:
    """Build a filter on catalog, database and table name, ignoring any that are None."""
    predicate = F.lit(True)
    for column, name in (
        ("catalog_name", catalog),
        ("database_name", database),
        ("table_name", table),
    ):
        if name is not None:
            predicate &= F.col(column) == name
    return predicate
