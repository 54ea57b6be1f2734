"""Recursive listing of table directories on storage, distributed across executors."""

from __future__ import annotations

import math
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lakesounder.functions import paths
from lakesounder.scaling.frames import union_all
from lakesounder.scaling.scratch import materialize_with_totals
from lakesounder.sources import storage_tasks
from lakesounder.sources.storage_tasks import FOUND, PENDING, UNREADABLE

FOLDER_BUDGET = 128
ENTRY_BUDGET = 10_000

# Limit the start paths per task in large jobs, so little work is recomputed when an executor is lost.
_START_PATHS_PER_TASK = 10_000


class UnreadableFolderError(OSError):
    """A directory could not be listed, so any totals would be too low."""


class Listing(NamedTuple):
    """The result of a storage listing. Adding a ``run_id`` gives rows for the corresponding raw tables."""

    # table_path, path, name, size_bytes, modification_time; directory paths and names have a trailing slash.
    entries: DataFrame
    # table_path, path, error.
    failures: DataFrame

    def files(self) -> DataFrame:
        """Return the table_path, relative_path, name, size_bytes and modified_at of each file."""
        return self.entries.where(paths.is_file("path", "size_bytes")).select(
            "table_path",
            paths.relative_to("path", "table_path").alias("relative_path"),
            "name",
            "size_bytes",
            F.timestamp_millis("modification_time").alias("modified_at"),
        )


def list_storage(
    locations_df: DataFrame,
    skip_unreadable: bool = False,
    folder_budget: int = FOLDER_BUDGET,
    entry_budget: int = ENTRY_BUDGET,
) -> Listing:
    """Recursively list each ``table_path``, including log, marker, hidden and empty files.

    A task traverses each start path until its budget is exhausted and returns the remaining paths as pending. These are
    redistributed across all tasks for the next pass, until none remain: small tables finish in one pass, and a very
    large one quickly uses the whole cluster. The budgets only split the work; they never truncate the result. Each pass
    is materialized, so storage is read once and all downstream steps see the same files.

    An unreadable directory raises ``UnreadableFolderError``. With ``skip_unreadable`` it is reported in ``failures``.
    """
    if min(folder_budget, entry_budget) < 1:
        raise ValueError("The budgets must let a task open at least one folder")
    list_paths = partial(
        storage_tasks.explore, folder_budget=folder_budget, entry_budget=entry_budget
    )
    schema = from_arrow_schema(storage_tasks.LISTING_SCHEMA)
    outcome_flags = [
        (F.col("outcome") == outcome).cast("int") for outcome in (PENDING, UNREADABLE)
    ]

    roots_df = (
        locations_df.select("table_path")
        .dropna()
        .distinct()
        .withColumn("relative_path", F.lit(""))
    )
    pending_df, (num_pending,) = materialize_with_totals(roots_df, F.lit(1))
    pass_results: list[DataFrame] = []
    while num_pending or not pass_results:
        pass_df = repartition_for_io(pending_df, num_pending).mapInArrow(
            list_paths, schema
        )
        result_df, (num_pending, num_unreadable) = materialize_with_totals(
            pass_df, *outcome_flags
        )
        pass_results.append(result_df)
        if num_unreadable and not skip_unreadable:
            failure = _filter_by_outcome(result_df, UNREADABLE).first()
            raise UnreadableFolderError(
                f"Cannot list {num_unreadable} folder(s), such as {failure.path}: {failure.error}"
            )
        pending_df = _filter_by_outcome(result_df, PENDING).select(
            "table_path", "relative_path"
        )

    listing_df = union_all(pass_results)
    name = paths.entry_name("relative_path").alias("name")
    return Listing(
        _filter_by_outcome(listing_df, FOUND).select(
            "table_path", "path", name, "size_bytes", "modification_time"
        ),
        _filter_by_outcome(listing_df, UNREADABLE).select(
            "table_path", "path", "error"
        ),
    )


def repartition_for_io(df: DataFrame, num_rows: int) -> DataFrame:
    """Repartition small rows that each trigger storage I/O. By default, Spark would pack them into a single task."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    # Tasks have similar durations, so a partial final wave would leave most cores idle.
    num_waves = math.ceil(num_rows / (_START_PATHS_PER_TASK * cores))
    return df.repartition(max(1, min(num_rows, num_waves * cores)))


def _filter_by_outcome(listing_df: DataFrame, outcome: str) -> DataFrame:
    return listing_df.where(F.col("outcome") == outcome).withColumn(
        "path", paths.below("table_path", "relative_path")
    )
