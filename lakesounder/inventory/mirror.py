"""A file inventory that mirrors storage. Unlike the upsert-only inventory, it also removes deleted files.

A file missing from a scan is treated as deleted, and a late-arriving entry restores it. The mirror is therefore derived
from saved *observations*, which only accumulate and are independent of arrival order: the runs that listed each file,
scanned each table, and failed to read each folder. Each save recomputes the mirror for the affected tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesounder.functions import paths
from lakesounder.inventory.partitioning import partition_by_group
from lakesounder.inventory.store import Inventory
from lakesounder.scaling.joins import Lookup, join_lookup

FILE_MIRROR = "file_mirror"
FILE_OBSERVATIONS = "file_mirror_evidence"

_KEY = ("table_path", "path")
_SEEN = "seen"
_WALKED = "walked"
_UNREADABLE = "unreadable"


def sync_files(
    inventory: Inventory, entries_df: DataFrame, failures_df: DataFrame
) -> None:
    """Insert, update and delete file rows so that the mirror reflects all runs so far, applied in run order.

    A scan deletes its table's saved files that are missing from the listing, unless they are under an unreadable
    folder. Runs, entries and failures may arrive late, across batches or more than once, with the same result. Each
    call's changes become visible atomically; retry the call if it is interrupted.
    """
    partitioning = partition_by_group("table_path", spread_by="path")
    observations_table = inventory.table(FILE_OBSERVATIONS)
    incoming_df = _build_observations(entries_df, failures_df)
    observations_table.merge(
        incoming_df, _merge_observations, partitioning=partition_by_group("table_path")
    )

    affected_tables = Lookup(
        incoming_df.select("table_path").distinct(), ["table_path"]
    )
    observations_df = affected_tables.join(
        observations_table.read_near(
            affected_tables.facts, partition_by_group("table_path")
        ),
        "path",
        "left_semi",
    )

    def replace_affected_tables(
        saved: DataFrame, current_files_df: DataFrame
    ) -> DataFrame:
        return affected_tables.join(saved, "path", "left_anti").unionByName(
            current_files_df
        )

    inventory.table(FILE_MIRROR).merge(
        _get_current_files(observations_df),
        replace_affected_tables,
        partitioning=partitioning,
        near=observations_df,
    )


def _build_observations(entries_df: DataFrame, failures_df: DataFrame) -> DataFrame:
    seen_df = entries_df.filter(paths.is_file("path", "size_bytes")).select(
        *_KEY, "run_id", "size_bytes"
    )
    scans_df = entries_df.select(
        "table_path", F.lit("").alias("path"), "run_id"
    ).distinct()
    return (
        seen_df.withColumn("kind", F.lit(_SEEN))
        .unionByName(
            scans_df.withColumn("kind", F.lit(_WALKED)), allowMissingColumns=True
        )
        .unionByName(
            failures_df.select(*_KEY, "run_id", F.lit(_UNREADABLE).alias("kind")),
            allowMissingColumns=True,
        )
        .select(*_KEY, "kind", F.array("run_id").alias("run_ids"), "size_bytes")
    )


def _collect_run_ids() -> Column:
    return F.array_distinct(F.flatten(F.collect_set("run_ids")))


def _merge_observations(saved: DataFrame, arrived: DataFrame) -> DataFrame:
    latest_size = F.max_by("size_bytes", F.array_max("run_ids")).alias("size_bytes")
    return (
        saved.unionByName(arrived)
        .groupBy(*_KEY, "kind")
        .agg(F.sort_array(_collect_run_ids()).alias("run_ids"), latest_size)
    )


def _get_current_files(observations_df: DataFrame) -> DataFrame:
    """Return files listed since their last confirmed absence, if any, with the first such run as ``first_run_id``."""
    seen_df, scans_df, unreadable_df = (
        observations_df.filter(F.col("kind") == kind)
        for kind in (_SEEN, _WALKED, _UNREADABLE)
    )
    files_df = join_lookup(
        seen_df,
        scans_df.select("table_path", F.col("run_ids").alias("walks")),
        ["table_path"],
        "path",
    )

    unreadable_df = unreadable_df.select(
        "table_path", F.col("path").alias("folder"), "run_ids"
    )
    unreadable_folders = Lookup(unreadable_df, ["table_path", "folder"])
    tables_with_failures = unreadable_folders.narrowed(
        lambda df: df.select("table_path").distinct(), ["table_path"]
    )
    ancestors_df = tables_with_failures.join(seen_df, "path", "left_semi").select(
        *_KEY, F.explode(paths.folder_prefixes("path")).alias("folder")
    )
    failed_runs_df = (
        unreadable_folders.join(ancestors_df, "path")
        .groupBy(*_KEY)
        .agg(_collect_run_ids().alias("excused"))
    )

    seen_or_failed_runs = F.concat("run_ids", F.coalesce("excused", F.array()))
    runs_since_absence = F.filter(
        "run_ids",
        lambda run_id: F.col("last_absence").isNull()
        | (run_id > F.col("last_absence")),
    )
    return (
        files_df.join(failed_runs_df, list(_KEY), "left")
        .withColumn(
            "last_absence", F.array_max(F.array_except("walks", seen_or_failed_runs))
        )
        .select(
            *_KEY,
            "size_bytes",
            F.array_min(runs_since_absence).alias("first_run_id"),
            F.array_max("run_ids").alias("last_run_id"),
        )
        .dropna(subset="first_run_id")
    )
