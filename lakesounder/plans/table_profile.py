"""Profile the storage layout of each table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesounder.functions import paths, units
from lakesounder.inventory import Inventory, saves
from lakesounder.inventory.partitioning import partition_by_value
from lakesounder.operators import files, partitions, tables, walks
from lakesounder.plans.batches import SaveSpec, Progress
from lakesounder.scaling.frames import create_local_df, run_concurrently, union_all
from lakesounder.scaling.joins import Lookup
from lakesounder.scaling.scratch import materialize, stage
from lakesounder.scaling.skew import SALTED_KEY, row_count
from lakesounder.sources.catalog import TABLE_NAMES_SCHEMA
from lakesounder.sources.lake import Lake
from lakesounder.sources.schemas import RUN_TABLE_KEY, TABLE_KEY, WALK_KEY

REPORTS = (
    "table_details",
    "files_by_size",
    "partition_count",
    "partition_skew",
    "vacuum_opportunities",
)
REPORTED_RUNS = "report_runs"


class UnknownTableError(LookupError):
    """Raised when a requested table does not exist or cannot be described."""


@dataclass
class TableProfile:
    """Reports for a set of described tables, all computed from the same materialized file listing."""

    table_details: DataFrame
    files: DataFrame
    sub_paths: DataFrame
    # Upper bound on the row count of ``files``.
    listed_count: int
    # Files from all other directory walks. Neither deduplicated nor materialized.
    other_files: DataFrame | None = None

    @classmethod
    def pin(cls, details: DataFrame, entries: DataFrame) -> TableProfile:
        """Materialize the table details and the file listings of their locations for reuse across reports."""
        stats = Lookup(tables.table_stats(details), RUN_TABLE_KEY)
        walk_keys = stats.narrowed(
            lambda df: df.select(F.col("location").alias("table_path"), "run_id"),
            WALK_KEY,
        )
        matched_files, other_files = walks.split_by_walks(
            walks.listed_files(entries), walk_keys
        )
        listed_count = row_count(walks.listed_files(entries))
        deduped = walks.deduplicate_entries_bounded(matched_files, listed_count).drop(
            "modification_time", SALTED_KEY
        )
        # Downstream shuffles inherit this sort order, which determines how well they compress.
        staged = stage(deduped.sortWithinPartitions(*walks.entry_order()))
        return cls(
            stats.facts,
            staged,
            materialize(partitions.sub_path_totals(staged)),
            listed_count,
            other_files,
        )

    @cached_property
    def file_stats(self) -> DataFrame:
        return files.file_stats(self.files)

    @cached_property
    def files_by_size(self) -> DataFrame:
        return files.files_by_size(self.files, self.listed_count)

    @cached_property
    def partition_count(self) -> DataFrame:
        return partitions.partition_count(self.sub_paths)

    @cached_property
    def partition_skew(self) -> DataFrame:
        return partitions.partition_skew(self.sub_paths)

    @cached_property
    def vacuum_opportunities(self) -> DataFrame:
        return files.vacuum_opportunities(self.table_details, self.walk_totals)

    @cached_property
    def summary(self) -> DataFrame:
        """Current table statistics and directory totals, with one row per run and table that has files."""
        return files.join_walk_stats(self.table_details, self.walk_totals).select(
            *RUN_TABLE_KEY,
            "num_files",
            "size_gb",
            "avg_file_size_mb",
            "partition_flag",
            "total_file_count",
            "total_size_gb",
            "partitions_count",
            "largest_partition_mb",
        )

    @cached_property
    def walk_totals(self) -> DataFrame:
        """File count, total size, partition counts (loose and strict) and largest partition size per directory walk."""
        partition_bytes = F.when(
            paths.counts_as_partition("sub_path"), F.col("size_bytes")
        )
        return self.sub_paths.groupBy(*WALK_KEY).agg(
            F.sum("file_count").alias("total_file_count"),
            F.sum("size_bytes").alias("total_size_bytes"),
            units.gigabytes(F.sum("size_bytes")).alias("total_size_gb"),
            F.count(partition_bytes).alias("partitions_count"),
            F.count_if("strict").alias("strict_partitions_count"),
            units.bytes_to_mb(F.max(partition_bytes)).alias("largest_partition_mb"),
        )

    def publish(self) -> None:
        """Register the table and file statistics as the temporary views ``table_stats`` and ``file_stats``."""
        self.table_details.createOrReplaceTempView("table_stats")
        self.file_stats.createOrReplaceTempView("file_stats")

    def deliver(self, inventory: Inventory) -> None:
        """Save each of ``REPORTS`` as the table ``report_<name>``, overwriting only new or changed runs.

        To detect changes, ``REPORTED_RUNS`` stores a digest of each run's input table details and files.
        """
        digest_table = inventory.table(REPORTED_RUNS)
        previous = dict(digest_table.read().collect()) if digest_table.exists() else {}
        current = self._run_digests()
        changed_run_ids = [
            run_id
            for run_id, digest in current.items()
            if previous.get(run_id) != digest
        ]
        is_changed = F.col("run_id").isin(changed_run_ids)
        input_dfs = (self.table_details, self.files, self.sub_paths)
        changed_profile = TableProfile(
            *(df.filter(is_changed) for df in input_dfs), self.listed_count
        )

        def save_digests(digests: dict[int, int]) -> None:
            rows = (
                {"run_id": run_id, "digest": digest}
                for run_id, digest in digests.items()
            )
            digest_table.replace(
                create_local_df(
                    inventory.spark, rows, "run_id bigint, digest bigint"
                ).coalesce(1)
            )

        def save_report(report: str) -> None:
            table = inventory.table(f"report_{report}")
            if not table.exists():
                table.replace(
                    getattr(self, report),
                    partitioning=partition_by_value("run_id", current),
                )
            elif changed_run_ids:
                table.merge(
                    getattr(changed_profile, report),
                    lambda existing, updates: existing.filter(~is_changed).unionByName(
                        updates
                    ),
                    partitioning=partition_by_value("run_id", changed_run_ids),
                )
            else:
                table.register()

        # Invalidate changed runs first: partially overwritten reports match neither the old nor the new digest.
        if previous.keys() & changed_run_ids:
            save_digests(
                {
                    run_id: digest
                    for run_id, digest in previous.items()
                    if run_id not in changed_run_ids
                }
            )
        run_concurrently(
            inventory.spark, *(partial(save_report, report) for report in REPORTS)
        )
        if changed_run_ids:
            save_digests(previous | current)

    def _run_digests(self) -> dict[int, int]:
        hashes = [
            df.select("run_id", F.xxhash64("*").alias("hash"))
            for df in (self.table_details, self.files)
        ]
        return dict(
            union_all(hashes).groupBy("run_id").agg(F.bit_xor("hash")).collect()
        )


def profile_tables(
    lake: Lake,
    inventory: Inventory | None = None,
    names: Sequence[tuple[str, str, str]] | None = None,
    only_described: bool = True,
    progress: Progress | None = None,
) -> TableProfile:
    """Profile the tables with the given (catalog, database, table) names, or all tables if ``names`` is None.

    If ``inventory`` is given, save the reports and the profiled tables' file statistics to it. If ``only_described``
    is False, save file statistics for all directory walks. Writes are idempotent, so an interrupted job can be rerun.
    """
    details = lake.details
    if names is not None:
        requested = create_local_df(
            lake.spark,
            (dict(zip(TABLE_KEY, name, strict=True)) for name in names),
            TABLE_NAMES_SCHEMA,
        )
        details = details.join(requested, list(TABLE_KEY), "left_semi")
        if unknown := requested.join(
            tables.described(details), list(TABLE_KEY), "left_anti"
        ).collect():
            raise UnknownTableError(
                f"No run has described {', '.join('.'.join(name) for name in unknown)}"
            )
    profile = TableProfile.pin(details, lake.entries)
    profile.publish()
    if inventory is not None:
        # The staged rows are deduplicated and sorted for compression, so they are cheaper to shuffle than raw entries.
        stats = profile.file_stats
        if not only_described:
            stats = stats.unionByName(files.file_stats(profile.other_files))
        spec = SaveSpec(saves.FILE_STATS, saves.save_file_stats, stats)
        run_concurrently(
            lake.spark,
            partial((progress or Progress()).save, inventory, spec),
            partial(profile.deliver, inventory),
        )
    return profile
