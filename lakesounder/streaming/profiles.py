"""Streaming jobs over profiler output: table details and storage entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesounder.functions import paths
from lakesounder.functions.columns import flag, total
from lakesounder.inventory import Inventory, Step, saves
from lakesounder.inventory.partitioning import partition_by_group
from lakesounder.operators import merging, tables, walks
from lakesounder.scaling.joins import Lookup
from lakesounder.scaling.scratch import materialize
from lakesounder.scaling.skew import repartition_by_row_count, row_count
from lakesounder.sources.schemas import WALK_KEY
from lakesounder.streaming.runner import (
    DIGEST,
    StreamJob,
    row_digest,
    filter_unseen_rows,
    require_earlier_batches,
)

FOOTPRINT = "storage_footprint"
COUNTED_ENTRIES = "storage_footprint_entries"

_COUNTED_ENTRY_COLUMNS = (*WALK_KEY, DIGEST)


class TableStatsStream(StreamJob):
    """Upserts the saved table statistics. Older table details never overwrite newer ones, so the job is stateless."""

    name = "table_stats"
    source = "table_details"

    def summarize(self, batch: DataFrame) -> DataFrame:
        return tables.table_stats(batch)

    def apply(self, inventory: Inventory, summary: DataFrame, step: Step) -> None:
        saves.save_table_stats(inventory, summary, step)


class FootprintStream(StreamJob):
    """Maintains each table's storage totals from its latest directory walk, whose entries may span many batches.

    A state table, partitioned by table, stores a digest of every counted entry and partition to prevent double
    counting. Entries from older walks are discarded, and a walk's digests are evicted when a newer walk starts.
    """

    name = FOOTPRINT
    source = "storage_entries"

    def summarize(self, batch: DataFrame) -> DataFrame:
        sub_path = paths.first_segment("relative_path")
        is_file = paths.is_file("relative_path", "size_bytes")
        listing = walks.listed_entries(batch)
        entries = listing.select(
            *WALK_KEY,
            row_digest(*WALK_KEY, "relative_path"),
            flag(is_file).alias("total_file_count"),
            F.col("size_bytes").alias("total_size_bytes"),
            F.when(paths.is_log_folder(sub_path), F.col("size_bytes")).alias(
                "log_bytes"
            ),
        )
        measures = [
            F.max(name).alias(name)
            for name in entries.drop(*_COUNTED_ENTRY_COLUMNS).columns
        ]
        entries = (
            repartition_by_row_count(entries, [DIGEST], row_count(batch))
            .groupBy(*_COUNTED_ENTRY_COLUMNS)
            .agg(*measures)
        )
        # Unlike entries, partitions have many duplicates, so deduplicate them map-side before the shuffle.
        partitions = (
            listing.filter(is_file & paths.counts_as_partition(sub_path))
            .select(*WALK_KEY, sub_path.alias("partition"))
            .distinct()
            .select(
                *WALK_KEY,
                row_digest(*WALK_KEY, "partition"),
                F.lit(1).alias("partitions_count"),
            )
        )
        return entries.unionByName(partitions, allowMissingColumns=True)

    def apply(self, inventory: Inventory, summary: DataFrame, step: Step) -> None:
        footprint = inventory.table(FOOTPRINT)
        digests = inventory.table(COUNTED_ENTRIES)
        require_earlier_batches(step, footprint, digests)
        by_table = partition_by_group("table_path")
        all_walks = summary.select(*WALK_KEY).withColumn("is_saved", F.lit(False))
        if digests.exists():
            saved_walks = digests.read_near(summary, by_table).select(*WALK_KEY)
            all_walks = all_walks.unionByName(
                saved_walks.withColumn("is_saved", F.lit(True))
            )
        supersedes = F.max("run_id") > F.max(F.when(F.col("is_saved"), F.col("run_id")))
        latest_runs = all_walks.groupBy("table_path").agg(
            F.max("run_id").alias("run_id"), supersedes.alias("supersedes")
        )
        latest_walks = Lookup(latest_runs, WALK_KEY)
        new_entries = materialize(
            filter_unseen_rows(
                latest_walks.join(summary, DIGEST, "left_semi"), digests, by_table
            )
        )

        def merge_latest_walk_digests(
            saved: DataFrame, new_digests: DataFrame
        ) -> DataFrame:
            run_lookup = latest_walks.narrowed(
                lambda df: df.withColumnRenamed("run_id", "newest"), ["table_path"]
            )
            current = run_lookup.join(saved, DIGEST, "left").filter(
                F.col("run_id") == F.coalesce("newest", "run_id")
            )
            return current.select(*_COUNTED_ENTRY_COLUMNS).unionByName(new_digests)

        # Write the totals first, so the state table only changes once a retry would skip the totals update.
        footprint.merge(
            _sum_per_walk(new_entries.drop(DIGEST)),
            _merge_latest_walk_totals,
            step,
            by_table,
            near=new_entries,
        )
        save_digests = (
            digests.extend
            if latest_walks.facts.filter("supersedes").isEmpty()
            else digests.merge
        )
        save_digests(
            new_entries.select(*_COUNTED_ENTRY_COLUMNS),
            merge_latest_walk_digests,
            step,
            by_table,
        )


def _merge_latest_walk_totals(saved: DataFrame, increments: DataFrame) -> DataFrame:
    return merging.get_latest_per_key(
        _sum_per_walk(saved.unionByName(increments)), ["table_path"]
    )


def _sum_per_walk(df: DataFrame) -> DataFrame:
    return df.groupBy(*WALK_KEY).agg(
        *(total(name).alias(name) for name in df.drop(*WALK_KEY).columns)
    )
