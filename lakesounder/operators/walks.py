"""Transform raw storage entries into the file listings used by the reports.

A *walk* is one recursive listing: all entries for one ``table_path`` and ``run_id``. The DataFrames built here contain
``table_path``, ``run_id``, ``relative_path``, ``size_bytes`` and ``modification_time``. The full path and name are
omitted because they can be derived from the other columns and would more than double the size of every shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesounder.functions import paths
from lakesounder.operators.runs import is_latest_run
from lakesounder.scaling.joins import Lookup, join_lookup
from lakesounder.scaling.skew import SALTED_KEY, repartition_with_salt
from lakesounder.sources.schemas import WALK_KEY


def listed_entries(entries: DataFrame) -> DataFrame:
    """Return files and directories with relative paths. Keeps duplicates and requires no shuffle."""
    relative_path = paths.relative_to("path", "table_path").alias("relative_path")
    return entries.select(*WALK_KEY, relative_path, "size_bytes", "modification_time")


def listed_files(entries: DataFrame) -> DataFrame:
    """Return only the files, without deduplicating. Suitable for steps that are unaffected by duplicates."""
    return listed_entries(entries.filter(paths.is_file("path", "size_bytes")))


def deduplicate_entries(listing: DataFrame, *derived_keys: str) -> DataFrame:
    """Deduplicate entries within each walk. Shuffles by entry, so a large table is distributed across all tasks."""
    # Unlike distinct(), this lets Spark prune the measures that the caller does not use.
    measures = [F.max(name).alias(name) for name in ("size_bytes", "modification_time")]
    return listing.groupBy(*WALK_KEY, "relative_path", *derived_keys).agg(*measures)


def distinct_files(entries: DataFrame) -> DataFrame:
    """Return the distinct files of each walk, including log, marker and empty files."""
    return deduplicate_entries(listed_files(entries))


def deduplicate_entries_bounded(listing: DataFrame, max_rows: int) -> DataFrame:
    """Deduplicate up to ``max_rows`` entries with bounded task sizes. All walks of an entry share a ``SALTED_KEY``."""
    return deduplicate_entries(
        repartition_with_salt(listing, "table_path", "relative_path", max_rows),
        SALTED_KEY,
    )


def entry_order() -> list[Column]:
    """Return sort keys that cluster rows by table and then by entry across walks, for the best compression."""
    return [F.xxhash64("table_path"), F.col("relative_path")]


def data_files(files: DataFrame) -> DataFrame:
    """Filter out hidden files."""
    return files.filter(~paths.is_hidden("relative_path"))


def get_latest_walks(entries: DataFrame) -> DataFrame:
    """Return the latest walk key per ``table_path``. Run IDs can differ because a run lists only some tables."""
    return entries.groupBy("table_path").agg(F.max("run_id").alias("run_id"))


def filter_walked_tables(df: DataFrame, entries: DataFrame) -> DataFrame:
    """Keep the rows whose ``table_path`` and ``run_id`` match a walk in ``entries``."""
    walk_keys = entries.select(*WALK_KEY).distinct()
    return df.filter(F.col("table_path").isNotNull()).join(
        walk_keys, list(WALK_KEY), "left_semi"
    )


def filter_by_walks(entries: DataFrame, walks: DataFrame) -> DataFrame:
    """Keep the raw entries that belong to the given walks."""
    return join_lookup(entries, walks.select(*WALK_KEY), WALK_KEY, "path", "left_semi")


def filter_by_many_walks(listing: DataFrame, selected_walks: Lookup) -> DataFrame:
    """Keep the listed entries that belong to ``selected_walks``, which may include nearly all walks."""
    return split_by_walks(listing, selected_walks)[0]


def split_by_walks(
    listing: DataFrame, selected_walks: Lookup
) -> tuple[DataFrame, DataFrame]:
    """Split listed entries into those that match ``selected_walks`` and those that do not.

    If ``selected_walks`` is too large to broadcast, joins against its complement instead, which rarely needs a shuffle.
    """
    if selected_walks.fits_broadcast:
        return selected_walks.join(
            listing, "relative_path", "left_semi"
        ), selected_walks.join(listing, "relative_path", "left_anti")
    has_key = F.col("table_path").isNotNull() & F.col("run_id").isNotNull()
    keyed_entries = listing.filter(has_key)
    excluded_walks = Lookup(
        keyed_entries.select(*WALK_KEY)
        .distinct()
        .join(selected_walks.facts, list(WALK_KEY), "left_anti"),
        WALK_KEY,
    )
    unmatched = excluded_walks.join(
        keyed_entries, "relative_path", "left_semi"
    ).unionByName(listing.filter(~has_key))
    return excluded_walks.join(keyed_entries, "relative_path", "left_anti"), unmatched


def get_latest_entries(entries: DataFrame) -> DataFrame:
    """Return the raw entries from each table's latest walk, which represent the last known state of storage."""
    latest_walks = Lookup(get_latest_walks(entries), WALK_KEY)
    if latest_walks.fits_broadcast:
        return latest_walks.join(entries, "path", "left_semi")
    # Entries from the latest run are always current, so only the relatively few tables it skipped need a join.
    in_latest_run = is_latest_run(latest_walks.facts)
    return entries.filter(in_latest_run).unionByName(
        filter_by_walks(
            entries.filter(~in_latest_run), latest_walks.facts.filter(~in_latest_run)
        )
    )


def newest_data_files(entries: DataFrame) -> DataFrame:
    """Return the distinct data files from each table's latest walk."""
    return data_files(distinct_files(get_latest_entries(entries)))


def full_path() -> Column:
    """Reconstruct the full ``path`` of a listed entry."""
    return paths.below("table_path", "relative_path").alias("path")


def sub_path() -> Column:
    """Return the first segment of a listed entry's relative path as ``sub_path``."""
    return paths.first_segment("relative_path").alias("sub_path")
