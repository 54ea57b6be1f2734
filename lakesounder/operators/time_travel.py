"""Determine how far back each table supports time travel, based on the files still in storage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesounder.functions import paths
from lakesounder.functions.columns import coalesce_zero
from lakesounder.operators import logs, walks
from lakesounder.operators.listings import filter_in_unreadable_folders
from lakesounder.operators.merging import get_latest_per_key
from lakesounder.operators.runs import with_run_metadata
from lakesounder.scaling.joins import Lookup
from lakesounder.scaling.scratch import materialize
from lakesounder.sources.log_actions import ADD, REMOVE
from lakesounder.sources.schemas import WALK_KEY


def time_travel_horizon(
    entries: DataFrame, actions: DataFrame, failures: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return one row per log with the table's readable version range as of its latest walk (``run_id``).

    Versions from ``oldest_intact_version`` to ``latest_version`` have all their files, including external ones; null
    means even the latest is not confirmed intact. A file is *lost* if the walk of its directory should have listed it
    but did not. It is *unverified* if the directory was never walked, unreadable, or walked before the file was added.

    ``status`` is the first that applies: ``damaged_log`` if the log is invalid (all metrics are null), ``broken`` if a
    live file is lost, ``unverified`` if unverified files limit the range, ``trimmed`` if files are lost, or ``intact``.
    """
    path_walks = walks.get_latest_walks(entries).withColumn(
        "table_root", paths.without_trailing_slashes("table_path")
    )
    latest_walks = get_latest_per_key(path_walks, ["table_root"], F.asc("table_path"))
    walk_lookup = Lookup(
        with_run_metadata(latest_walks, runs, "started_at"), ["table_root"]
    )
    history = walk_lookup.join(
        logs.filter_valid_logs(actions), F.struct("version", "path"), "left"
    )
    history = history.filter(
        F.col("started_at").isNull() | (F.col("committed_at") <= F.col("started_at"))
    )

    is_lost = F.col("is_lost")
    is_live = F.col("unneeded_from").isNull()
    missing_file_stats = (
        _find_missing_files(history, walk_lookup, entries, failures)
        .groupBy("table_root")
        .agg(
            F.count_if(is_lost).alias("lost_files"),
            F.count_if(~is_lost).alias("unverified_files"),
            F.bool_or(is_lost & is_live).alias("lacks_live_file"),
            F.bool_or(is_live).alias("may_lack_live_file"),
            F.max(F.when(is_lost, F.col("unneeded_from"))).alias("unreadable_before"),
            F.max("unneeded_from").alias("readable_from"),
        )
    )
    latest_versions = history.groupBy("table_root").agg(
        F.max("version").alias("latest_version")
    )
    tables = logs.log_version_ranges(actions).select(
        "table_root", logs.is_whole().alias("is_whole")
    )
    for lookup_df in (walk_lookup.facts, latest_versions, missing_file_stats):
        tables = tables.join(lookup_df, "table_root", "left")

    may_lack_live_file = F.coalesce("may_lack_live_file", F.lit(False))
    status = (
        F.when(~F.col("is_whole"), "damaged_log")
        .when(F.col("lacks_live_file"), "broken")
        .when(
            may_lack_live_file
            | (F.col("readable_from") > coalesce_zero("unreadable_before")),
            "unverified",
        )
        .when(F.col("latest_version").isNull(), "unverified")
        .when(F.col("lost_files") > 0, "trimmed")
        .otherwise("intact")
    )
    has_history = F.col("latest_version").isNotNull()
    return tables.select(
        "table_root",
        "run_id",
        "latest_version",
        F.when(has_history & ~may_lack_live_file, coalesce_zero("readable_from")).alias(
            "oldest_intact_version"
        ),
        *(
            F.when(has_history, coalesce_zero(name)).alias(name)
            for name in ("lost_files", "unverified_files")
        ),
        status.alias("status"),
    )


def _find_missing_files(
    history: DataFrame, walk_lookup: Lookup, entries: DataFrame, failures: DataFrame
) -> DataFrame:
    """Find logged files missing from the walks, with ``is_lost`` and their removal version (``unneeded_from``)."""
    file_actions = logs.file_actions(history).withColumn(
        "path", paths.resolve_log_path("table_root", "path")
    )
    is_under_root = paths.is_under_root("path", "table_root")
    external_actions = file_actions.filter(~is_under_root).drop(*WALK_KEY, "started_at")
    file_refs = file_actions.filter(is_under_root).unionByName(
        Lookup(_find_enclosing_walks(external_actions, walk_lookup), ["path"]).join(
            external_actions, "table_root", "left"
        )
    )
    listed_files = walks.listed_files(entries).select(*WALK_KEY, walks.full_path())
    existing_files = walk_lookup.narrowed(
        lambda df: df.select(*WALK_KEY), WALK_KEY
    ).join(listed_files, "path", "left_semi")

    add_version = F.when(logs.is_action(ADD), F.col("version"))
    missing_files = materialize(
        file_refs.filter(F.col("run_id").isNotNull())
        .join(existing_files, [*WALK_KEY, "path"], "left_anti")
        .unionByName(file_refs.filter(F.col("run_id").isNull()))
        .groupBy("table_root", *WALK_KEY, "path")
        .agg(
            F.max(add_version).alias("added_version"),
            F.bool_or(
                logs.is_action(ADD) & (F.col("committed_at") <= F.col("started_at"))
            ).alias("was_due"),
            F.collect_set(F.when(logs.is_action(REMOVE), F.col("version"))).alias(
                "removes"
            ),
        )
        .dropna(subset="added_version")
    )
    inaccessible_files = filter_in_unreadable_folders(
        missing_files.dropna(subset="run_id"), failures
    ).withColumn("is_excused", F.lit(True))
    return missing_files.join(inaccessible_files, [*WALK_KEY, "path"], "left").select(
        "table_root",
        (F.col("was_due").eqNullSafe(True) & F.col("is_excused").isNull()).alias(
            "is_lost"
        ),
        F.array_min(
            F.filter("removes", lambda version: version > F.col("added_version"))
        ).alias("unneeded_from"),
    )


def _find_enclosing_walks(files: DataFrame, walk_lookup: Lookup) -> DataFrame:
    """Find the latest walk of any ancestor directory for each ``path``, breaking ties by the deepest directory."""
    ancestors = (
        files.select("path")
        .distinct()
        .withColumn("table_root", F.explode(paths.roots_above("path")))
    )
    return get_latest_per_key(
        walk_lookup.join(ancestors, "path"), ["path"], F.desc("table_root")
    ).drop("table_root")
