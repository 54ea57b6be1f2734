"""Detect storage shared between tables, where sizes are double-counted and vacuuming one table can break another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesounder.functions import paths
from lakesounder.functions.columns import coalesce_zero, total
from lakesounder.operators import logs, walks
from lakesounder.operators.merging import get_latest_per_key
from lakesounder.operators.tables import described
from lakesounder.scaling.graphs import connected_components, resolve_roots
from lakesounder.scaling.joins import join_lookup
from lakesounder.scaling.scratch import materialize, stage
from lakesounder.sources.schemas import RUN_TABLE_KEY, TABLE_KEY, WALK_KEY

CLONE_OPERATION = "CLONE"


def overlapping_locations(details: DataFrame) -> DataFrame:
    """Find the tables in each run whose location equals, is nested in, or contains another table's location.

    Joins roots to the ancestor directories of other roots and shuffles only counts, to avoid generating table pairs.
    """
    root_key = ["run_id", "root"]
    locations = described(
        details, paths.without_trailing_slashes("location").alias("root")
    ).dropna(subset="root")
    tables = materialize(locations)
    roots = materialize(tables.groupBy(*root_key).agg(F.count("*").alias("tables")))
    ancestors = roots.withColumn("outer_root", F.explode(paths.roots_above("root")))

    inner_counts = ancestors.groupBy("run_id", F.col("outer_root").alias("root")).agg(
        F.sum("tables").alias("inner_tables")
    )
    outer_roots = materialize(roots.join(inner_counts, root_key))
    owners = outer_roots.select(
        "run_id", F.col("root").alias("outer_root"), F.col("tables").alias("owners")
    )
    inner_roots = (
        join_lookup(ancestors, owners, ["run_id", "outer_root"], "root")
        .groupBy(*root_key)
        .agg(
            F.sum("owners").alias("outer_tables"),
            F.max("outer_root").alias("nearest_outer_root"),
        )
    )
    overlaps = (
        roots.join(outer_roots.drop("tables"), root_key, "left")
        .join(inner_roots, root_key, "left")
        .select(
            *root_key,
            (F.col("tables") - 1).alias("same_root_tables"),
            coalesce_zero("outer_tables").alias("outer_tables"),
            coalesce_zero("inner_tables").alias("inner_tables"),
            "nearest_outer_root",
        )
        .filter(F.greatest("same_root_tables", "outer_tables", "inner_tables") > 0)
    )
    return join_lookup(
        tables, overlaps, root_key, F.struct("database_name", "table_name")
    ).select(*RUN_TABLE_KEY, *overlaps.drop("run_id").columns)


def orphaned_storage(
    current_tables: DataFrame,
    details: DataFrame,
    entries: DataFrame,
    actions: DataFrame,
) -> DataFrame:
    """Summarize the latest walk of each directory that is not the last known location of any of ``current_tables``.

    An orphaned directory is not always safe to delete. ``borrowed_files`` and ``borrowed_bytes`` are still live in a
    current table, such as a clone, and ``overlaps_table`` flags a directory that contains or is nested in one.
    """
    latest_locations = get_latest_per_key(
        described(details, paths.without_trailing_slashes("location").alias("root")),
        TABLE_KEY,
    )
    active_roots = (
        latest_locations.join(current_tables, list(TABLE_KEY), "left_semi")
        .select("root")
        .dropna()
        .distinct()
    )
    active_roots = materialize(active_roots)
    latest_walks = walks.get_latest_walks(entries).withColumn(
        "root", paths.without_trailing_slashes("table_path")
    )
    orphans = materialize(latest_walks.join(active_roots, "root", "left_anti"))

    orphan_roots = orphans.select("root").distinct()
    inner_orphans = find_nested_root_pairs(orphan_roots, active_roots).select("inner")
    outer_orphans = find_nested_root_pairs(active_roots, orphan_roots).select("outer")
    overlapping = (
        inner_orphans.union(outer_orphans)
        .toDF("root")
        .distinct()
        .withColumn("overlaps_table", F.lit(True))
    )
    live_files = find_cross_table_live_files(actions, orphan_roots).withColumnRenamed(
        "table_root", "root"
    )
    referenced_paths = (
        join_lookup(live_files, active_roots, ["root"], "path")
        .select("path", F.lit(True).alias("is_needed"))
        .distinct()
    )
    return (
        walks.distinct_files(walks.filter_by_walks(entries, orphans))
        .withColumn("path", walks.full_path())
        .join(referenced_paths, "path", "left")
        .groupBy(*WALK_KEY)
        .agg(
            F.count("*").alias("file_count"),
            F.sum("size_bytes").alias("total_bytes"),
            F.count("is_needed").alias("borrowed_files"),
            total("size_bytes", F.col("is_needed")).alias("borrowed_bytes"),
        )
        .withColumn("root", paths.without_trailing_slashes("table_path"))
        .join(overlapping, "root", "left")
        .fillna({"overlaps_table": False})
        .drop("root")
    )


def find_nested_root_pairs(inner_roots: DataFrame, outer_roots: DataFrame) -> DataFrame:
    """Return the (inner, outer) pairs of nested roots, given two DataFrames of distinct roots."""
    ancestors = inner_roots.toDF("inner").withColumn(
        "outer", F.explode(paths.roots_above("inner"))
    )
    return join_lookup(
        ancestors, outer_roots.toDF("outer"), ["outer"], "inner", "left_semi"
    )


def nested_roots(roots: DataFrame) -> DataFrame:
    """Return the roots that contain or are nested in another root. Expects distinct roots."""
    return (
        find_nested_root_pairs(roots, roots)
        .select(F.explode(F.array("inner", "outer")))
        .toDF(*roots.columns)
        .distinct()
    )


def find_cross_table_live_files(
    actions: DataFrame, extra_roots: DataFrame | None = None
) -> DataFrame:
    """Return the ``table_root`` and full ``path`` of each live file that may be under another table's root or under
    ``extra_roots``.

    Only absolute paths and nested roots can qualify, so most actions are filtered out before the shuffle.
    """
    roots = actions.select("table_root")
    roots = materialize(
        (roots if extra_roots is None else roots.union(extra_roots)).distinct()
    )
    nested = nested_roots(roots).withColumn("nested", F.lit(True))
    flagged_actions = join_lookup(
        actions, nested, ["table_root"], F.struct("version", "path"), "left"
    )
    live_files = logs.live_files(
        flagged_actions.filter(paths.is_absolute("path") | F.col("nested")), []
    )
    return live_files.withColumn("path", paths.resolve_log_path("table_root", "path"))


def clone_lineage(actions: DataFrame) -> DataFrame:
    """Return each clone's direct source, origin table and hop count. Origin and hops are null for a cycle."""
    edges = (
        actions.filter(
            (F.col("operation") == CLONE_OPERATION) & F.col("source_root").isNotNull()
        )
        .groupBy(F.col("table_root").alias("node"))
        .agg(F.min_by("source_root", "version").alias("parent"))
    )
    return resolve_roots(edges).toDF("table_root", "source_root", "origin_root", "hops")


def borrowed_files(actions: DataFrame) -> DataFrame:
    """Summarize the live files stored outside each table's root, grouped by table and owner.

    The owner is the innermost table whose root contains the file and whose log references it, or null if there is none.
    A file is *unprotected* if it is not live in its owner, so vacuuming the owner would break the referencing table.
    """
    is_unprotected = ~F.col("protected").eqNullSafe(True)
    return (
        _external_file_references(actions)
        .groupBy("table_root", "owner_root")
        .agg(
            F.count("*").alias("file_count"),
            total("size_bytes").alias("size_bytes"),
            F.count_if(is_unprotected).alias("unprotected_files"),
            total("size_bytes", is_unprotected).alias("unprotected_bytes"),
        )
    )


def find_unprotected_references(actions: DataFrame) -> DataFrame:
    """Return the owner's ``table_root`` and the ``path`` of each unprotected file (see ``borrowed_files``)."""
    return (
        _external_file_references(actions)
        .filter(~F.col("protected"))
        .select(F.col("owner_root").alias("table_root"), "path")
        .distinct()
    )


def _external_file_references(actions: DataFrame) -> DataFrame:
    file_actions = logs.file_actions(actions).withColumn(
        "path", paths.resolve_log_path("table_root", "path")
    )
    is_under_root = paths.is_under_root("path", "table_root")
    external_files = materialize(logs.live_files(file_actions.filter(~is_under_root)))
    owner_actions = join_lookup(
        file_actions.filter(is_under_root),
        external_files.select("path").distinct(),
        ["path"],
        "version",
        "left_semi",
    )
    owners = (
        owner_actions.groupBy(*logs.FILE_KEY)
        .agg(*logs.file_state_aggregates())
        .groupBy("path")
        .agg(
            F.max("table_root").alias("owner_root"),
            F.max_by(logs.is_live(), "table_root").alias("protected"),
        )
    )
    return join_lookup(external_files, owners, ["path"], "table_root", "left")


def shared_storage_groups(actions: DataFrame) -> DataFrame:
    """Group tables that share live files, directly or transitively. Only tables with valid logs are included."""
    full_path = paths.resolve_log_path("table_root", "path")
    live_files = logs.live_files(logs.filter_valid_logs(actions))
    file_refs = stage(
        live_files.withColumns({"path": full_path, "path_hash": F.xxhash64(full_path)})
    )
    edges = materialize(_build_shared_file_edges(file_refs))

    components = connected_components(
        edges.select(
            F.col("table_root").alias("node"), F.col("keeper").alias("neighbour")
        )
    )
    members = materialize(
        components.toDF("table_root", "group_root")
        .join(
            file_refs.groupBy("table_root").agg(
                total("size_bytes").alias("live_bytes")
            ),
            "table_root",
        )
        .join(
            edges.groupBy("table_root").agg(
                F.sum("surplus_bytes").alias("surplus_bytes")
            ),
            "table_root",
        )
    )
    group_totals = members.groupBy("group_root").agg(
        F.count("*").alias("group_tables"),
        F.sum(F.col("live_bytes") - F.col("surplus_bytes")).alias("group_bytes"),
    )
    return join_lookup(members, group_totals, ["group_root"], "table_root").select(
        "table_root", "group_root", "group_tables", "live_bytes", "group_bytes"
    )


def _build_shared_file_edges(file_refs: DataFrame) -> DataFrame:
    """Link each table sharing a file to the file's ``keeper`` (minimum ``table_root``), so n tables yield n edges.

    Each file counts once per group, attributed to its keeper at its maximum recorded size. ``surplus_bytes`` is the
    table's own total minus the bytes attributed to it.
    """
    # Prefilter on path hashes to drop the many files referenced by only one table, then match on full paths.
    duplicate_hashes = (
        file_refs.groupBy("path_hash")
        .count()
        .filter(F.col("count") > 1)
        .select("path_hash")
    )
    candidates = materialize(
        join_lookup(
            file_refs, duplicate_hashes, ["path_hash"], "table_root", "left_semi"
        )
    )
    files = candidates.groupBy("path").agg(
        F.min("table_root").alias("keeper"), F.max("size_bytes").alias("greatest")
    )
    attributed_bytes = total("greatest", F.col("table_root") == F.col("keeper"))
    return (
        join_lookup(candidates, files, ["path"], "table_root")
        .groupBy("table_root", "keeper")
        .agg((total("size_bytes") - attributed_bytes).alias("surplus_bytes"))
    )
