"""Detect duplicate files and copied table folders by file name and size."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakesounder.functions import paths
from lakesounder.scaling.joins import Lookup, join_lookup
from lakesounder.scaling.scratch import materialize
from lakesounder.scaling.skew import get_shuffle_partitions

# Worst-case probability that a similar pair is never compared (LSH false negative rate).
_MISS_RATE = 0.001
# Theta sketches keep 2**10 items and are exact up to that size. Beyond it, similarity has a standard error below 0.016.
_SKETCH_LG_ITEMS = 10
# Lower the similarity threshold by this margin so that estimation error does not drop true matches.
_ESTIMATE_MARGIN = 0.1
# Number of sets that one task compares with the rest of a skewed bucket.
SETS_PER_TILE = 128


def duplicate_files(files: DataFrame) -> DataFrame:
    """Find non-empty files with the same name and size at multiple paths. Duplicate rows in ``files`` are ignored."""
    non_empty_files = files.filter(F.col("size_bytes") > 0).select(
        paths.entry_name("relative_path").alias("name"),
        "size_bytes",
        paths.below("table_path", paths.parent_folder("relative_path")).alias("folder"),
    )
    path = F.concat("folder", "name")
    # Put size first in the grouping key to speed up sort comparisons, since file names share a common prefix.
    return (
        non_empty_files.distinct()
        .groupBy("size_bytes", "name")
        .agg(
            F.count("*").alias("copies"),
            F.min(path).alias("first_path"),
            F.max(path).alias("last_path"),
        )
        .filter(F.col("copies") > 1)
        .select("name", "size_bytes", "copies", "first_path", "last_path")
        .withColumn("redundant_bytes", (F.col("copies") - 1) * F.col("size_bytes"))
    )


def find_copied_tables(files: DataFrame, min_similarity: float = 0.5) -> DataFrame:
    """Find table folder pairs whose (file name, size) sets have Jaccard similarity of about ``min_similarity`` or more.

    Tables with identical sets are first grouped under one ``set_id`` and are always found. For distinct sets, MinHash
    LSH generates candidate pairs and theta sketches estimate their similarity. This avoids pairing all tables that
    have a file in common. Duplicate rows in ``files`` are ignored.
    """
    non_empty_files = files.filter(F.col("size_bytes") > 0).withColumn(
        "name", paths.entry_name("relative_path")
    )
    distinct_files = non_empty_files.select(
        "table_path", "name", "size_bytes"
    ).distinct()
    items = materialize(
        distinct_files.select(
            "table_path", F.xxhash64("name", "size_bytes").alias("item")
        )
    )
    fingerprint = F.xxhash64(F.count("*"), F.bit_xor("item"))
    tables = materialize(
        items.groupBy("table_path").agg(
            fingerprint.alias("set_id"), F.count("*").alias("files")
        )
    )
    sets = tables.groupBy("set_id", "files").agg(
        F.min("table_path").alias("table_path"), F.count("*").alias("tables")
    )
    sets = materialize(sets)

    set_items = join_lookup(items, sets.drop("tables"), ["table_path"], "item").drop(
        "table_path"
    )
    sketches = materialize(_build_set_sketches(set_items, min_similarity))
    scored_pairs = _with_similarity_estimate(
        _candidates(*_build_lsh_buckets(sketches, min_similarity), min_similarity),
        sketches,
    )
    exact_matches = (
        sets.filter(F.col("tables") > 1)
        .select("set_id", "set_id", F.lit(1.0))
        .toDF(*scored_pairs.columns)
    )
    meets_threshold = F.col("similarity_estimate") >= min_similarity - _ESTIMATE_MARGIN
    return _expand_to_table_pairs(
        scored_pairs.filter(meets_threshold).unionByName(exact_matches), tables
    )


def _build_set_sketches(set_items: DataFrame, min_similarity: float) -> DataFrame:
    """Compute the count, theta sketch and MinHash signature of each set's shared items, grouped by ``spread``.

    ``spread`` is log2 of the number of sets containing the item, rounded down. Sets that share too few items to reach
    ``min_similarity`` are dropped; most sets share none.
    """
    seeds = range(math.ceil(math.log(_MISS_RATE, 1 - min_similarity / 2)))
    shared_item_counts = set_items.groupBy("item").count().filter(F.col("count") > 1)
    frequency_bins = shared_item_counts.select(
        "item", F.floor(F.log2("count")).alias("spread")
    )
    set_window = Window.partitionBy("set_id")
    return (
        join_lookup(set_items, frequency_bins, ["item"], "set_id")
        .groupBy("set_id", "files", "spread")
        .agg(
            F.count("*").alias("items"),
            F.theta_sketch_agg("item", _SKETCH_LG_ITEMS).alias("sketch"),
            F.array(*(F.min(F.xxhash64(F.lit(seed), "item")) for seed in seeds)).alias(
                "hashes"
            ),
        )
        .withColumn("shared", F.sum("items").over(set_window))
        .withColumn(
            "as_widespread", F.sum("items").over(set_window.orderBy(F.desc("spread")))
        )
        .filter(F.col("shared") >= F.col("files") * min_similarity)
    )


def _min_required_overlap(
    files: Column, other_files: Column, min_similarity: float
) -> Column:
    """Return the minimum intersection size for two sets of these sizes to reach ``min_similarity``."""
    return F.ceil((files + other_files) * min_similarity / (1 + min_similarity) - 1e-9)


def _build_lsh_buckets(
    sketches: DataFrame, min_similarity: float
) -> tuple[DataFrame, DataFrame]:
    """Assign each set to MinHash buckets, once as the smaller set of a pair and once as the larger.

    A set's most frequent items, such as a file present in every table, are excluded from its hashes, up to half of the
    overlap required in that role. This limits bucket skew, while similar sets still match on the other half. In large
    buckets, the smaller sets are salted into tiles and each larger set is replicated to every tile.
    """
    file_count = F.col("files")
    min_overlap_by_role = {
        "as_smaller": _min_required_overlap(file_count, file_count, min_similarity),
        "as_larger": _min_required_overlap(
            file_count, file_count * min_similarity, min_similarity
        ),
    }
    min_hashes = [
        F.min(
            F.when(
                (F.col("shared") >= overlap) & (F.col("as_widespread") > overlap / 2),
                F.col("hash"),
            )
        ).alias(role)
        for role, overlap in min_overlap_by_role.items()
    ]
    hashes_by_seed = sketches.select("*", F.posexplode("hashes").alias("seed", "hash"))
    buckets = materialize(
        hashes_by_seed.groupBy("set_id", "files", "shared", "seed").agg(*min_hashes)
    )

    smaller = buckets.select(
        F.col("as_smaller").alias("bucket"), "set_id", "files", "shared"
    ).dropna()
    larger = buckets.select("as_larger", "set_id", "files").toDF(
        "bucket", "other_id", "other_files"
    )
    tile_counts = Lookup(
        smaller.groupBy("bucket").agg(
            F.ceil(F.count("*") / SETS_PER_TILE).alias("tiles")
        ),
        ["bucket"],
    )
    return (
        tile_counts.join(smaller, "set_id").withColumn(
            "tile", F.pmod("set_id", "tiles")
        ),
        tile_counts.join(larger, "other_id").withColumn(
            "tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
        ),
    )


def _candidates(
    smaller: DataFrame, larger: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the (set_id, other_id) pairs that share a tile and whose sizes allow them to reach ``min_similarity``."""
    # An explicit partition count stops AQE from coalescing tiles: the join's input is small but its output is large.
    tiles = smaller.repartition(
        get_shuffle_partitions(smaller.sparkSession), "bucket", "tile"
    )
    return (
        tiles.join(larger.hint("merge"), ["bucket", "tile"])
        .filter(F.array("files", "set_id") < F.array("other_files", "other_id"))
        .filter(
            F.col("shared")
            >= _min_required_overlap(
                F.col("files"), F.col("other_files"), min_similarity
            )
        )
        .select("set_id", "other_id")
        .distinct()
    )


def _with_similarity_estimate(candidates: DataFrame, sketches: DataFrame) -> DataFrame:
    """Add each pair's estimated Jaccard similarity as ``similarity_estimate``."""
    merged_sketch = F.theta_union_agg("sketch", _SKETCH_LG_ITEMS).alias("sketch")
    sets = sketches.groupBy("set_id", "files", "shared").agg(merged_sketch)
    pairs = materialize(
        candidates.repartition(
            get_shuffle_partitions(candidates.sparkSession), "other_id", "set_id"
        )
    )
    for join_key, other_key, side in (
        ("set_id", "other_id", "one"),
        ("other_id", "set_id", "other"),
    ):
        set_stats = sets.select(
            F.col("set_id").alias(join_key),
            F.struct("files", "shared", "sketch").alias(side),
        )
        pairs = join_lookup(pairs, set_stats, [join_key], other_key)
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("one.sketch", "other.sketch")
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("one.sketch", "other.sketch", _SKETCH_LG_ITEMS + 2)
    )
    overlap = (
        intersection_size
        / (intersection_size + union_size)
        * (F.col("one.shared") + F.col("other.shared"))
    )
    similarity = overlap / (F.col("one.files") + F.col("other.files") - overlap)
    return materialize(
        pairs.select("set_id", "other_id", similarity.alias("similarity_estimate"))
    )


def _expand_to_table_pairs(set_pairs: DataFrame, tables: DataFrame) -> DataFrame:
    """Expand set pairs into table pairs, excluding those whose paths differ only by trailing slashes."""
    table = F.struct("table_path", "files")
    partial_pairs = join_lookup(
        tables.select("set_id", table.alias("one")), set_pairs, ["set_id"], "one"
    )
    partial_pairs = materialize(
        partial_pairs.repartition(
            get_shuffle_partitions(tables.sparkSession), "one", "other_id"
        )
    )
    other_tables = tables.select(
        F.col("set_id").alias("other_id"), table.alias("other")
    )
    other_tables = join_lookup(
        other_tables,
        partial_pairs.select("other_id").distinct(),
        ["other_id"],
        "other",
        "left_semi",
    )

    left = F.least("one", "other")
    right = F.greatest("one", "other")
    is_canonical_pair = (F.col("set_id") != F.col("other_id")) | (
        F.col("one") < F.col("other")
    )
    root, other_root = (
        paths.without_trailing_slashes(f"{side}.table_path")
        for side in ("one", "other")
    )
    return (
        join_lookup(partial_pairs, other_tables, ["other_id"], "one")
        .filter(is_canonical_pair & (root != other_root))
        .select(
            left["table_path"].alias("left_path"),
            right["table_path"].alias("right_path"),
            left["files"].alias("left_files"),
            right["files"].alias("right_files"),
            "similarity_estimate",
        )
    )
