"""An exact Jaccard self-join of ordered sets, distributed across many prefix trees.

The join uses prefix filtering: if two sets match, their first common token is in the probing prefix of both and in the
shorter indexing prefix of the smaller set. Each set is replicated to the group (``home``, see ``shingle_order``) of
every token in its probing prefix, and is inserted into the trie only for tokens in its indexing prefix. Most sets have
no shared n-grams in their prefix and are pruned. Identical sets are deduplicated to one representative.

A *tile* is the input to one trie join (``kernels.prefix_tree``): a whole group, or slices of a group that is too large
for one task. Each tile emits a spanning forest or per-set match counts, never the full list of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakesounder.llm.kernels import arrays
from lakesounder.llm.kernels.prefix_tree import PrefixTreeJoin, TokenSets
from lakesounder.llm.tasks import Batches, BatchResults, map_batches
from lakesounder.llm.workspace import Workspace
from lakesounder.scaling.graphs import connected_components
from lakesounder.scaling.joins import Lookup, join_lookup

# Fixed per-set overhead, in tokens, so that slices of very small sets are also bounded in size.
_TOKENS_PER_SET = 100
_SET_COLUMNS = ("home", "key", "n_shingles", "n_documents", "is_stored", "is_probe")


class SetSimilarityJoin:
    """Self-join of the sets from ``shingle_order.build_ordered_sets`` at a similarity of at least ``percent``."""

    def __init__(
        self,
        workspace: Workspace,
        sizes: DataFrame,
        tokens: DataFrame,
        percent: int,
        slice_tokens: int,
    ) -> None:
        self._work, self._percent = workspace, percent
        self._slices = F.least(F.ceil(F.sum("load") / slice_tokens), F.count("*"))

        sets = workspace.stage(_get_candidate_sets(sizes, tokens, percent))
        representatives = sets.groupBy("kind").agg(
            F.min("key").alias("stand_in"), F.sum("copies").alias("n_documents")
        )
        self._sets = join_lookup(
            sets,
            representatives.filter(F.col("n_documents") > 1),
            ["kind"],
            "key",
            "left",
        ).withColumns(
            {
                "stand_in": F.coalesce("stand_in", "key"),
                "n_documents": F.coalesce("n_documents", "copies"),
            }
        )
        memberships = (
            self._sets.filter(F.col("key") == F.col("stand_in"))
            .withColumn("home", F.explode("homes"))
            .withColumns(
                {
                    "is_stored": F.array_contains("storing_homes", F.col("home")),
                    "is_probe": F.lit(True),
                }
            )
            .select(*_SET_COLUMNS, "tokens", "load")
        )
        has_pair = ((F.count("*") > 1) & F.bool_or("is_stored")).alias("has_pair")
        groups = (
            memberships.groupBy("home")
            .agg(self._slices.alias("slices"), has_pair)
            .filter("has_pair")
        )
        self._homes = Lookup(groups.drop("has_pair"), ["home"])
        self._members = self._homes.join(memberships, "key")

    def components(self) -> DataFrame:
        """Return (node, component) for the key of every set that matches another.

        Each slice of a large group is first joined only with itself and the next slice, which resolves a cluster of
        near-duplicates in linear time. Outliers that remain outside the group's largest component are then joined with
        every slice, so no edge that could merge two components is missed.
        """
        # Groups of up to two slices fit in a single tile.
        slice_id = _assign_slice("slices")
        is_oversized = F.col("slices") > 2
        ring_slices = F.when(
            is_oversized, F.array(slice_id, (slice_id + 1) % F.col("slices"))
        ).otherwise(F.array(F.lit(0)))
        tiles = self._members.withColumn("slice", F.explode(ring_slices)).withColumn(
            "tile", F.xxhash64("home", "slice")
        )
        components = self._connect(tiles, self._sets.select("key", "stand_in"))
        if self._homes.facts.filter(is_oversized).isEmpty():
            return components

        oversized_groups = self._members.filter(is_oversized)
        outlier_keys = Lookup(
            self._strays(oversized_groups, components), ["home", "key"]
        )
        if outlier_keys.is_empty:
            return components
        outliers, resolved = (
            outlier_keys.join(oversized_groups, "key", how)
            for how in ("left_semi", "left_anti")
        )
        outlier_probe_tiles = self._all_tiles(oversized_groups, outliers, series=0)
        outlier_build_tiles = self._all_tiles(
            outliers, resolved.filter(~F.col("is_stored")), series=1
        )
        return self._connect(
            outlier_probe_tiles.unionByName(outlier_build_tiles), components
        )

    def link_counts(self) -> DataFrame:
        """Return (key, n_links), the number of other documents each set matches. Takes quadratic time per group."""
        tiles = self._all_tiles(self._members, self._members, series=0)
        counts = map_batches(
            _repartition_by_tile(tiles),
            _count_links,
            "stand_in bigint, links bigint",
            percent=self._percent,
        )
        link_totals = counts.groupBy("stand_in").agg(F.sum("links").alias("links"))
        sets = join_lookup(self._sets, link_totals, ["stand_in"], "key", "left").fillna(
            {"links": 0}
        )
        return sets.select(
            "key", (F.col("links") + F.col("n_documents") - 1).alias("n_links")
        )

    def _connect(self, tiles: DataFrame, known_links: DataFrame) -> DataFrame:
        links = map_batches(
            _repartition_by_tile(tiles),
            _find_spanning_links,
            "node bigint, neighbour bigint",
            percent=self._percent,
        )
        return connected_components(links.union(known_links))

    def _strays(self, members: DataFrame, components: DataFrame) -> DataFrame:
        """Return (home, key) for members outside the largest connected component of their group."""
        labelled = members.select("home", "key").join(
            components.withColumnRenamed("node", "key"), "key", "left"
        )
        labelled = self._work.stage(
            labelled.withColumn("component", F.coalesce("component", "key"))
        )
        component_sizes = labelled.groupBy("home", "component").count()
        largest = component_sizes.groupBy("home").agg(
            F.max(F.struct("count", "component"))["component"].alias("component")
        )
        return join_lookup(
            labelled, largest, ["home", "component"], "key", "left_anti"
        ).select("home", "key")

    def _all_tiles(
        self, build_side: DataFrame, probe_side: DataFrame, series: int
    ) -> DataFrame:
        """Create a tile for every pair of build-side and probe-side slices within each group."""
        sides = {"rows": build_side.filter("is_stored"), "columns": probe_side}
        rows, columns = (
            side.groupBy("home").agg(self._slices.alias(name))
            for name, side in sides.items()
        )
        grid = Lookup(rows.join(columns, "home"), ["home"])

        def replicate_side(axis: str, other_axis: str) -> DataFrame:
            coordinates = {
                axis: _assign_slice(axis),
                other_axis: F.explode(F.sequence(F.lit(0), F.col(other_axis) - 1)),
            }
            side_flags = {
                "is_stored": F.lit(axis == "rows"),
                "is_probe": F.lit(axis == "columns"),
            }
            return grid.join(sides[axis], "key").withColumns(coordinates | side_flags)

        replicated = replicate_side("rows", "columns").unionByName(
            replicate_side("columns", "rows")
        )
        return replicated.withColumn(
            "tile", F.xxhash64("home", "rows", "columns", F.lit(series))
        )


def _get_candidate_sets(sizes: DataFrame, tokens: DataFrame, percent: int) -> DataFrame:
    """Return the sets that have a shared token in their probing prefix, along with the groups of those tokens.

    Sets with the same ``kind`` match each other and have identical matches with all other sets.
    """
    descending_window = Window.partitionBy("key").orderBy(
        F.desc("holders"), F.desc("token")
    )
    suffix_weight = F.sum("weight").over(
        descending_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    in_probe_prefix = 100 * F.col("remaining") >= percent * F.col("n_shingles")
    in_index_prefix = (100 + percent) * F.col("remaining") >= 2 * percent * F.col(
        "n_shingles"
    )
    discriminator = F.when(F.size("storing_homes") == 0, F.col("key"))
    return (
        tokens.withColumn("remaining", suffix_weight)
        .join(sizes.select("key", "copies", "n_shingles"), "key")
        .groupBy("key", "copies", "n_shingles")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("holders", "token", "weight", "home"))
            ).alias("tokens"),
            F.collect_set(F.when(in_probe_prefix, F.col("home"))).alias("homes"),
            F.collect_set(F.when(in_index_prefix, F.col("home"))).alias(
                "storing_homes"
            ),
            (F.count("*") + _TOKENS_PER_SET).alias("load"),
        )
        .filter(F.size("homes") > 0)
        .withColumn(
            "kind",
            F.unhex(
                F.md5(F.to_json(F.struct("n_shingles", "tokens.token", discriminator)))
            ),
        )
    )


def _assign_slice(slice_count_column: str) -> Column:
    return F.pmod(F.xxhash64("key"), F.col(slice_count_column))


def _repartition_by_tile(tiles: DataFrame) -> DataFrame:
    return (
        tiles.select("tile", *_SET_COLUMNS, "tokens")
        .repartition("tile")
        .sortWithinPartitions("tile", "key")
    )


def _iter_tile_joins(
    batch: pa.RecordBatch, percent: int
) -> Iterator[tuple[slice, PrefixTreeJoin, np.ndarray]]:
    """Yield (row slice, join, mask of tokens belonging to the tile's group) for each tile with an indexed set."""
    doc_frequencies, token_ids, weights, token_groups = (
        column.to_numpy() for column in batch["tokens"].flatten().flatten()
    )
    order = np.lexsort((token_ids, doc_frequencies))
    run_offsets = arrays.find_run_offsets(doc_frequencies[order], token_ids[order])
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.repeat(np.arange(len(run_offsets) - 1), np.diff(run_offsets))

    offsets = arrays.sizes_to_offsets(pc.list_value_length(batch["tokens"]).to_numpy())
    row_groups, _, sizes, _, is_stored, is_probe = (
        batch[name].to_numpy(zero_copy_only=False) for name in _SET_COLUMNS
    )
    for start, end in pairwise(arrays.find_run_offsets(batch["tile"].to_numpy())):
        tile = slice(start, end)
        token_range = slice(offsets[start], offsets[end])
        if is_stored[tile].any():
            sets = TokenSets(
                ranks[token_range],
                weights[token_range],
                offsets[start : end + 1] - offsets[start],
                sizes[tile],
            )
            join = PrefixTreeJoin(
                sets,
                np.flatnonzero(is_stored[tile]),
                np.flatnonzero(is_probe[tile]),
                percent,
            )
            yield tile, join, token_groups[token_range] == row_groups[start]


def _find_spanning_links(batches: Batches, percent: int) -> BatchResults:
    for batch in arrays.rebatch_by_group(batches, "tile"):
        keys = batch["key"].to_numpy()
        neighbours = keys.copy()
        for tile, join, _ in _iter_tile_joins(batch, percent):
            neighbours[tile] = keys[tile][join.classes()]
        yield {
            "node": keys[keys != neighbours],
            "neighbour": neighbours[keys != neighbours],
        }


def _count_links(batches: Batches, percent: int) -> BatchResults:
    """Count matches per set. A pair may share several groups, so count it only in that of its first common token."""
    for batch in arrays.rebatch_by_group(batches, "tile"):
        doc_counts = batch["n_documents"].to_numpy()
        link_counts = np.zeros(len(batch), np.int64)
        for tile, join, is_group_token in _iter_tile_joins(batch, percent):
            link_counts[tile] = join.link_counts(
                doc_counts[tile], batch["key"][tile].to_numpy(), is_group_token
            )
        yield {"stand_in": batch["key"], "links": link_counts}
