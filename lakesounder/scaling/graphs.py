"""Graph algorithms for table dependencies. The iteration count grows logarithmically with the longest path."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesounder.functions.columns import coalesce_zero
from lakesounder.scaling.joins import join_lookup
from lakesounder.scaling.scratch import materialize


def resolve_roots(edges: DataFrame) -> DataFrame:
    """Given one (node, parent) edge per node, add each node's root as ``origin`` and its distance as ``hops``.

    Both are null if the path leads into a cycle. Uses pointer jumping: each iteration points every unresolved node at
    its ancestor's ancestor, doubling the distance covered. Any remaining acyclic path resolves at least one node per
    iteration, so an iteration that resolves none means that all remaining paths lead into cycles.
    """
    state = edges.select(
        "node",
        "parent",
        F.col("parent").alias("ancestor"),
        F.lit(1).cast("bigint").alias("hops"),
        F.lit(False).alias("closed"),
    )
    state = materialize(state)
    prev_unresolved_count = None
    unresolved_count = state.count()
    while unresolved_count not in (0, prev_unresolved_count):
        ancestors = state.select(
            F.col("node").alias("ancestor"),
            F.col("ancestor").alias("next_ancestor"),
            F.col("hops").alias("more_hops"),
            F.col("closed").alias("next_closed"),
        )
        updates = join_lookup(
            state.filter(~F.col("closed")), ancestors, ["ancestor"], "node", "left"
        ).select(
            "node",
            "parent",
            F.coalesce("next_ancestor", "ancestor").alias("ancestor"),
            (F.col("hops") + coalesce_zero("more_hops")).alias("hops"),
            F.coalesce("next_closed", F.lit(True)).alias("closed"),
        )
        state = materialize(
            state.filter("closed").unionByName(updates).repartition("node")
        )
        prev_unresolved_count = unresolved_count
        unresolved_count = state.filter(~F.col("closed")).count()
    resolved = F.col("closed")
    return state.select(
        "node",
        "parent",
        F.when(resolved, F.col("ancestor")).alias("origin"),
        F.when(resolved, F.col("hops")).alias("hops"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Given undirected (node, neighbour) edges, set each linked node's ``component`` to its minimum reachable node.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), which never increase the edge count, until every component is a star centred on its minimum node.
    """
    oriented_edges = materialize(_orient_edges(edges))
    while not _is_star_forest(oriented_edges):
        oriented_edges = materialize(
            _small_star(materialize(_large_star(oriented_edges)))
        )
    roots = oriented_edges.select(
        F.col("neighbour").alias("node"), "neighbour"
    ).distinct()
    return oriented_edges.unionByName(roots).withColumnRenamed("neighbour", "component")


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Orient each edge from its larger to its smaller endpoint, dropping self-loops and duplicates."""
    pairs = edges.select(
        F.greatest("node", "neighbour").alias("node"),
        F.least("node", "neighbour").alias("neighbour"),
    )
    return pairs.filter(F.col("node") != F.col("neighbour")).distinct()


def _min_neighbours(oriented_edges: DataFrame) -> DataFrame:
    return oriented_edges.groupBy("node").agg(F.min("neighbour").alias("least"))


def _large_star(oriented_edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(oriented_edges).withColumnRenamed(
        "node", "neighbour"
    )
    edges_with_min = join_lookup(
        oriented_edges, min_neighbours, ["neighbour"], "node", "left"
    )
    return edges_with_min.select(
        "node", F.coalesce("least", "neighbour").alias("neighbour")
    ).distinct()


def _small_star(oriented_edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    edges_with_min = join_lookup(
        oriented_edges, _min_neighbours(oriented_edges), ["node"], "neighbour"
    )
    source_node = F.when(F.col("neighbour") == F.col("least"), F.col("node")).otherwise(
        F.col("neighbour")
    )
    return edges_with_min.select(
        source_node.alias("node"), F.col("least").alias("neighbour")
    ).distinct()


def _is_star_forest(oriented_edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    endpoints = oriented_edges.select(
        F.posexplode(F.array("neighbour", "node")).alias("points_down", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("points_down").alias("points_down"), F.count("*").alias("edges")
    )
    return degrees.filter((F.col("points_down") == 1) & (F.col("edges") > 1)).isEmpty()
