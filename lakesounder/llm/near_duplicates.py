"""Cluster near-duplicate documents with an exact, trie-based Jaccard similarity join on word n-grams.

``shingle_order`` sorts each document's n-gram set in one global order, rarest first. ``set_join`` groups candidate sets,
indexes them in tries and finds the connected components of the links. No text is shuffled. N-grams are compared by
64-bit hashes; nothing else is approximate, and candidates are never capped or sampled.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesounder.llm.corpus import Corpus
from lakesounder.llm.set_join import SetSimilarityJoin
from lakesounder.llm.shingle_order import build_ordered_sets
from lakesounder.llm.workspace import Workspace
from lakesounder.scaling.frames import ensure_parallelism
from lakesounder.scaling.joins import join_lookup
from lakesounder.scaling.scratch import stage


class SimilarityConfig(NamedTuple):
    """Documents are linked if their ``words``-word shingle sets have a Jaccard similarity of at least ``min_percent``.

    ``slice_tokens`` limits the trie size per task and does not affect the result.
    """

    words: int = 5
    min_percent: int = 75
    slice_tokens: int = 200_000


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = False,
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id) for every row; component_id is the smallest doc_id in its cluster.

    A text shorter than the shingle size counts as one shingle. A null or blank text has no shingles and no links. Rows
    that share an id are each compared by their own text. Rows with a null id are linked as usual, and a cluster of only
    such rows has a null component_id.

    ``count_links`` adds ``n_links``, the exact number of other rows linked to each row. Clustering can skip most links
    within a cluster, but counting cannot: its runtime is quadratic in the size of a group of distinct near-duplicates.
    """
    corpus = Corpus(docs)
    clusters = _cluster_corpus(corpus, similarity, count_links)
    return corpus.rows.select("key").join(clusters, "key").drop("key", "is_first")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest doc_id in each cluster from ``cluster_near_duplicates``, with all its columns.

    Rows with the same id and text are deduplicated even if the text is blank.
    """
    corpus = Corpus(docs)
    duplicates = (
        _cluster_corpus(corpus, similarity, count_links=False)
        .filter(~F.col("is_first"))
        .select("key")
    )
    return join_lookup(
        corpus.distinct.select("key", "row"), duplicates, ["key"], "key", "left_anti"
    ).select("row.*")


def _cluster_corpus(
    corpus: Corpus, similarity: SimilarityConfig, count_links: bool
) -> DataFrame:
    if similarity.words < 1 or not 0 < similarity.min_percent <= 100:
        raise ValueError(
            "Shingles need a word or more, and the similarity must lie between 1 and 100 percent"
        )
    texts = ensure_parallelism(
        corpus.distinct.select("key", "doc_id", "copies", "text")
    )
    with Workspace(texts.sparkSession) as workspace:
        sizes, tokens = build_ordered_sets(workspace, texts, similarity.words)
        join = SetSimilarityJoin(
            workspace, sizes, tokens, similarity.min_percent, similarity.slice_tokens
        )

        linked = workspace.stage(
            join.components()
            .toDF("key", "component")
            .join(sizes.select("key", "doc_id"), "key")
        )
        representative = F.min(
            F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key")
        ).alias("first")
        representatives = join_lookup(
            linked,
            linked.groupBy("component").agg(representative),
            ["component"],
            "key",
        )
        clusters = sizes.join(
            representatives.select("key", "first"), "key", "left"
        ).select(
            *sizes.columns,
            F.coalesce("first.doc_id", "doc_id").alias("component_id"),
            (F.coalesce("first.key", "key") == F.col("key")).alias("is_first"),
        )
        if count_links:
            exact_duplicate_links = F.when(
                F.col("n_shingles") > 0, F.col("copies") - 1
            ).otherwise(0)
            clusters = clusters.join(join.link_counts(), "key", "left")
            clusters = clusters.withColumn(
                "n_links", F.coalesce("n_links", exact_duplicate_links)
            )
        return stage(clusters.drop("copies"))
