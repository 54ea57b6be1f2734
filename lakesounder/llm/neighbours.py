"""Approximate nearest neighbour search by inner product, using stable projections indexed in kd-trees.

Vectors are hash-partitioned into shards that fit in a task, and queries into blocks. Each (shard, block) pair is a
*tile*: its task indexes the shard and runs the block's queries against it (``kernels.projected_index``). The top matches
from all shards are then merged. Hashing by id avoids skew between tiles, even when many vectors are similar.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakesounder.functions.columns import total
from lakesounder.llm.kernels import arrays
from lakesounder.llm.kernels.projected_index import ProjectedIndex
from lakesounder.llm.tasks import Batches, BatchResults, map_batches
from lakesounder.scaling.scratch import stage
from lakesounder.scaling.skew import get_shuffle_partitions

_QUERY_BATCH_SIZE = 512
# A block with fewer queries than this does not justify replicating a shard.
_MIN_QUERIES_PER_BLOCK = 128


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    dimensions: int = 12,
    confidence: float = 0.98,
    shard_numbers: int = 2**21,
    seed: int = 0,
) -> DataFrame:
    """Return the approximate top ``k`` vectors by inner product for each query, as (query_id, rank, vec_id, score).

    Both inputs have ``vec_id`` and ``embedding``. Scores are exact, in double precision, and ties go to the smaller id.
    A query never matches its own id. Each true neighbour is found with a probability of at least ``confidence``.

    Rows are ignored if their id is null or their vector is null, zero, or has a null or non-finite component. Duplicate
    ids are resolved by keeping the lexicographically greatest vector. Only vectors of the same length are compared.
    ``shard_numbers`` is the approximate number of vector components per task, and also limits its query components.
    """
    if k < 1 or dimensions < 1 or not 0 < confidence < 1:
        raise ValueError(
            "k and dimensions must be positive, and the confidence between 0 and 1"
        )
    spark = vectors.sparkSession
    combined = stage(
        _select_valid_vectors(vectors, is_query=False).unionByName(
            _select_valid_vectors(queries, is_query=True)
        )
    )
    is_query = F.col("is_query")
    size = F.size("embedding")
    n_vector_components, n_query_components, n_queries = combined.agg(
        total(F.when(~is_query, size)),
        total(F.when(is_query, size)),
        F.count_if(is_query),
    ).first()
    n_shards = n_vector_components // shard_numbers + 1
    cores_per_shard = spark.sparkContext.defaultParallelism // n_shards
    n_blocks = max(
        n_query_components // shard_numbers + 1,
        min(cores_per_shard, n_queries // _MIN_QUERIES_PER_BLOCK),
    )

    replica_ids = F.explode(
        F.sequence(F.lit(0), F.when(is_query, n_shards).otherwise(n_blocks) - 1)
    )
    replica_id = F.col("other")
    tile = F.when(is_query, replica_id * n_blocks + _hash_bucket(n_blocks)).otherwise(
        _hash_bucket(n_shards) * n_blocks + replica_id
    )
    n_partitions = min(
        n_shards * n_blocks, max(get_shuffle_partitions(spark), n_shards)
    )
    tiles = (
        combined.withColumn("other", replica_ids)
        .select(
            tile.alias("tile"), size.alias("size"), "is_query", "vec_id", "embedding"
        )
        .repartitionById(n_partitions, (F.col("tile") % n_partitions).cast("int"))
        .sortWithinPartitions("tile", "size", "is_query", "vec_id")
    )
    settings = {
        "k": k,
        "dimensions": dimensions,
        "confidence": confidence,
        "seed": seed,
    }
    matches = map_batches(
        tiles, _search_tiles, "query_id bigint, vec_id bigint, score double", **settings
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _hash_bucket(n_buckets: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_buckets))


def _select_valid_vectors(df: DataFrame, is_query: bool) -> DataFrame:
    typed = df.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    )
    valid = typed.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    return valid.groupBy("vec_id").agg(
        F.max("embedding").alias("embedding"), F.lit(is_query).alias("is_query")
    )


def _search_tiles(
    batches: Batches, k: int, dimensions: int, confidence: float, seed: int
) -> BatchResults:
    for batch in arrays.rebatch_by_group(batches, "tile"):
        for run_start, run_end in pairwise(
            arrays.find_run_offsets(batch["tile"].to_numpy(), batch["size"].to_numpy())
        ):
            rows = batch[run_start:run_end]
            ids = rows["vec_id"].to_numpy()
            vectors = rows["embedding"].flatten().to_numpy().reshape(len(rows), -1)
            n_indexed = rows["is_query"].false_count
            if not 0 < n_indexed < len(rows):
                continue
            index = ProjectedIndex(
                ids[:n_indexed], vectors[:n_indexed], dimensions, seed
            )
            for start in range(n_indexed, len(rows), _QUERY_BATCH_SIZE):
                query_slice = slice(start, start + _QUERY_BATCH_SIZE)
                matches = index.search(
                    ids[query_slice], vectors[query_slice], k, confidence
                )
                yield {
                    "query_id": ids[query_slice][matches.query],
                    "vec_id": matches.vector_id,
                    "score": matches.score,
                }
