"""Per-document n-gram sets, globally ordered by ascending document frequency, built without shuffling any text.

Shingles are shuffled in packed blocks for counting, and only those shared by multiple documents are retained. Shingles
with identical posting lists are interchangeable, so they are merged into one weighted *token*: the thousands of
shingles shared by two near-duplicates become a single token.

Each token also has a grouping key, ``home``: the minimum document key in its posting list. Tokens from the same
documents usually share this key, so a set that joins on a hundred tokens is replicated to only a few groups.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesounder.functions.columns import total
from lakesounder.llm.kernels import arrays
from lakesounder.llm.kernels.shingles import build_shingle_sets
from lakesounder.llm.tasks import Batches, BatchResults, map_batches
from lakesounder.llm.workspace import Workspace
from lakesounder.scaling.skew import max_rows_per_key, get_shuffle_partitions

# Maximum number of hot shingles to broadcast, at 24 bytes each. The rest are counted as regular shingles.
MAX_HOT_SHINGLES = 500_000

_SHINGLES_PER_BLOCK = 1_000_000

_PASSTHROUGH_COLUMNS = ("key", "doc_id", "copies")
_BATCH_STATS_SCHEMA = (
    "key array<bigint>, doc_id array<bigint>, copies array<bigint>, n_shingles array<bigint>, "
    "shingle array<bigint>, holders array<bigint>, home array<bigint>"
)
_BLOCKS_SCHEMA = "block int, shingles binary, keys binary"
_TOKENS_SCHEMA = "key bigint, holders bigint, home bigint, token bigint, weight bigint"


class _ShingleCounts(NamedTuple):
    """Shingles in ascending order, each with its document frequency (``holders``) and minimum document key (``home``)."""

    shingle: np.ndarray
    holders: np.ndarray
    home: np.ndarray


def build_ordered_sets(
    workspace: Workspace, texts: DataFrame, width: int
) -> tuple[DataFrame, DataFrame]:
    """Return the set sizes (key, doc_id, copies, n_shingles) and shared tokens of ``texts`` (key, doc_id, copies, text).

    Token rows have columns (key, holders, token, home, weight); (holders, token) defines their global order.
    """
    spark = texts.sparkSession
    batch_stats = workspace.stage(
        map_batches(texts, _compute_batch_stats, _BATCH_STATS_SCHEMA, width=width)
    )
    sizes = batch_stats.select(
        F.inline(F.arrays_zip(*_PASSTHROUGH_COLUMNS, "n_shingles"))
    )
    hot = spark.sparkContext.broadcast(_find_hot_shingles(batch_stats))

    min_blocks = sizes.agg(total("n_shingles")).first()[0] // _SHINGLES_PER_BLOCK + 1
    n_partitions = min(
        get_shuffle_partitions(spark),
        max(min_blocks, spark.sparkContext.defaultParallelism),
    )
    n_blocks = -(-min_blocks // n_partitions) * n_partitions
    packed_blocks = map_batches(
        texts.select("key", "text"),
        _partition_shingles,
        _BLOCKS_SCHEMA,
        width=width,
        blocks=n_blocks,
        hot=hot,
    )
    partitioned = packed_blocks.repartitionById(
        n_partitions, "block"
    ).sortWithinPartitions("block")
    partial_tokens = map_batches(
        partitioned, _emit_shared_tokens, _TOKENS_SCHEMA, hot=hot
    )
    tokens = (
        partial_tokens.repartition("key")
        .groupBy("key", "holders", "token", "home")
        .agg(F.sum("weight").alias("weight"))
    )
    return sizes, tokens


def _find_hot_shingles(batch_stats: DataFrame) -> _ShingleCounts:
    """Find shingles too frequent for a single task, estimating frequency from duplicates within each batch."""
    hot_shingles = (
        batch_stats.select(F.inline(F.arrays_zip(*_ShingleCounts._fields)))
        .groupBy("shingle")
        .agg(F.sum("holders").alias("holders"), F.min("home").alias("home"))
        .filter(F.col("holders") > max_rows_per_key(batch_stats.sparkSession))
        .orderBy(F.desc("holders"), "shingle")
        .limit(MAX_HOT_SHINGLES)
        .toArrow()
        .sort_by("shingle")
    )
    return _ShingleCounts(
        *(hot_shingles[name].to_numpy() for name in _ShingleCounts._fields)
    )


def _count_shared_shingles(
    shingles: np.ndarray, keys: np.ndarray
) -> tuple[_ShingleCounts, np.ndarray]:
    """Return counts for shingles that occur more than once, and their document keys grouped by shingle."""
    order = np.argsort(shingles)
    run_offsets = arrays.find_run_offsets(shingles.take(order))
    shared = np.flatnonzero(np.diff(run_offsets) > 1)
    starts = run_offsets[shared]
    doc_frequencies = run_offsets[shared + 1] - run_offsets[shared]
    keys = keys[order[arrays.concat_ranges(starts, doc_frequencies)]]
    return (
        _ShingleCounts(
            shingles[order[starts]],
            doc_frequencies,
            np.minimum.reduceat(keys, arrays.sizes_to_offsets(doc_frequencies)[:-1]),
        ),
        keys,
    )


def _compute_batch_stats(batches: Batches, width: int) -> BatchResults:
    """Yield one row per batch with its documents' set sizes and the counts of shingles shared within the batch."""
    for batch in arrays.split_text_batches(batches):
        shingles, rows = build_shingle_sets(batch["text"], width)
        counts, _ = _count_shared_shingles(shingles, batch["key"].to_numpy()[rows])
        sizes = {name: batch[name] for name in _PASSTHROUGH_COLUMNS} | {
            "n_shingles": np.bincount(rows, minlength=len(batch))
        }
        yield {
            name: arrays.to_list_array(values, [0, len(values)])
            for name, values in (sizes | counts._asdict()).items()
        }


def _partition_shingles(
    batches: Batches, width: int, blocks: int, hot: Broadcast[_ShingleCounts]
) -> BatchResults:
    """Partition shingles into blocks by hash. Hot shingles are partitioned by document key instead to avoid skew."""
    for batch in arrays.split_text_batches(batches):
        shingles, rows = build_shingle_sets(batch["text"], width)
        keys = batch["key"].to_numpy()[rows]
        partition_hashes = shingles.astype(np.uint64)
        hot_indices, _ = arrays.find_sorted(hot.value.shingle, shingles)
        partition_hashes[hot_indices] = arrays.mix64(keys[hot_indices])
        block_ids = ((partition_hashes >> 32) * np.uint64(blocks) >> 32).astype(
            np.min_scalar_type(blocks)
        )
        order = np.argsort(block_ids, kind="stable")
        offsets = arrays.find_run_offsets(block_ids.take(order))
        yield {
            "block": block_ids[order[offsets[:-1]]],
            "shingles": arrays.to_binary_array(shingles.take(order), offsets),
            "keys": arrays.to_binary_array(keys.take(order), offsets),
        }


def _emit_shared_tokens(
    batches: Batches, hot: Broadcast[_ShingleCounts]
) -> BatchResults:
    for batch in arrays.rebatch_by_group(batches, "block"):
        for start, end in pairwise(arrays.find_run_offsets(batch["block"].to_numpy())):
            block = batch[start:end]
            shingles, keys = (
                arrays.get_bytes_and_offsets(block[name])[0].view(np.int64)
                for name in ("shingles", "keys")
            )

            hot_indices, lookup_indices = arrays.find_sorted(
                hot.value.shingle, shingles
            )
            if len(hot_indices):
                token_ids, doc_frequencies, token_groups = (
                    column[lookup_indices] for column in hot.value
                )
                weights = np.ones_like(lookup_indices)
                yield {
                    "key": keys[hot_indices],
                    "holders": doc_frequencies,
                    "home": token_groups,
                    "token": token_ids,
                    "weight": weights,
                }
                shingles = np.delete(shingles, hot_indices)
                keys = np.delete(keys, hot_indices)
            yield _merge_by_posting_list(*_count_shared_shingles(shingles, keys))


def _merge_by_posting_list(
    counts: _ShingleCounts, keys: np.ndarray
) -> dict[str, np.ndarray]:
    """Merge shingles with the same posting list into one weighted token, identified by a hash of that list."""
    starts = arrays.sizes_to_offsets(counts.holders)[:-1]
    posting_hashes = np.add.reduceat(arrays.mix64(keys), starts).view(np.int64)
    token_ids, first_indices, weights = np.unique(
        posting_hashes, return_index=True, return_counts=True
    )
    doc_frequencies = counts.holders[first_indices]
    per_token = {
        "holders": doc_frequencies,
        "home": counts.home[first_indices],
        "token": token_ids,
        "weight": weights,
    }
    per_posting = {
        name: np.repeat(values, doc_frequencies) for name, values in per_token.items()
    }
    return per_posting | {
        "key": keys[arrays.concat_ranges(starts[first_indices], doc_frequencies)]
    }
