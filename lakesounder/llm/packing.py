"""Pack documents into training sequences of several context sizes.

This follows Yao et al., "Hierarchical Balance Packing" (2025). A document is routed to the shortest tier it fits in.
Tiers are packed from longest to shortest, and gaps in long windows are filled from the shorter tiers. The sequences of
a tier are then grouped into steps of equal token count and similar attention cost, to balance the load across devices.

A few thousand documents pack as efficiently as the whole corpus, so each task packs its own partition, one bounded pool
at a time, without shuffling text or tokens. Only each pool's remainder, less than one window, goes to a second pass.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesounder.functions.columns import total
from lakesounder.llm.corpus import select_texts
from lakesounder.llm.kernels import arrays
from lakesounder.llm.kernels.tier_packing import Window, pack_pool
from lakesounder.llm.tasks import Batches, BatchResults, map_batches
from lakesounder.llm.tokenizer import ID_TYPE, DocumentTokenizer
from lakesounder.scaling.frames import ensure_parallelism
from lakesounder.scaling.ordering import with_row_number_in_few_groups
from lakesounder.scaling.scratch import stage

TIERS = (1024, 2048, 4096)

_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, tier int, ids binary"
)


class PackingResult(NamedTuple):
    """``pieces`` has (doc_id, start, length, doc_tokens, sequence_id, offset, tier, ids) and maps each document's token
    ranges to their positions in the sequences. ``sequences`` has (sequence_id, tier, n_tokens, attention_cost, step);
    steps are numbered from 0 within each tier.
    """

    pieces: DataFrame
    sequences: DataFrame


def pack_documents(
    docs: DataFrame,
    tokenizer: DocumentTokenizer,
    tiers: Sequence[int] = TIERS,
    step_tokens: int = 2**18,
    pool_tokens: int = 2**22,
) -> PackingResult:
    """Tokenize the documents and pack each token into exactly one sequence.

    All sequences fill their tier exactly, except for roughly one padded sequence of the largest tier per thousand
    pools. A document is split only if it exceeds the largest tier or no whole document fits a gap. A null or empty text
    yields only the end-of-document token. Rows with a null or duplicate doc_id are packed as usual.
    """
    tiers = sorted(set(tiers))
    if not tiers or tiers[0] < 1 or step_tokens < tiers[-1]:
        raise ValueError(
            "Tiers must be positive, and a step must hold a sequence of the largest"
        )
    settings = {"tiers": tiers, "pool_tokens": pool_tokens}
    first_pass = stage(
        map_batches(
            ensure_parallelism(select_texts(docs)),
            _pack_texts,
            _PIECES_SCHEMA,
            tokenizer=tokenizer,
            **settings,
        )
    )

    is_remainder = F.col("sequence_id").isNull()
    n_partitions = (
        first_pass.filter(is_remainder).agg(total("length")).first()[0] // pool_tokens
        + 1
    )
    remainders = (
        first_pass.filter(is_remainder)
        .repartition(n_partitions)
        .sortWithinPartitions("doc_id", "start")
    )
    pieces = first_pass.filter(~is_remainder).unionByName(
        stage(map_batches(remainders, _pack_remainders, _PIECES_SCHEMA, **settings))
    )
    return PackingResult(pieces, _assign_balanced_steps(pieces, step_tokens))


def _assign_balanced_steps(pieces: DataFrame, step_tokens: int) -> DataFrame:
    """Group sequences into steps by attention cost. Attention is confined to each piece and costs its length squared."""
    sequences = pieces.groupBy("sequence_id", "tier").agg(
        F.sum("length").alias("n_tokens"),
        F.sum(F.col("length") * F.col("length")).alias("attention_cost"),
    )
    ranked = with_row_number_in_few_groups(
        sequences, ["tier"], [F.desc("attention_cost"), "sequence_id"], "step"
    )
    return ranked.withColumn(
        "step", F.floor((F.col("step") - 1) / F.floor(step_tokens / F.col("tier")))
    )


def _pack_texts(
    batches: Batches, tokenizer: DocumentTokenizer, tiers: list[int], pool_tokens: int
) -> BatchResults:
    def tokenize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        token_ids, offsets = tokenizer.encode(batch["text"])
        lengths = np.diff(offsets)
        columns = {
            "doc_id": batch["doc_id"],
            "start": np.zeros_like(lengths),
            "length": lengths,
            "doc_tokens": lengths,
        }
        return pa.record_batch(
            columns | {"ids": arrays.to_binary_array(token_ids, offsets)}
        )

    return _pack(
        map(tokenize_batch, arrays.split_text_batches(batches)),
        tiers,
        pool_tokens,
        is_last_pass=False,
    )


def _pack_remainders(
    batches: Batches, tiers: list[int], pool_tokens: int
) -> BatchResults:
    return _pack(batches, tiers, pool_tokens, is_last_pass=True)


def _pack(
    batches: Batches, tiers: list[int], pool_tokens: int, is_last_pass: bool
) -> BatchResults:
    # Give each task in each pass its own range of sequence ids to avoid collisions.
    id_counter = count((2 * TaskContext.get().partitionId() + is_last_pass) << 32)
    for pool in _iter_pools(batches, pool_tokens):
        windows, remainder = pack_pool(pool["length"].to_pylist(), tiers)
        n_finalized = len(windows) + is_last_pass
        windows.append(Window(tiers[-1], remainder))

        row_indices, starts, lengths = np.array(
            list(chain.from_iterable(window.pieces for window in windows))
        ).T
        pieces_per_window = [len(window.pieces) for window in windows]
        window_indices = np.repeat(np.arange(len(windows)), pieces_per_window)
        sequence_ids = np.fromiter(id_counter, np.int64, len(windows))
        piece_offsets = arrays.sizes_to_offsets(lengths)
        data, byte_offsets = arrays.get_bytes_and_offsets(pool["ids"])
        pool_token_ids, pool_starts = (
            data.view(ID_TYPE),
            byte_offsets[row_indices] // ID_TYPE.itemsize + starts,
        )
        token_ids = np.concatenate(
            [
                pool_token_ids[start : start + length]
                for start, length in zip(pool_starts, lengths)
            ]
        )
        yield {
            "doc_id": pool["doc_id"].take(row_indices),
            "start": pool["start"].to_numpy()[row_indices] + starts,
            "length": lengths,
            "doc_tokens": pool["doc_tokens"].take(row_indices),
            "sequence_id": pa.array(
                sequence_ids[window_indices], mask=window_indices >= n_finalized
            ),
            "offset": piece_offsets[:-1]
            - piece_offsets[arrays.sizes_to_offsets(pieces_per_window)[window_indices]],
            "tier": np.array([window.size for window in windows])[window_indices],
            "ids": arrays.to_binary_array(token_ids, piece_offsets),
        }


def _iter_pools(batches: Batches, pool_tokens: int) -> Iterator[pa.RecordBatch]:
    buffer, n_tokens = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        n_tokens += batch["length"].to_numpy().sum()
        if n_tokens >= pool_tokens:
            yield pa.concat_batches(buffer)
            buffer, n_tokens = [], 0
    if buffer:
        yield pa.concat_batches(buffer)
