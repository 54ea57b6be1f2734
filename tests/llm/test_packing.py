"""Tests that sequence packing includes every token exactly once and needs little padding."""

import random
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from lakesounder.llm.kernels.tier_packing import pack_pool
from lakesounder.llm.packing import pack_documents
from lakesounder.llm.tokenizer import ID_TYPE
from tests.llm.corpora import create_df, edge_case_documents, generate_prose


@given(
    st.lists(st.integers(1, 80), max_size=40),
    st.sets(st.integers(1, 32), min_size=1, max_size=3).map(sorted),
)
def test_windows_are_full_and_each_token_appears_exactly_once(lengths, window_sizes):
    windows, remainder = pack_pool(lengths, window_sizes)
    assert all(window.gap == 0 and window.size in window_sizes for window in windows)
    assert sum(piece.length for piece in remainder) < window_sizes[-1]
    pieces = [*remainder, *(piece for window in windows for piece in window.pieces)]
    assert all(piece.length > 0 for piece in pieces)
    token_positions = sorted(
        (row, start + i) for row, start, length in pieces for i in range(length)
    )
    assert token_positions == [
        (row, i) for row, length in enumerate(lengths) for i in range(length)
    ]


def test_short_documents_fill_long_window_gaps_before_their_own_tier():
    windows, remainder = pack_pool([13, 3, 2, 2, 4], [4, 16])
    assert [
        (window.size, [piece.length for piece in window.pieces]) for window in windows
    ] == [
        (16, [13, 3]),
        (4, [4]),
        (4, [2, 2]),
    ]
    assert not remainder


def test_rarely_splits_documents_that_fit_in_a_window():
    lengths = (
        np.random.default_rng(0)
        .lognormal(6.3, 0.9, 3000)
        .astype(int)
        .clip(1, 4096)
        .tolist()
    )
    windows, _ = pack_pool(lengths, [1024, 2048, 4096])
    assert len(
        {piece.row for window in windows for piece in window.pieces if piece.start}
    ) < 0.02 * len(lengths)


def test_packed_sequences_preserve_document_token_ids(spark, tokenizer, ids_of):
    rng = random.Random(13)
    documents = [
        *(
            (doc_id, generate_prose(rng, int(rng.expovariate(1 / 15))))
            for doc_id in range(400)
        ),
        *edge_case_documents(),
    ]
    packed = pack_documents(
        create_df(spark, documents),
        tokenizer,
        tiers=(64, 256),
        step_tokens=1024,
        pool_tokens=2000,
    )

    token_counts = Counter()
    sequence_lengths = defaultdict(int)
    for piece in packed.pieces.orderBy("sequence_id", "offset").collect():
        ids = np.frombuffer(piece.ids, ID_TYPE).tolist()
        assert (piece.offset, piece.length) == (
            sequence_lengths[piece.sequence_id],
            len(ids),
        )
        sequence_lengths[piece.sequence_id] += piece.length
        token_counts.update(
            (piece.doc_id, piece.doc_tokens, *token)
            for token in enumerate(ids, piece.start)
        )
    encoded_docs = [(doc_id, ids_of(text)) for doc_id, text in documents]
    assert token_counts == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded_docs
        for token in enumerate(ids)
    )

    sequences = packed.sequences.collect()
    assert {row.sequence_id: row.n_tokens for row in sequences} == sequence_lengths
    assert [row.tier for row in sequences if row.n_tokens != row.tier] in ([], [256])
    for tier in 64, 256:
        steps_by_cost = sorted(
            (-row.attention_cost, row.step) for row in sequences if row.tier == tier
        )
        assert steps_by_cost and [step for _, step in steps_by_cost] == [
            i // (1024 // tier) for i in range(len(steps_by_cost))
        ]


def test_empty_input(spark, tokenizer):
    packed = pack_documents(create_df(spark, []), tokenizer)
    assert packed.pieces.collect() == packed.sequences.collect() == []
