"""Tests for suffix sorting and repeated substring removal against a brute-force reference."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakesounder.llm.kernels.anchors import find_anchor_runs
from lakesounder.llm.kernels.suffix_sort import sort_suffixes
from lakesounder.llm.repeats import remove_repeated_substrings
from tests.llm import brute_force
from tests.llm.corpora import (
    apply_random_edits,
    create_df,
    edge_case_documents,
    generate_prose,
)

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"a", b"b", b"\x00", b"\xff", b"ab" * 20, b"a" * 45]), max_size=25
).map(b"".join)


def assert_matches_brute_force(spark, documents, window, **options):
    rows = remove_repeated_substrings(
        create_df(spark, documents), window, **options
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in rows
    )
    assert actual == Counter(brute_force.remove_repeated_spans(documents, window))


@settings(deadline=None)
@given(REPETITIVE_BYTES, st.integers(1, 70), st.floats(0, 1))
def test_sort_suffixes_sorts_each_bucket_and_marks_ties(text, depth, split_fraction):
    count = max(0, len(text) - depth + 1)
    split = int(split_fraction * count)
    bucket_sizes = np.array([split, count - split])
    order, ties = sort_suffixes(
        np.frombuffer(text, np.uint8), np.arange(count), bucket_sizes, depth
    )
    for start, end in (0, split), (split, count):
        prefixes = [text[i : i + depth] for i in order[start:end]]
        assert sorted(order[start:end]) == list(
            range(start, end)
        ) and prefixes == sorted(prefixes)
        assert ties[start:end].tolist() == [
            a == b for a, b in zip([None, *prefixes], prefixes)
        ]


@settings(deadline=None)
@given(st.lists(REPETITIVE_BYTES, max_size=4), st.integers(1, 30), st.integers(0, 30))
def test_runs_cover_each_window_once_and_equal_windows_share_anchor(
    texts, anchor_bytes, extra_bytes
):
    window = anchor_bytes + extra_bytes
    anchors = {}
    positions = []
    for row, start, end, anchor, _ in zip(
        *find_anchor_runs(pa.array(texts, pa.binary()), window, anchor_bytes)
    ):
        for i in range(start, end):
            assert anchors.setdefault(texts[row][i : i + window], anchor) == anchor
            positions.append((row, i))
    assert positions == [
        (row, i)
        for row, text in enumerate(texts)
        for i in range(len(text) - window + 1)
    ]


def test_handles_duplicates_shared_passages_and_edge_cases(spark):
    rng = random.Random(1)
    original = generate_prose(rng, 400)
    noise = rng.randbytes(400).hex()
    texts = [
        original,
        original,
        *(apply_random_edits(rng, original, 6) for _ in range(5)),
        f"<{noise[:200]}>",
        f"[{noise[:200]}]",
        f"<{noise[200:399]}>",
        f"[{noise[200:399]}]",
        noise[400:550],
        noise[550:700],
        f"({noise[400:700]})",
        "a" * 201,
        "b" * 200,
        "tick tock " * 5000,
        f"{noise[:200]}{original[:300]}",
    ]
    documents = [*enumerate(texts), *edge_case_documents()]
    long_text = dict(documents)[-6]
    assert_matches_brute_force(spark, [*documents, (99, long_text[30_000:70_000])], 200)


def test_repartitioning_oversized_buckets_preserves_result(strained_spark):
    rng = random.Random(2)
    passage = generate_prose(rng, 30)
    line = generate_prose(rng, 5)
    texts = [
        f"{generate_prose(rng, 12)} {rng.choice([passage, line])} {generate_prose(rng, 12)}"
        for _ in range(60)
    ]
    assert_matches_brute_force(
        strained_spark, list(enumerate([*texts, "z" * 3000])), 50, max_bucket_bytes=300
    )


@pytest.mark.parametrize("documents", [[], [(1, "abcabd"), (2, "dé")]])
def test_handles_empty_input_and_small_windows(spark, documents):
    assert_matches_brute_force(spark, documents, 2)
