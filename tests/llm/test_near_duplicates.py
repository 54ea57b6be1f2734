"""Tests for the prefix-tree join and near-duplicate clustering against brute-force references."""

import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from lakesounder.llm.kernels.arrays import sizes_to_offsets
from lakesounder.llm.kernels.prefix_tree import PrefixTreeJoin, TokenSets
from lakesounder.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    apply_random_edits,
    create_df,
    edge_case_documents,
    generate_prose,
)


def assert_matches_brute_force(spark, documents, **options):
    actual = cluster_near_duplicates(
        create_df(spark, documents), SimilarityConfig(**options), count_links=True
    ).collect()
    link_counts = brute_force.link_counts(brute_force.shingle_sets(documents), 75)
    expected = zip(brute_force.near_duplicate_clusters(documents), link_counts)
    assert Counter((row[:3], row.n_links) for row in actual) == Counter(expected)
    return {row.doc_id: row.component_id for row in actual}


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 8), min_size=1), st.integers(0, 2)),
        min_size=2,
        max_size=12,
    ),
    st.sampled_from([30, 60, 75, 100]),
    st.booleans(),
)
def test_prefix_tree_join_matches_brute_force(
    set_specs, threshold_percent, is_self_join
):
    tokens = np.array(
        [token for shared_tokens, _ in set_specs for token in sorted(shared_tokens)]
    )
    expanded_sets = [
        {(token, j) for token in shared_tokens for j in range(token % 3 + 1)}
        | {(-1 - i, j) for j in range(num_unique)}
        for i, (shared_tokens, num_unique) in enumerate(set_specs)
    ]
    offsets = sizes_to_offsets([len(shared_tokens) for shared_tokens, _ in set_specs])
    token_sets = TokenSets(
        tokens,
        tokens % 3 + 1,
        offsets,
        np.array([len(items) for items in expanded_sets]),
    )
    all_ids = np.arange(len(expanded_sets))
    build_ids, probe_ids = (
        (all_ids, all_ids) if is_self_join else (all_ids[::2], all_ids[1::2])
    )
    join = PrefixTreeJoin(token_sets, build_ids, probe_ids, threshold_percent)
    expected = brute_force.cluster_by_similarity(
        expanded_sets, threshold_percent, lambda a, b: is_self_join or (a + b) % 2
    )
    assert join.classes().tolist() == expected
    if is_self_join:
        partial_counts = (
            join.link_counts(np.ones_like(all_ids), all_ids, tokens % 2 == parity)
            for parity in (0, 1)
        )
        assert sum(partial_counts).tolist() == brute_force.link_counts(
            expanded_sets, threshold_percent
        )


def test_clustering_handles_threshold_transitivity_short_texts_and_edge_cases(spark):
    unique_words = [f"w{i}" for i in range(200)]
    documents = [
        (1, " ".join(unique_words[:104])),
        (2, " ".join(unique_words[:79])),
        (3, " ".join(unique_words[:60])),
        (4, " ".join(unique_words[14:118])),
        (5, " ".join(unique_words[28:132])),
        (6, "Two\tWORDS"),
        (7, " two\n\nwords "),
        (8, "two words more"),
        (9, "É"),
        (10, "é"),
        (11, ""),
    ]
    component_ids = assert_matches_brute_force(spark, documents + edge_case_documents())
    assert [component_ids[doc_id] for doc_id, _ in documents] == [
        1,
        1,
        3,
        1,
        1,
        6,
        6,
        8,
        9,
        10,
        11,
    ]


def test_clustering_handles_large_clusters_outliers_and_shared_boilerplate(
    strained_spark,
):
    rng = random.Random(3)
    original = generate_prose(rng, 120)
    boilerplate = generate_prose(rng, 40)
    texts = [
        *[original] * 10,
        *(apply_random_edits(rng, original, rng.randint(1, 5)) for _ in range(50)),
        *(f"{boilerplate} {generate_prose(rng, rng.randint(5, 9))}" for _ in range(40)),
    ]
    rng.shuffle(texts)
    assert_matches_brute_force(strained_spark, list(enumerate(texts)), slice_tokens=800)


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    docs = create_df(
        spark, edge_case_documents() + [(3, "same old"), (2, "Same  old"), (4, "other")]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [*range(-8, 0), -8, None, None, 2, 4]
    )


def test_empty_input(spark):
    assert assert_matches_brute_force(spark, []) == {}
