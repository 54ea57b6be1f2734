"""Tests for nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest

from lakesounder.llm.kernels.projected_index import (
    KdTree,
    ProjectedIndex,
    chi_square_quantile,
)
from lakesounder.llm.neighbours import find_nearest_neighbours
from tests.llm import brute_force
from tests.llm.corpora import create_df

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


@pytest.mark.parametrize(
    ("probability", "degrees", "value"),
    [(0.95, 1, 3.841), (0.5, 6, 5.348), (0.99, 12, 26.217)],
)
def test_chi_square_quantiles_match_reference_values(probability, degrees, value):
    assert chi_square_quantile(probability, degrees) == pytest.approx(value, abs=0.001)


def test_kd_tree_prunes_most_leaves_without_missing_points_in_radius():
    points = np.random.default_rng(0).normal(size=(4000, 3))
    tree = KdTree(points, leaf_points=16)
    candidates = np.concatenate(
        [
            tree.order[leaf]
            for leaf, _ in tree.leaves_near(points, np.array([0.2]), np.array([0]))
        ]
    )
    assert (
        set(np.flatnonzero(((points - points[0]) ** 2).sum(axis=1) <= 0.2))
        <= set(candidates)
        and len(candidates) < 800
    )


def test_early_stopping_confidence_controls_recall():
    vectors = np.random.default_rng(1).normal(size=(3000, 24))
    ids = np.arange(3000)
    index = ProjectedIndex(ids, vectors, dimensions=12, seed=0)
    low_confidence_scores, high_confidence_scores = (
        index.search(ids[:50], vectors[:50], 10, confidence).score
        for confidence in (0.2, 0.999999)
    )
    exact_scores = vectors[:50] @ vectors.T - 1e9 * np.eye(50, 3000)
    assert (
        high_confidence_scores == pytest.approx(-np.sort(-exact_scores)[:, :10].ravel())
        and low_confidence_scores.sum() < high_confidence_scores.sum()
    )


def test_recall_across_shards_with_varying_vector_norms(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 32)) * rng.lognormal(0, 0.5, (3000, 1))
    vectors_df = create_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    rows = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 3 = 0"), shard_numbers=25_000
    ).collect()
    assert (
        len(rows) == 1000 * 20 and brute_force.compute_recall(rows, vectors, 20) >= 0.95
    )


def test_breaks_ties_by_id_and_ignores_invalid_rows(spark):
    valid_rows = [
        (5, [1, 0]),
        (3, [1, 0]),
        (4, [1, 0]),
        (4, [1, 0]),
        (2, [3, 1]),
        (2, [0, 1]),
        (1, [-2, 0]),
    ]
    invalid_vectors = [None, [], [0, -0.0], [1, None], [math.nan, 1], [-math.inf, 1]]
    vectors_df = create_df(
        spark,
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9, 9]), (6, [1, 1, 1])],
        VECTORS_SCHEMA,
    )
    rows = (
        find_nearest_neighbours(vectors_df, vectors_df.filter("vec_id >= 5"))
        .orderBy("rank")
        .collect()
    )
    assert list(map(tuple, rows)) == [
        (5, 1, 2, 3),
        (5, 2, 3, 1),
        (5, 3, 4, 1),
        (5, 4, 1, -2),
    ]


def test_returns_smallest_ids_among_identical_vectors(spark):
    vectors_df = create_df(
        spark, [(vec_id, [0.1, 0.7, -0.3]) for vec_id in range(2000)], VECTORS_SCHEMA
    )
    rows = (
        find_nearest_neighbours(vectors_df, vectors_df.filter("vec_id = 1"), k=3)
        .orderBy("rank")
        .collect()
    )
    assert [row.vec_id for row in rows] == [0, 2, 3]


def test_empty_or_single_vector_input_returns_no_neighbours(spark):
    for vectors_df in create_df(spark, [], VECTORS_SCHEMA), create_df(
        spark, [(0, [1.0])], VECTORS_SCHEMA
    ):
        assert find_nearest_neighbours(vectors_df, vectors_df).collect() == []
