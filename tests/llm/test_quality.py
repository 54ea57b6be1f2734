"""Tests for the CRF line classifier and quality metrics against brute-force references. All low-quality text is synthetic."""

import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from lakesounder.llm.kernels.crf import LinearChainCRF
from lakesounder.llm.quality import DEFAULT_LINE_MODEL, fit_line_model, evaluate_quality
from tests.llm import brute_force
from tests.llm.corpora import create_df, edge_case_documents, generate_prose, words

LABELS_SCHEMA = "doc_id bigint, quality int"


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_and_forward_backward_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    model = LinearChainCRF(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(12, 3))
    offsets = np.array([0, 1, 1, 5, 12])
    expected_labels = []
    expected_marginals = []
    expected_transitions = np.zeros((2, 2))
    for start, end in pairwise(np.unique(offsets)):
        paths = np.array(list(product((0, 1), repeat=end - start)))
        transition_scores = model.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        path_weights = np.exp(
            paths @ features[start:end] @ model.weights + transition_scores
        )
        expected_labels += paths[path_weights.argmax()].tolist()
        expected_marginals += (path_weights @ paths / path_weights.sum()).tolist()
        np.add.at(
            expected_transitions,
            (paths[:, :-1], paths[:, 1:]),
            (path_weights / path_weights.sum())[:, None],
        )
    assert model.decode(features, offsets).tolist() == expected_labels
    actual_marginals, actual_transitions = model.expectations(features, offsets)
    assert actual_marginals == pytest.approx(
        expected_marginals
    ) and actual_transitions == pytest.approx(expected_transitions)


def test_quality_metrics_and_base_rules_match_brute_force(spark):
    rng = random.Random(10)
    unique_words = [f"w{i}" for i in range(100)]
    texts = [
        *(
            "".join(
                rng.choices(["a", "b", "é#", "<", " ", " ", "\n", "\r\n", "\t"], k=200)
            )
            for _ in range(50)
        ),
        " ".join(unique_words[:49]),
        " ".join(unique_words[:50]),
        " ".join(unique_words[:75] + unique_words[:25]),
        " ".join(unique_words[:74] + unique_words[:26]),
        "a a a a",
    ]
    documents = [*enumerate(texts), *edge_case_documents()]
    actual = evaluate_quality(create_df(spark, documents)).collect()
    expected = Counter(
        (doc_id, *brute_force.quality_counts(text or "")) for doc_id, text in documents
    )
    assert Counter(row[:7] for row in actual) == expected
    assert not any(row.kept and row.base_failed for row in actual)


def test_filters_documents_by_content_line_ratio(spark):
    rng = random.Random(11)
    menus = [" | ".join(words(rng, 12)) for _ in range(12)]
    texts = [
        "\n".join([menus[0], generate_prose(rng, 72), menus[1]]),
        "\n".join([*menus, generate_prose(rng, 36)]),
    ]
    article, index_page = (
        evaluate_quality(create_df(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    assert (article.kept, article.is_content) == (True, [False, True, True, False])
    assert (index_page.kept, index_page.base_failed, index_page.is_content) == (
        False,
        False,
        [False] * 12 + [True],
    )


def test_trained_model_rejects_low_quality_text_that_default_model_accepts(spark):
    rng = random.Random(12)
    texts = [
        (
            generate_prose(rng, 150)
            if doc_id % 3
            else "\n".join(" ".join(words(rng, 5)) for _ in range(30))
        )
        for doc_id in range(150)
    ]
    docs = create_df(spark, [*enumerate(texts), *edge_case_documents()])
    labels_df = create_df(
        spark,
        [
            *((i, int(i % 3 > 0)) for i in range(100)),
            (-1, 1),
            (-2, None),
            (None, 0),
            (-8, 1),
        ],
        LABELS_SCHEMA,
    )
    holdout_df = docs.filter("doc_id >= 100")
    assert all(row.kept for row in evaluate_quality(holdout_df).collect())
    trained_model = fit_line_model(docs, labels_df)
    assert all(
        row.kept == (row.doc_id % 3 > 0)
        for row in evaluate_quality(holdout_df, trained_model).collect()
    )


def test_empty_input_and_null_text(spark):
    assert (
        fit_line_model(create_df(spark, []), create_df(spark, [], LABELS_SCHEMA))
        is DEFAULT_LINE_MODEL
    )
    assert (
        fit_line_model(
            create_df(spark, [(1, None)]), create_df(spark, [(1, 1)], LABELS_SCHEMA)
        )
        is DEFAULT_LINE_MODEL
    )
    assert evaluate_quality(create_df(spark, [])).collect() == []
    assert not evaluate_quality(create_df(spark, [(1, None)])).first().kept
