"""Tests for domain classification and for sampling rates that meet the target mixture weights."""

import random
from collections import Counter

import numpy as np
import pytest

from lakesounder.llm.domains import DomainClassifier
from lakesounder.llm.mixing import Mixture, mix_documents, compute_sampling_rates
from tests.llm.corpora import create_df, edge_case_documents

DOMAINS = ["code", "news", "law"]
LABELS_SCHEMA = "doc_id bigint, domain string"
TRUE_DOMAINS = ["code"] * 6 + ["news"] * 3 + ["law"]


def generate_domain_text(rng, *domains):
    return " ".join(
        f"{domain}{rng.randrange(30)}"
        for _ in range(rng.randint(10, 30))
        for domain in domains
    )


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(16)
    single_domain_docs = [
        (doc_id, generate_domain_text(rng, TRUE_DOMAINS[doc_id % 10]))
        for doc_id in range(600)
    ]
    multi_domain_docs = [
        (doc_id, generate_domain_text(rng, "code", "law")) for doc_id in range(600, 640)
    ]
    return create_df(
        spark,
        [
            *single_domain_docs,
            *multi_domain_docs,
            *(row for row in edge_case_documents() if row[0] != -6),
        ],
    )


@pytest.fixture(scope="module")
def classifier(spark, docs):
    labels = [
        *((doc_id, TRUE_DOMAINS[doc_id % 10]) for doc_id in range(200)),
        (None, "law"),
        (-1, None),
        (-4, "art"),
    ]
    return DomainClassifier.fit(docs, create_df(spark, labels, LABELS_SCHEMA), DOMAINS)


def tokens_by_domain(rows, weight_col):
    return sum(
        row[weight_col] * row.n_tokens * np.array(row.posteriors) for row in rows
    )


def test_expected_and_sampled_token_counts_match_targets_within_tolerance(
    docs, classifier
):
    mixture = Mixture({"code": 2, "news": 1, "law": 1}, total_tokens=12_000)
    rows = compute_sampling_rates(docs, classifier, mixture).collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows) == docs.count()
    assert all(
        rows_by_id[doc_id].domain == TRUE_DOMAINS[doc_id % 10]
        for doc_id in range(200, 600)
    )
    assert rows_by_id[-1].n_tokens == 0 and rows_by_id[-1].posteriors == pytest.approx(
        [0.6, 0.3, 0.1]
    )
    assert all(row.rate >= 0 and abs(row.n_copies - row.rate) < 1 for row in rows)
    assert tokens_by_domain(rows, "rate") == pytest.approx(
        [6000, 3000, 3000], rel=0.002
    )
    assert tokens_by_domain(rows, "n_copies") == pytest.approx(
        [6000, 3000, 3000], rel=0.12
    )

    mixed_df = mix_documents(docs, classifier, mixture)
    assert mixed_df.columns == docs.columns
    expected_counts = Counter(row.doc_id for row in rows for _ in range(row.n_copies))
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected_counts


def test_rates_stay_within_bounds_when_target_is_infeasible(docs, classifier):
    mixture = Mixture(
        {"code": 1, "law": 9}, total_tokens=20_000, max_rate=2.0, max_steps=10
    )
    rates = {
        row.doc_id: row.rate
        for row in compute_sampling_rates(
            docs.filter("doc_id >= 0"), classifier, mixture
        ).collect()
    }
    assert all(0 <= rate <= 2 for rate in rates.values())
    assert (rates[8], rates[9]) == pytest.approx((0, 2), abs=0.001)


def test_sampling_rate_is_one_without_labels(spark):
    untrained_classifier = DomainClassifier.fit(
        create_df(spark, []), create_df(spark, [], LABELS_SCHEMA), DOMAINS
    )
    uniform_mixture = Mixture(dict.fromkeys(DOMAINS, 1))
    rates = [
        row.rate
        for row in compute_sampling_rates(
            create_df(spark, edge_case_documents()),
            untrained_classifier,
            uniform_mixture,
        ).collect()
    ]
    assert rates == pytest.approx([1] * len(edge_case_documents()))
    assert (
        mix_documents(
            create_df(spark, []), untrained_classifier, uniform_mixture
        ).collect()
        == []
    )


def test_rejects_weights_for_unknown_domains(docs, classifier):
    with pytest.raises(ValueError, match="Weights"):
        compute_sampling_rates(docs.limit(0), classifier, Mixture({"art": 1}))
