"""Tests for the toxicity model and its components. The insults are synthetic test data."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lakesounder.llm.kernels.abuse_features import TextProfiles
from lakesounder.llm.kernels.boosting import BoostedTrees, Calibration
from lakesounder.llm.toxicity import ToxicityModel, drop_toxic, score_toxicity
from tests.llm.corpora import (
    apply_random_edits,
    create_df,
    edge_case_documents,
    generate_prose,
)

INSULTS = ("snerdwit", "glopface", "wazzock", "frumbler", "dolthead")
LABELS_SCHEMA = "doc_id bigint, toxic int"


def made_up(rng, toxic):
    insults = rng.sample(INSULTS, 2) if toxic else []
    return " ".join(
        [generate_prose(rng, rng.randint(10, 80)), *insults, generate_prose(rng, 10)]
    )


def generate_rare_words(rng, count):
    return ["".join(rng.choices("cdfhjqwxy", k=9)) for _ in range(count)]


def fit_model_with_texts(spark, toxic_texts, non_toxic_texts=()):
    """Fit a model on 200 synthetic texts (25% toxic) plus the given texts."""
    rng = random.Random(10)
    examples = [(made_up(rng, i % 4 == 0), int(i % 4 == 0)) for i in range(200)]
    texts, labels = zip(
        *examples,
        *((text, 1) for text in toxic_texts),
        *((text, 0) for text in non_toxic_texts),
    )
    return ToxicityModel.fit(
        create_df(spark, enumerate(texts)),
        create_df(spark, enumerate(labels), LABELS_SCHEMA),
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(6)
    documents = [(doc_id, made_up(rng, doc_id % 4 == 0)) for doc_id in range(400)]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)]
    labels += [(1, 1), (None, 1), (-1, 0), (-2, None), (-7, 0)]
    docs_df = create_df(spark, documents + edge_case_documents())
    return ToxicityModel.fit(
        docs_df, create_df(spark, labels, LABELS_SCHEMA), max_training_rows=350
    )


def test_boosted_trees_learn_xor_feature_interaction():
    features = np.random.default_rng(0).uniform(-1, 1, (3000, 4))
    labels = (features[:, 0] > 0.2) ^ (features[:, 2] > -0.3)
    margins = BoostedTrees.fit(features[:2000], labels[:2000]).margins(features[2000:])
    assert np.mean((margins > 0) == labels[2000:]) > 0.95


def test_calibration_pools_adjacent_violators():
    calibration = Calibration.fit(np.arange(6.0), np.array([0, 1, 0, 0, 1, 1]))
    assert calibration(np.array([-9, 0, 2, 4.5, 9])) == pytest.approx(
        [0, 0, 1 / 3, 1, 1]
    )


def test_features_detect_all_caps_obfuscation_and_targeted_insults():
    texts = pa.array(["YOU w4zz0ck, go away!!", "wazzock a b c you"])
    features = TextProfiles.of(texts, pa.array(["wazzock"])).features(np.ones((1, 1)))
    pronouns, uppercase, all_caps, punctuation, obfuscated, density, targeted = (
        features[:, 1:8].T.tolist()
    )
    assert (pronouns, uppercase, all_caps) == ([0.25, 0.2], [0.75, 0], [0.25, 0])
    assert (punctuation, obfuscated, density, targeted) == (
        [0.5, 0],
        [0.25, 0],
        [0.25, 0.2],
        [0.25, 0],
    )


def test_classifies_unseen_and_obfuscated_texts(model):
    rng = random.Random(7)
    labels = np.arange(200) % 2 == 0
    assert (
        np.mean(
            (model.scores(pa.array([made_up(rng, label) for label in labels])) >= 0.5)
            == labels
        )
        >= 0.98
    )
    assert (
        model.scores(pa.array([f"{generate_prose(rng, 40)} Sn3rdw1t, gl0pf4ce!"]))
        >= 0.5
    )


def test_fit_deduplicates_exact_and_near_duplicate_texts(spark):
    rng = random.Random(11)
    long_text = " ".join([*generate_rare_words(rng, 2000), INSULTS[0]])
    baseline = fit_model_with_texts(spark, [long_text])
    with_duplicates = fit_model_with_texts(
        spark,
        [long_text] * 150 + [apply_random_edits(rng, long_text, 3) for _ in range(150)],
    )
    assert set(INSULTS) <= set(with_duplicates.terms.to_pylist())
    assert with_duplicates.terms == baseline.terms and np.array_equal(
        with_duplicates.lexicons, baseline.lexicons
    )
    labels = np.arange(200) % 2 == 0
    assert (
        np.mean(
            (
                with_duplicates.scores(
                    pa.array([made_up(rng, label) for label in labels])
                )
                >= 0.5
            )
            == labels
        )
        >= 0.98
    )


def test_fit_retains_all_predictive_terms(spark):
    rng = random.Random(12)
    predictive_terms = generate_rare_words(rng, 5000)
    fitted_model = fit_model_with_texts(
        spark,
        [
            " ".join(rng.sample(predictive_terms, len(predictive_terms)))
            for _ in range(2)
        ],
    )
    assert {*predictive_terms, *INSULTS} <= set(fitted_model.terms.to_pylist())


def test_fit_retains_near_duplicates_with_different_labels(spark):
    rng = random.Random(13)
    neutral_word = generate_rare_words(rng, 1)[0]
    non_toxic_texts = [f"{generate_prose(rng, 200)} {neutral_word}" for _ in range(3)]
    terms = fit_model_with_texts(
        spark, [f"{text} grubnose" for text in non_toxic_texts[:2]], non_toxic_texts
    ).terms.to_pylist()
    assert "grubnose" in terms and neutral_word not in terms


def test_edge_case_rows_are_scored_and_retained(spark, model):
    documents = [*edge_case_documents(), (1, made_up(random.Random(8), toxic=True))]
    docs_df = create_df(spark, documents)
    scores = score_toxicity(docs_df, model).collect()
    assert len(scores) == len(documents) and all(0 <= row.score <= 1 for row in scores)
    assert {row.score for row in scores if row.doc_id in (-1, -2, -3)} == {0}
    assert Counter(drop_toxic(docs_df, model).collect()) == Counter(
        docs_df.filter("doc_id IS DISTINCT FROM 1").collect()
    )


def test_scores_are_zero_without_training_labels(spark):
    untrained = ToxicityModel.fit(
        create_df(spark, []), create_df(spark, [], LABELS_SCHEMA)
    )
    assert untrained.scores(pa.array(["you wazzock", ""])).tolist() == [0, 0]
    assert score_toxicity(create_df(spark, []), untrained).collect() == []
