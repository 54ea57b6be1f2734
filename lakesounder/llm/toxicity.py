"""Toxicity scoring using gradient-boosted trees on dense features, calibrated with isotonic regression.

The lexicon is learned from the labelled data, so it reflects that data's languages and definition of toxicity. A lexicon
overfits its training texts, so in-sample features would leak labels to the trees. Training therefore uses out-of-fold
lexicon features, and calibration uses only out-of-fold margins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesounder.llm.corpus import sample_labelled_documents, text_or_empty
from lakesounder.llm.kernels import arrays
from lakesounder.llm.kernels.abuse_features import (
    NUM_STYLE_FEATURES,
    TextProfiles,
    get_term_forms,
)
from lakesounder.llm.kernels.boosting import BoostedTrees, Calibration
from lakesounder.llm.near_duplicates import cluster_near_duplicates
from lakesounder.llm.tasks import Batches, BatchResults, map_batches, make_text_udf
from lakesounder.llm.workspace import Workspace
from lakesounder.scaling.frames import ensure_parallelism

THRESHOLD = 0.5

_NUM_FOLDS = 5
# Additive smoothing: add this many non-toxic occurrences to each term so that rare terms get low weights.
_NON_TOXIC_PSEUDOCOUNT = 3
_TERM_COUNTS_SCHEMA = "term string, texts bigint, toxic bigint"
_PROFILES_SCHEMA = "doc_id bigint, toxic boolean, style array<double>, term array<int>, share array<float>, aimed_share array<float>"


@dataclass(frozen=True)
class ToxicityModel:
    terms: pa.Array
    lexicons: np.ndarray
    forests: list[BoostedTrees]
    calibration: Calibration

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_training_rows: int = 20_000
    ) -> ToxicityModel:
        """Train on at most ``max_training_rows`` documents that have a label in ``labels`` (doc_id, toxic).

        Executors count terms and build a compact profile of each text; raw texts are never collected. Exact and near
        duplicates with the same label count as one example. Null and conflicting labels are ignored. If there are no
        toxic examples, every score is 0.
        """
        boolean_labels = labels.select("doc_id", F.col("toxic").cast("boolean"))
        with Workspace(docs.sparkSession) as workspace:
            labelled_df = workspace.stage(
                sample_labelled_documents(
                    docs, boolean_labels, "toxic", max_training_rows
                )
            )
            sample_df = ensure_parallelism(_deduplicate_sample(labelled_df))
            terms = _select_discriminative_terms(sample_df)
            table = (
                map_batches(sample_df, _profile_texts, _PROFILES_SCHEMA, terms=terms)
                .toArrow()
                .sort_by("doc_id")
            )

        style, *match_arrays = (
            pc.list_flatten(table[name]).to_numpy()
            for name in ("style", "term", "share", "aimed_share")
        )
        text_ids = np.repeat(
            np.arange(len(table)), pc.list_value_length(table["term"]).to_numpy()
        )
        profiles = TextProfiles(
            style.reshape(-1, NUM_STYLE_FEATURES), text_ids, *match_arrays
        )
        is_toxic = table["toxic"].to_numpy()
        folds = np.arange(len(table)) % _NUM_FOLDS

        lexicons = _learn_lexicons(profiles, is_toxic, np.ones(len(table), bool), terms)
        features = profiles.features(lexicons)
        for holdout_mask in (folds == fold for fold in range(_NUM_FOLDS)):
            features[holdout_mask] = profiles.features(
                _learn_lexicons(profiles, is_toxic, ~holdout_mask, terms)
            )[holdout_mask]
        forests = [
            BoostedTrees.fit(features[folds != fold], is_toxic[folds != fold])
            for fold in range(_NUM_FOLDS)
        ]
        margins = np.zeros(len(table))
        for fold, forest in enumerate(forests):
            margins[folds == fold] = forest.margins(features[folds == fold])
        return cls(terms, lexicons, forests, Calibration.fit(margins, is_toxic))

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text would be labelled toxic. Empty or whitespace-only texts score 0."""
        features = TextProfiles.of(texts, self.terms).features(self.lexicons)
        probabilities = self.calibration(
            np.mean([forest.margins(features) for forest in self.forests], axis=0)
        )
        return np.where(arrays.matches(texts, r"[^\x20\x09-\x0D]"), probabilities, 0.0)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return (doc_id, score) for every row. The score is between 0 and 1 and depends only on the text."""
    score_udf = make_text_udf(docs.sparkSession, model.scores, "double")
    return ensure_parallelism(docs.select("doc_id", "text")).select(
        "doc_id", score_udf(text_or_empty()).alias("score")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, preserving all columns. Null and blank texts are kept."""
    score_udf = make_text_udf(docs.sparkSession, model.scores, "double")
    return ensure_parallelism(docs).filter(score_udf(text_or_empty()) < threshold)


def _deduplicate_sample(sample_df: DataFrame) -> DataFrame:
    """Keep one text per label in each near-duplicate cluster.

    Duplicates would make every word of a toxic text look discriminative and leak that text across folds. Near duplicates
    with different labels are both kept, since their differences are exactly what the model needs to learn.
    """
    clusters = cluster_near_duplicates(sample_df).join(
        sample_df.select("doc_id", "label"), "doc_id"
    )
    representatives = clusters.groupBy("component_id", "label").agg(
        F.min("doc_id").alias("doc_id")
    )
    return sample_df.join(
        F.broadcast(representatives.select("doc_id")), "doc_id", "left_semi"
    )


def _select_discriminative_terms(sample_df: DataFrame) -> pa.Array:
    """Return the terms that occur in multiple toxic texts and have a toxic rate well above the base rate."""
    n_texts, n_toxic = sample_df.agg(F.count("*"), F.count_if("label")).first()
    base_rate = (n_toxic + 0.5) / (n_texts + 1)
    term_counts = (
        map_batches(sample_df, _count_terms, _TERM_COUNTS_SCHEMA)
        .groupBy("term")
        .agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
    )
    toxic_rate = F.col("toxic") / F.col("texts")
    discriminative_terms = term_counts.filter(
        (F.col("toxic") > 1) & (toxic_rate > base_rate + (1 - base_rate) / 4)
    )
    return pa.array(
        sorted(row.term for row in discriminative_terms.select("term").collect()),
        pa.string(),
    )


def _learn_lexicons(
    profiles: TextProfiles,
    is_toxic: np.ndarray,
    train_mask: np.ndarray,
    terms: pa.Array,
) -> np.ndarray:
    """Return three rows of term weights: noisy-OR on all terms, noisy-OR on whole words, and a precision-based score."""
    text_ids, term_ids = (
        column[train_mask[profiles.text]] for column in (profiles.text, profiles.term)
    )
    doc_freq = np.bincount(term_ids, minlength=len(terms))
    toxic_doc_freq = np.bincount(term_ids, is_toxic[text_ids], len(terms))
    is_discriminative = (toxic_doc_freq > 1) & (2 * toxic_doc_freq > doc_freq)
    is_word = ~pc.ends_with(terms, " ").to_numpy(zero_copy_only=False)
    text_ids, term_ids = text_ids[is_toxic[text_ids]], term_ids[is_toxic[text_ids]]
    weights = (
        _fit_noisy_or(text_ids, term_ids, doc_freq, mask)
        for mask in (is_discriminative, is_discriminative & is_word)
    )
    return np.array(
        [*weights, is_discriminative * (toxic_doc_freq / (doc_freq + 2)) ** 4]
    )


def _fit_noisy_or(
    text_ids: np.ndarray,
    term_ids: np.ndarray,
    doc_freq: np.ndarray,
    term_mask: np.ndarray,
) -> np.ndarray:
    """Fit a noisy-OR model by expectation maximization and return the probability that each term alone makes a text toxic.

    ``text_ids`` and ``term_ids`` list term occurrences in toxic texts; ``doc_freq`` is each term's document frequency over
    both classes. Benign words that merely co-occur with insults, as in duplicates of a toxic text, are explained away.
    """
    weights = np.where(term_mask, 0.1, 0.0)
    for _ in range(30):
        p_non_toxic = 0.99 * np.exp(np.bincount(text_ids, np.log1p(-weights[term_ids])))
        weights = np.bincount(
            term_ids, weights[term_ids] / (1 - p_non_toxic[text_ids]), len(doc_freq)
        ) / (doc_freq + _NON_TOXIC_PSEUDOCOUNT)
    return weights.round(3)


def _count_terms(batches: Batches) -> BatchResults:
    for batch in arrays.split_text_batches(batches):
        words = arrays.EncodedWords.of(batch["text"])
        is_toxic = batch["label"].to_numpy(zero_copy_only=False)
        word_text_pairs = np.sort(words.codes << 32 | words.texts)
        word_text_pairs = word_text_pairs[arrays.find_run_offsets(word_text_pairs)[:-1]]
        for form in map(pc.dictionary_encode, get_term_forms(words.vocabulary)):
            term_ids = (
                form.indices.fill_null(-1)
                .to_numpy()
                .astype(np.int64)[word_text_pairs >> 32]
            )
            pairs = np.sort(
                (term_ids << 32 | word_text_pairs & 0xFFFFFFFF)[term_ids >= 0]
            )
            pairs = pairs[arrays.find_run_offsets(pairs)[:-1]]
            n_terms = len(form.dictionary)
            yield {
                "term": form.dictionary,
                "texts": np.bincount(pairs >> 32, minlength=n_terms),
                "toxic": np.bincount(
                    pairs[is_toxic[pairs & 0xFFFFFFFF]] >> 32, minlength=n_terms
                ),
            }


def _profile_texts(batches: Batches, terms: pa.Array) -> BatchResults:
    for batch in arrays.split_text_batches(batches):
        profiles = TextProfiles.of(batch["text"], terms)
        offsets = np.searchsorted(profiles.text, np.arange(len(batch) + 1))
        yield {
            "doc_id": batch["doc_id"],
            "toxic": batch["label"],
            "style": arrays.to_list_array(
                profiles.style.ravel(), np.arange(len(batch) + 1) * NUM_STYLE_FEATURES
            ),
            **{
                name: arrays.to_list_array(getattr(profiles, name), offsets)
                for name in ("term", "share", "aimed_share")
            },
        }
