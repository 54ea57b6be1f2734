"""Soft domain classification of documents, using naive Bayes implemented with built-in Spark functions."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesounder.functions.columns import coalesce_zero, total
from lakesounder.llm.corpus import WHITESPACE_PATTERN, sample_labelled_documents
from lakesounder.llm.workspace import Workspace
from lakesounder.scaling.scratch import stage

# Feature hashing bounds the model size, which makes it safe to broadcast.
NUM_FEATURES = 2**16

_SMOOTHING = 0.1


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes model. ``weights`` has one row per ``feature``, with domain i's log-likelihood in ``in_<i>``."""

    domains: list[str]
    priors: list[float]
    weights: DataFrame

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        domains: Sequence[str],
        max_training_rows: int = 20_000,
    ) -> DomainClassifier:
        """Train on up to ``max_training_rows`` documents that have an entry in ``labels`` (doc_id, domain).

        Labels that are null, conflicting or not in ``domains`` are ignored. A domain with no training examples is never
        predicted; if there are no examples at all, the priors are uniform.
        """
        domains = list(domains)
        if not domains:
            raise ValueError("There must be at least one domain")
        valid_labels_df = labels.filter(F.col("domain").isin(domains))
        count_exprs = [
            F.count_if(F.col("label") == domain).alias(f"in_{i}")
            for i, domain in enumerate(domains)
        ]
        with Workspace(docs.sparkSession) as workspace:
            sample_df = workspace.stage(
                sample_labelled_documents(
                    docs, valid_labels_df, "domain", max_training_rows
                )
            )
            doc_counts = sample_df.agg(*count_exprs).first()
            counts_df = stage(
                _extract_features(sample_df)
                .filter(F.col("feature").isNotNull())
                .groupBy("feature")
                .agg(*count_exprs)
            )

        word_counts = (
            counts_df.agg(*(total(name).alias(name) for name in doc_counts.asDict()))
            .first()
            .asDict()
        )
        log_likelihoods = {
            name: F.log(
                (F.col(name) + _SMOOTHING) / (count + _SMOOTHING * NUM_FEATURES)
            )
            for name, count in word_counts.items()
        }
        priors = [
            count / sum(doc_counts) if any(doc_counts) else 1 / len(domains)
            for count in doc_counts
        ]
        return cls(domains, priors, counts_df.withColumns(log_likelihoods))

    def posteriors(self, texts_df: DataFrame) -> DataFrame:
        """Replace ``text`` with ``n_tokens`` (word count) and ``posteriors`` (an array of probabilities summing to 1).

        The other columns must uniquely identify a row. Texts with no words get the priors. Words in a text are highly
        correlated, so log-likelihoods are divided by sqrt(word count) to keep the posteriors from saturating at 0 or 1.
        """
        key_cols = texts_df.drop("text").columns
        log_likelihoods_df = (
            _extract_features(texts_df)
            .join(F.broadcast(self.weights), "feature", "left")
            .groupBy(*key_cols)
            .agg(
                F.count("feature").alias("n_tokens"),
                *(F.sum(name).alias(name) for name in self.weights.columns[1:]),
            )
        )
        temperature = F.sqrt(F.greatest("n_tokens", F.lit(1)))
        scores = [
            (
                math.log(prior) + coalesce_zero(f"in_{i}") / temperature
                if prior
                else F.lit(-math.inf)
            )
            for i, prior in enumerate(self.priors)
        ]
        scored_df = log_likelihoods_df.select(
            *key_cols, "n_tokens", F.array(*scores).alias("scores")
        )
        odds_df = scored_df.withColumn(
            "odds",
            F.transform("scores", lambda score: F.exp(score - F.array_max("scores"))),
        )
        total_odds = F.aggregate("odds", F.lit(0.0), lambda acc, x: acc + x)
        return odds_df.select(
            *key_cols,
            "n_tokens",
            F.transform("odds", lambda x: x / total_odds).alias("posteriors"),
        )


def _extract_features(texts_df: DataFrame) -> DataFrame:
    """Explode texts into one hashed ``feature`` row per word. Null features preserve texts that have no words."""
    words_df = texts_df.withColumn(
        "word", F.explode(F.split("text", WHITESPACE_PATTERN))
    ).drop("text")
    feature = F.when(
        F.col("word") != "", F.pmod(F.xxhash64("word"), F.lit(NUM_FEATURES))
    )
    return words_df.withColumn("feature", feature).drop("word")
