"""Sample documents to match a target token distribution over domains, with soft domain membership.

A classifier gives each document i a posterior p(i, d) for each domain d. Sampled at rate r(i), the document is expected
to add ``r(i) * tokens(i) * p(i, d)`` tokens to that domain. The rates minimize the squared errors between these totals
and the targets, each divided by the domain's token count in the corpus, subject to ``0 <= r(i) <= max_rate``.

The rates are optimized by projected gradient descent. Under a token-weighted norm, a document's gradient is the dot
product of its posteriors and the domains' relative errors, and a step size of 1 guarantees descent. Each step is
therefore a single aggregation to one value per domain, and the rates are never collected to the driver. The
optimization uses only built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesounder.functions.columns import total
from lakesounder.llm.corpus import Corpus
from lakesounder.llm.domains import DomainClassifier
from lakesounder.llm.workspace import Workspace
from lakesounder.scaling.joins import join_lookup
from lakesounder.scaling.scratch import stage

_STEPS_PER_STAGE = 8


class Mixture(NamedTuple):
    """Target domain ``weights`` for a sample of ``total_tokens`` words. The weights need not sum to 1.

    The sample size defaults to the corpus size, capped by what the scarcest domain can supply at ``max_rate``. Unlisted
    domains have weight 0, and the weight of a domain missing from the corpus is redistributed to the others.
    Optimization stops when the totals change by less than ``tolerance`` times the sample size; infeasible targets are
    approximated as closely as possible.
    """

    weights: Mapping[str, float]
    total_tokens: float | None = None
    max_rate: float = 4.0
    tolerance: float = 1e-4
    max_steps: int = 200


def compute_sampling_rates(
    docs: DataFrame, classifier: DomainClassifier, mixture: Mixture, seed: int = 0
) -> DataFrame:
    """Return (doc_id, n_tokens, domain, posteriors, rate, n_copies) for every row.

    ``domain`` is the most probable domain, with ties going to the first. ``n_copies`` is the stochastically rounded
    rate and is deterministic for a given seed. A null or blank text has no tokens and gets the priors. Duplicate rows
    each count towards the totals and get the same number of copies. If no target domain has any tokens, every rate is 0.
    """
    corpus = Corpus(docs)
    rates = _compute_corpus_rates(corpus, classifier, mixture, seed)
    argmax_position = F.array_position("posteriors", F.array_max("posteriors")).cast(
        "int"
    )
    domain = F.element_at(
        F.array(*map(F.lit, classifier.domains)), argmax_position
    ).alias("domain")
    rows = corpus.rows.select("key", "doc_id").join(rates, "key")
    return rows.select("doc_id", "n_tokens", domain, "posteriors", "rate", "n_copies")


def mix_documents(
    docs: DataFrame, classifier: DomainClassifier, mixture: Mixture, seed: int = 0
) -> DataFrame:
    """Return each row with all its columns, repeated ``n_copies`` times as given by ``compute_sampling_rates``."""
    corpus = Corpus(docs)
    sampled = (
        _compute_corpus_rates(corpus, classifier, mixture, seed)
        .filter(F.col("n_copies") > 0)
        .select("key", "n_copies")
    )
    rows = join_lookup(corpus.rows.select("key", "row"), sampled, ["key"], "key")
    return rows.select("row", F.explode(F.sequence(F.lit(1), "n_copies"))).select(
        "row.*"
    )


def _compute_corpus_rates(
    corpus: Corpus, classifier: DomainClassifier, mixture: Mixture, seed: int
) -> DataFrame:
    weights = [mixture.weights.get(domain, 0.0) for domain in classifier.domains]
    if (
        set(mixture.weights) - set(classifier.domains)
        or min(weights) < 0
        or not any(weights)
        or mixture.max_rate <= 0
    ):
        raise ValueError(
            "Weights must be for the classifier's domains, not negative and not all 0; max_rate positive"
        )
    with Workspace(corpus.rows.sparkSession) as workspace:
        posteriors = workspace.stage(
            classifier.posteriors(corpus.distinct.select("key", "copies", "text"))
        )
        rates = _descend(workspace, posteriors, weights, mixture)
        uniform_noise = (
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), "key"), 11) / 2.0**53
        )
        return stage(
            rates.withColumn(
                "n_copies", F.floor(F.col("rate") + uniform_noise).cast("int")
            )
        )


def _descend(
    workspace: Workspace,
    posteriors: DataFrame,
    weights: Sequence[float],
    mixture: Mixture,
) -> DataFrame:
    domain_tokens = _compute_expected_tokens(
        posteriors.withColumn("rate", F.lit(1.0)), len(weights)
    )
    # Treat a domain with less than one expected token as absent: its total only reflects classifier uncertainty.
    weights = [
        weight if tokens >= 1 else 0.0 for weight, tokens in zip(weights, domain_tokens)
    ]
    if not any(weights):
        return posteriors.withColumn("rate", F.lit(0.0))
    shares = [weight / sum(weights) for weight in weights]
    max_tokens = min(
        sum(domain_tokens),
        *(
            mixture.max_rate * tokens / share
            for tokens, share in zip(domain_tokens, shares)
            if share
        ),
    )
    target_tokens = max_tokens if mixture.total_tokens is None else mixture.total_tokens

    initial_rate = min(target_tokens / sum(domain_tokens), mixture.max_rate)
    rates, totals = posteriors.withColumn("rate", F.lit(float(initial_rate))), [
        initial_rate * tokens for tokens in domain_tokens
    ]
    for step in range(1, mixture.max_steps + 1):
        errors = [
            (curr - share * target_tokens) / max(tokens, 1)
            for curr, share, tokens in zip(totals, shares, domain_tokens)
        ]
        gradient = sum(F.col("posteriors")[i] * error for i, error in enumerate(errors))
        projected = F.least(
            F.greatest(F.col("rate") - gradient, F.lit(0.0)), F.lit(mixture.max_rate)
        )
        rates = rates.withColumn("rate", projected)
        if step % _STEPS_PER_STAGE == 0:
            rates = workspace.stage(rates)
        prev_totals, totals = totals, _compute_expected_tokens(rates, len(weights))
        if (
            sum(abs(curr - prev) for curr, prev in zip(totals, prev_totals))
            <= mixture.tolerance * target_tokens
        ):
            break
    return rates


def _compute_expected_tokens(rates: DataFrame, n_domains: int) -> list[float]:
    tokens = F.col("rate") * F.col("n_tokens") * F.col("copies")
    return list(
        rates.agg(
            *(total(tokens * F.col("posteriors")[i]) for i in range(n_domains))
        ).first()
    )
