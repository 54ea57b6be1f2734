"""Allow or block web pages by URL, using explicit rules first and link-based host reputation as a fallback.

Trust is a personalised PageRank seeded at trusted hosts and propagated along links (Gyöngyi et al., "Combating Web Spam
with TrustRank", 2004). Distrust is seeded at blocked hosts and propagated in reverse, since a host is responsible for its
outbound links, not its inbound links (Krishnan and Raj, "Web Spam Detection with Anti-Trust Rank", 2006).

Only built-in Spark functions are used. Links are pre-aggregated by host pair before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesounder.functions.columns import coalesce_zero
from lakesounder.llm.workspace import Workspace
from lakesounder.scaling.frames import union_all
from lakesounder.scaling.joins import Lookup, join_lookup

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that indicate gambling, drug, adult or loan spam.
SPAM_WORDS = (
    *("bets", "betting", "casino", "jackpot", "poker", "roulette"),
    *("cialis", "pills", "viagra"),
    *("escort", "porn", "xxx"),
    "payday",
)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""
)
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_RANK_COLUMNS = ("trust", "distrust")


class Rule(NamedTuple):
    """Allow or block rule that matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


class PropagationConfig(NamedTuple):
    """Rank propagates with probability ``damping`` until no host can gain more than ``tolerance * min_distrust``.

    Each seed starts with rank 1, and the error bound holds for any number of seeds. A host is blocked if its distrust
    is at least ``min_distrust`` and exceeds its trust.
    """

    damping: float = 0.85
    tolerance: float = 0.01
    min_distrust: float = 0.1


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    spam_words: Sequence[str] = SPAM_WORDS,
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Return (page_id, host, path, rule, verdict, trust, distrust) for each row of ``pages`` (page_id, url, html).

    The longest matching rule applies, with ties broken by rule order. If none matches, the host's ranks set the verdict.
    A host is a distrust seed if rules block most of its pages or its name contains one of ``spam_words``. Otherwise, it
    is a trust seed if rules allow most of its pages.

    The host is the text between the first ``://`` and the next ``/``, ``?`` or ``#``, ASCII-lowercased. A null URL or one
    without ``://`` has an empty host and path, is excluded from the graph and is allowed. Null HTML yields no links.
    """
    if (
        not 0 < propagation.damping < 1
        or propagation.tolerance <= 0
        or propagation.min_distrust <= 0
    ):
        raise ValueError(
            "The damping must lie between 0 and 1, and the tolerance and min_distrust be positive"
        )
    url = F.coalesce(F.col("url"), F.lit(""))
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    parsed_df = pages.select(
        "page_id",
        "html",
        F.translate(host, _UPPER, _LOWER).alias("host"),
        path.alias("path"),
    )
    pages_with_rules = parsed_df.drop("html").withColumn(
        "rule", _match_longest_rule(rules)
    )

    with Workspace(pages.sparkSession) as workspace:
        seeds = _select_seed_hosts(
            pages_with_rules.filter(F.col("host") != ""), spam_words
        )
        rank_lookup = Lookup(
            propagate_ranks(workspace, count_host_links(parsed_df), seeds, propagation),
            ["host"],
        )

    trust, distrust = (coalesce_zero(rank).alias(rank) for rank in _RANK_COLUMNS)
    rank_verdict = F.when(
        (distrust >= propagation.min_distrust) & (distrust > trust), BLOCK
    ).otherwise(ALLOW)
    verdict = F.coalesce("rule.verdict", rank_verdict).alias("verdict")
    scored_df = rank_lookup.join(pages_with_rules, "page_id", "left")
    return scored_df.select(
        "page_id",
        "host",
        "path",
        F.col("rule.name").alias("rule"),
        verdict,
        trust,
        distrust,
    )


def count_host_links(pages: DataFrame) -> DataFrame:
    """Count the linking pages per (host, target) pair in ``pages`` (host, html), excluding same-host links."""
    targets = F.array_distinct(
        F.regexp_extract_all("html", F.lit(_LINKED_HOST_PATTERN), 1)
    )
    links = pages.select("host", F.explode(targets).alias("target"))
    links = links.withColumn("target", F.translate("target", _UPPER, _LOWER))
    external_links = links.filter(
        (F.col("host") != "") & (F.col("host") != F.col("target"))
    )
    return external_links.groupBy("host", "target").agg(F.count("*").alias("pages"))


def propagate_ranks(
    workspace: Workspace,
    links: DataFrame,
    seeds: DataFrame,
    propagation: PropagationConfig,
) -> DataFrame:
    """Return (host, trust, distrust) for hosts reachable from ``seeds`` (host, rank) via ``links`` (host, target, pages).

    A host's rank is its total mass over all iterations. Mass starts at the seeds and is scaled by ``damping`` on each hop.
    Mass at dangling hosts is not redistributed to the seeds, since that would only rescale the result. Edge weights are
    logarithmic in the page count so that site-wide footer links do not dominate.

    The remaining iterations can add at most ``damping / (1 - damping)`` times the mass of the current frontier. A single
    host could receive all of it, so this bound is used as the convergence criterion.
    """
    forward_edge = F.struct(
        F.lit("trust").alias("rank"),
        F.col("host").alias("host"),
        F.col("target").alias("next"),
    )
    reverse_edge = F.struct(
        F.lit("distrust").alias("rank"),
        F.col("target").alias("host"),
        F.col("host").alias("next"),
    )
    edges = workspace.stage(
        links.select(
            F.inline(F.array(forward_edge, reverse_edge)),
            F.log1p("pages").alias("weight"),
        )
    )
    out_weights = workspace.stage(
        edges.groupBy("rank", "host").agg(F.sum("weight").alias("total"))
    )

    frontiers = [
        workspace.stage(seeds.select("rank", "host", F.lit(1.0).alias("mass")))
    ]
    max_error = propagation.tolerance * propagation.min_distrust
    while (
        _max_rank_mass(frontiers[-1]) * propagation.damping / (1 - propagation.damping)
        > max_error
    ):
        shares = frontiers[-1].join(out_weights, ["rank", "host"])
        shares = shares.select(
            "rank",
            "host",
            (propagation.damping * F.col("mass") / F.col("total")).alias("share"),
        )
        contributions = join_lookup(edges, shares, ["rank", "host"], "next")
        incoming_mass = F.sum(F.col("share") * F.col("weight")).alias("mass")
        frontiers.append(
            workspace.stage(
                contributions.groupBy("rank", F.col("next").alias("host")).agg(
                    incoming_mass
                )
            )
        )
    rank_sums = (
        F.sum(F.when(F.col("rank") == rank, F.col("mass"))).alias(rank)
        for rank in _RANK_COLUMNS
    )
    return union_all(frontiers).groupBy("host").agg(*rank_sums)


def _max_rank_mass(frontier: DataFrame) -> float:
    """Return the larger of the frontier's total trust mass and total distrust mass."""
    return max(
        (mass for _, mass in frontier.groupBy("rank").agg(F.sum("mass")).collect()),
        default=0.0,
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    def match_rule(rule: Rule) -> Column:
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A rule must {ALLOW} or {BLOCK}, not {rule.verdict!r}")
        is_match = F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
            "path"
        ).startswith(rule.path)
        return F.when(
            is_match,
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )

    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    return F.coalesce(
        *map(match_rule, sorted_rules),
        F.lit(None).cast("struct<name: string, verdict: string>"),
    )


def _select_seed_hosts(
    pages_with_rules: DataFrame, spam_words: Sequence[str]
) -> DataFrame:
    def is_majority(verdict: str) -> Column:
        return 2 * F.count_if(F.col("rule.verdict") == verdict) > F.count("*")

    is_spam = F.arrays_overlap(
        F.split("host", "[^a-z]+"),
        F.array(*map(F.lit, spam_words)).cast("array<string>"),
    )
    rank = F.when(is_spam | is_majority(BLOCK), "distrust").when(
        is_majority(ALLOW), "trust"
    )
    return (
        pages_with_rules.groupBy("host")
        .agg(rank.alias("rank"))
        .filter(F.col("rank").isNotNull())
    )
