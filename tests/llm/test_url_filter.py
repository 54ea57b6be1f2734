"""Tests for URL rules and for trust and distrust propagation against the exact PageRank solution."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from lakesounder.llm.queries import URL_RULES
from lakesounder.llm.url_filter import (
    ALLOW,
    BLOCK,
    PropagationConfig,
    Rule,
    filter_urls,
)
from tests.llm.corpora import create_df

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_html_links(*hosts):
    return "".join(
        f'<a class="x" href="https://{host}/page">link</a>' for host in hosts
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://WWW.Example.ORG/es/1?x=/y#z": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/en/17": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", ALLOW),
        "http://a.com/de/#x": ("a.com", "/de/", "com/de/", BLOCK),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, ALLOW),
        "http://É.org?u=http://b.com/de/": ("É.org", "", None, ALLOW),
        "http://best-poker.com/fr/": ("best-poker.com", "/fr/", "com/fr/", ALLOW),
        "http://best-poker.com/en/": ("best-poker.com", "/en/", None, BLOCK),
        "http://alphabets.com/": ("alphabets.com", "/", None, ALLOW),
        "example.org/es/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    pages = [
        *((page_id, url, None) for page_id, url in enumerate(cases)),
        (None, "", "<a " * 50_000),
        (None, "", ""),
    ]
    results = filter_urls(create_df(spark, pages, PAGES_SCHEMA), URL_RULES).collect()
    assert Counter(row[:5] for row in results) == Counter(
        (page_id, *cases[url]) for page_id, url, _ in pages
    )


def test_blocks_hosts_linking_to_spam_unless_trusted(spark):
    links = {
        "good.test": ["friend.test"],
        "also-good.test": ["friend.test"],
        "friend.test": ["bad.test"],
        "bad.test": ["victim.test"],
        "farm.test": ["BAD.test", "farm.test"],
        "feeder.test": ["farm.test"],
        "victim.test": [],
        "loner.test": [],
    }
    rules = [
        Rule(ALLOW, "good.test"),
        Rule(ALLOW, "also-good.test"),
        Rule(BLOCK, "bad.test"),
    ]
    pages_df = create_df(
        spark,
        [
            (1, f"http://{host}/", make_html_links(*targets))
            for host, targets in links.items()
        ],
        PAGES_SCHEMA,
    )
    blocked = {
        row.host
        for row in filter_urls(pages_df, rules).collect()
        if row.verdict == BLOCK
    }
    assert blocked == {"bad.test", "farm.test", "feeder.test"}


def test_isolated_seeds_do_not_affect_chain_verdicts(spark):
    chain = {"feeder.test": ["farm.test"], "farm.test": ["bad.test"], "bad.test": []}
    for n_isolated in 0, 500:
        links = chain | {f"casino-{i}.test": [] for i in range(n_isolated)}
        pages_df = create_df(
            spark,
            [
                (1, f"http://{host}/", make_html_links(*targets))
                for host, targets in links.items()
            ],
            PAGES_SCHEMA,
        )
        results = {
            row.host: row
            for row in filter_urls(pages_df, [Rule(BLOCK, "bad.test")]).collect()
        }
        assert [results[host].verdict for host in chain] == [BLOCK] * 3
        assert [results[host].distrust for host in chain] == pytest.approx(
            [0.85**2, 0.85, 1]
        )


def test_distrust_from_many_seeds_accumulates_and_propagates_along_chain(spark):
    spam_hosts = [f"casino-{i}.test" for i in range(300)]
    chain = [f"h{i}.test" for i in range(5)]
    links = (
        dict.fromkeys(spam_hosts, ())
        | {chain[0]: spam_hosts}
        | {host: [target] for target, host in pairwise(chain)}
    )
    pages_df = create_df(
        spark,
        [
            (1, f"http://{host}/", make_html_links(*targets))
            for host, targets in links.items()
        ],
        PAGES_SCHEMA,
    )
    results = {
        row.host: row
        for row in filter_urls(
            pages_df, [], propagation=PropagationConfig(damping=0.2)
        ).collect()
    }
    assert [results[host].verdict for host in chain] == [BLOCK] * 4 + [ALLOW]
    assert [results[host].distrust for host in chain] == pytest.approx(
        [60, 12, 2.4, 0.48, 0.096]
    )


def test_ranks_match_exact_pagerank_solution(strained_spark):
    rng = random.Random(9)
    hosts = [f"h{i}.test" for i in range(12)]
    pages = [(i % 12, {0, *rng.sample(range(12), 2)}) for i in range(30)]
    link_counts = np.zeros((12, 12))
    for host, targets in pages:
        link_counts[host, list(targets - {host})] += 1
    rows = [
        (1, f"http://{hosts[host]}/", make_html_links(*(hosts[i] for i in targets)))
        for host, targets in pages
    ]
    rules = [Rule(ALLOW, hosts[1]), Rule(BLOCK, hosts[2])]
    propagation = PropagationConfig(damping=0.3, tolerance=0.01)
    results = filter_urls(
        create_df(strained_spark, rows, PAGES_SCHEMA), rules, propagation=propagation
    ).collect()
    for rank_col, seed, weights in ("trust", 1, np.log1p(link_counts)), (
        "distrust",
        2,
        np.log1p(link_counts.T),
    ):
        transition_matrix = weights / np.maximum(
            weights.sum(axis=1, keepdims=True), 1e-9
        )
        expected = np.linalg.solve(
            np.eye(12) - 0.3 * transition_matrix.T, np.eye(12)[seed]
        )
        assert {row.host: row[rank_col] for row in results} == pytest.approx(
            dict(zip(hosts, expected)), abs=0.004
        )


def test_handles_empty_pages_and_rules(spark):
    assert (
        filter_urls(create_df(spark, [], PAGES_SCHEMA), [], spam_words=[]).collect()
        == []
    )
