"""Brute-force reference implementations that compute the expected operator outputs."""

import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

SECRET_KINDS = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
)


def remove_repeated_spans(documents, window_size):
    texts = [(text or "").encode() for _, text in documents]
    window_counts = Counter(
        text[i : i + window_size]
        for text in texts
        for i in range(len(text) - window_size + 1)
    )
    for (doc_id, _), text in zip(documents, texts):
        repeat_mask = bytearray(len(text))
        for i in range(len(text) - window_size + 1):
            if window_counts[text[i : i + window_size]] > 1:
                repeat_mask[i : i + window_size] = b"x" * window_size
        spans = tuple(match.span() for match in re.finditer(b"x+", repeat_mask))
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_repeated in zip(text, repeat_mask) if not is_repeated
        )


def cluster_by_similarity(sets, threshold_percent, is_candidate_pair=lambda a, b: True):
    labels = list(range(len(sets)))
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        if (
            a
            and is_candidate_pair(i, j)
            and 100 * len(a & b) >= threshold_percent * len(a | b)
        ):
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
    return labels


def link_counts(sets, threshold_percent):
    return [
        (
            sum(100 * len(a & b) >= threshold_percent * len(a | b) for b in sets) - 1
            if a
            else 0
        )
        for a in sets
    ]


def shingle_sets(documents):
    tokenized_docs = [(text or "").encode().lower().split() for _, text in documents]
    return [
        {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)) if words}
        for words in tokenized_docs
    ]


def near_duplicate_clusters(documents):
    sets = shingle_sets(documents)
    labels = cluster_by_similarity(sets, 75)
    for (doc_id, _), shingles, doc_label in zip(documents, sets, labels):
        member_ids = [
            other_id
            for (other_id, _), label in zip(documents, labels)
            if label == doc_label and other_id is not None
        ]
        yield doc_id, len(shingles), min(member_ids, default=None)


def find_strict_secrets(text):
    matches = sorted(
        (match.start(), priority, match.end(), kind)
        for priority, (kind, pattern, group, min_length) in enumerate(SECRET_KINDS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return tuple((kind, start, end) for start, _, end, kind in matches)


def quality_counts(text):
    tokenize = re.compile(r"[^\x20\x09-\x0D]+").findall
    words = tokenize(text)
    lines = [line for line in text.split("\n") if tokenize(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    num_repeated_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    base_failed = len(words) < 50 or 100 * num_repeated_words > 50 * len(words)
    num_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        base_failed,
    )


def compute_recall(rows, vectors, k):
    """Validate the scores and ranking of each query's matches, then return recall@k."""
    matches_by_query = defaultdict(list)
    for row in sorted(rows):
        assert row.score == pytest.approx(
            vectors[row.query_id] @ vectors[row.vec_id], rel=1e-12, abs=1e-12
        )
        assert (
            row.rank == len(matches_by_query[row.query_id]) + 1
            and row.vec_id != row.query_id
        )
        matches_by_query[row.query_id].append((-row.score, row.vec_id))
    hits = 0
    for query_id, matches in matches_by_query.items():
        assert len(set(matches)) == k and matches == sorted(matches)
        exact_top_k = [
            i
            for i in np.argsort(-vectors @ vectors[query_id], kind="stable")
            if i != query_id
        ][:k]
        hits += len(set(exact_top_k) & {vec_id for _, vec_id in matches})
    return hits / (k * len(matches_by_query))
