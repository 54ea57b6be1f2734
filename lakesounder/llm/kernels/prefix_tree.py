"""A set similarity join over a trie.

Sets are ascending sequences of weighted tokens. Sets with a common prefix share a path, so a probe's overlap with that
prefix is computed only once. A subtree is pruned as soon as the current overlap, plus an upper bound on the remaining
overlap, falls below the threshold for its smallest set. Traversal is vectorized across all probes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import groupby
from typing import NamedTuple

import numpy as np

# On long edges, recheck the pruning bound after this many tokens.
_TOKENS_PER_STEP = 64


class TokenSets(NamedTuple):
    """Weighted token sets. Set i spans ``offsets[i]:offsets[i + 1]``; its size also counts items unique to it."""

    tokens: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray
    sizes: np.ndarray


@dataclass(slots=True)
class _TrieNode:
    """A node whose sets (``below``) share a prefix of ``depth`` tokens. Sets in ``ending`` terminate at this node."""

    below: np.ndarray
    depth: int
    ending: list[int] = field(default_factory=list)
    children: list[_TrieNode] = field(default_factory=list)


def _build_trie(sets: TokenSets, indexed_ids: Sequence[int]) -> _TrieNode:
    paths = {
        set_id: sets.tokens[sets.offsets[set_id] : sets.offsets[set_id + 1]].tolist()
        for set_id in indexed_ids
    }
    root = _TrieNode(np.array(sorted(indexed_ids, key=paths.get)), 0)
    stack = [root]
    while stack:
        node = stack.pop()
        set_ids = node.below.tolist()
        min_path = paths[set_ids[0]]
        max_path = paths[set_ids[-1]]
        while (
            node.depth < len(min_path) and min_path[node.depth] == max_path[node.depth]
        ):
            node.depth += 1
        for next_token, group in groupby(
            set_ids, lambda set_id: paths[set_id][node.depth : node.depth + 1]
        ):
            if next_token:
                node.children.append(_TrieNode(np.array(list(group)), node.depth + 1))
            else:
                node.ending = list(group)
        stack += node.children
    return root


class PrefixTreeJoin:
    """Joins probe sets to indexed sets with a Jaccard similarity of at least ``percent``."""

    def __init__(
        self, sets: TokenSets, indexed_ids: np.ndarray, probes: np.ndarray, percent: int
    ) -> None:
        self._sets = sets
        self._probes = probes
        self._percent = percent
        self._root = _build_trie(sets, indexed_ids.tolist())
        self._token_range = int(sets.tokens.max()) + 1
        set_ids = np.repeat(np.arange(len(sets.sizes)), np.diff(sets.offsets))
        self._memberships = set_ids * self._token_range + sets.tokens
        self._weight_before = np.concatenate(([0], np.cumsum(sets.weights)))
        self._weight_through = self._weight_before[sets.offsets[1:]]

    def classes(self) -> np.ndarray:
        """Label each set with the smallest set id in its connected component.

        Probes skip subtrees that are already entirely in their component, so near-duplicates add little cost.
        """
        components = np.arange(len(self._sets.sizes))
        for set_id, matches in self._links(
            components, np.ones(len(self._sets.tokens), bool)
        ):
            is_merged = np.zeros(len(components), bool)
            is_merged[components[matches]] = is_merged[components[set_id]] = True
            components[is_merged[components]] = is_merged.argmax()
        return components

    def link_counts(
        self, set_weights: np.ndarray, sort_keys: np.ndarray, allowed_first: np.ndarray
    ) -> np.ndarray:
        """For each set, sum the ``set_weights`` of its matching sets.

        A pair counts only if the indexed set precedes the probe by (size, sort key) and their first common token is
        flagged in ``allowed_first``. This lets callers count each pair exactly once across multiple joins.
        """
        sizes = self._sets.sizes
        counts = np.zeros_like(set_weights)
        for set_id, matches in self._links(np.arange(len(sizes)), allowed_first):
            size_diff = sizes[matches] - sizes[set_id]
            larger_matches = matches[
                np.where(
                    size_diff == 0,
                    sort_keys[matches] > sort_keys[set_id],
                    size_diff > 0,
                )
            ]
            counts[set_id] += set_weights[larger_matches].sum()
            counts[larger_matches] += set_weights[set_id]
        return counts

    def _links(
        self, components: np.ndarray, allowed_first: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield indexed sets with their matching probes. Probes already in the same component may be omitted."""
        sizes = self._sets.sizes
        stack = [(self._root, 0, self._probes, np.zeros(len(self._probes), np.int64))]
        while stack:
            node, depth, probes, overlaps = stack.pop()
            subtree_components = components[node.below]
            if (subtree_components == subtree_components[0]).all():
                in_other_component = components[probes] != subtree_components[0]
                probes, overlaps = (
                    probes[in_other_component],
                    overlaps[in_other_component],
                )
            probes, overlaps = self._follow_edge(
                node, depth, probes, overlaps, allowed_first
            )
            if len(probes):
                for set_id in node.ending:
                    yield set_id, probes[
                        self._suffices(overlaps, sizes[probes] + sizes[set_id])
                    ]
                stack += [
                    (child, node.depth, probes, overlaps) for child in node.children
                ]

    def _follow_edge(
        self,
        node: _TrieNode,
        depth: int,
        probes: np.ndarray,
        overlaps: np.ndarray,
        allowed_first: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Accumulate overlaps from ``depth`` to the node, pruning probes that cannot match any set in its subtree."""
        sets = self._sets
        starts = sets.offsets[node.below]
        while depth < node.depth and len(probes):
            next_depth = min(node.depth, depth + _TOKENS_PER_STEP)
            chunk = slice(starts[0] + depth, starts[0] + next_depth)
            lookup_keys = probes[:, None] * self._token_range + sets.tokens[chunk]
            positions = np.searchsorted(self._memberships, lookup_keys, "right")
            is_common = self._memberships[positions - 1] == lookup_keys
            is_allowed = (
                (overlaps > 0)
                | ~is_common.any(axis=1)
                | allowed_first[chunk][is_common.argmax(axis=1)]
            )
            overlaps = overlaps + is_common @ sets.weights[chunk]

            probe_remaining = (
                self._weight_through[probes] - self._weight_before[positions[:, -1]]
            )
            subtree_remaining = (
                self._weight_through[node.below]
                - self._weight_before[starts + next_depth]
            ).max()
            max_overlaps = overlaps + np.minimum(probe_remaining, subtree_remaining)
            is_candidate = is_allowed & self._suffices(
                max_overlaps, sets.sizes[probes] + sets.sizes[node.below].min()
            )
            probes = probes[is_candidate]
            overlaps = overlaps[is_candidate]
            depth = next_depth
        return probes, overlaps

    def _suffices(self, overlaps: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        return 100 * overlaps >= self._percent * (size_sums - overlaps)
