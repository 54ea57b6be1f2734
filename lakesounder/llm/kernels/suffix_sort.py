"""Deep-shallow suffix sorting (Manzini and Ferragina, "Engineering a Lightweight Suffix Array Construction
Algorithm", 2004), with each step vectorized across all unsorted groups using NumPy.

Multikey quicksort orders the suffixes by their first few bytes. Suffixes that are still tied likely share a long
prefix, so they are sorted with blind tries, which read a common prefix once instead of once per partitioning level.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from lakesounder.llm.kernels.arrays import sizes_to_offsets, concat_ranges

SHALLOW_BYTES = 24

_KEY_BYTES = 8
_COMPARISON_BATCH_SIZE = 8192
_NO_DIFFERENCE = np.iinfo(np.int64).max


def sort_suffixes(
    text: np.ndarray, starts: np.ndarray, bucket_sizes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes in each contiguous bucket by their first ``depth`` bytes, which must be within the text.

    Returns the suffix array and a mask of entries whose prefix equals that of the previous entry in the same bucket.
    """
    shallow_depth = min(SHALLOW_BYTES, (depth - 1) // _KEY_BYTES * _KEY_BYTES)
    rng = np.random.default_rng(0)
    suffix_array, group_starts, group_sizes = _multikey_quicksort(
        text, starts, bucket_sizes, shallow_depth, rng
    )
    equals_previous = np.zeros(len(starts), bool)
    if len(group_sizes):
        tied_indices = concat_ranges(group_starts, group_sizes)
        suffixes = suffix_array[tied_indices]
        ranks = _BlindTries(
            text, suffixes + shallow_depth, group_sizes, depth - shallow_depth, rng
        ).ranks()
        order = np.argsort(ranks, kind="stable")
        suffix_array[tied_indices] = suffixes[order]
        equals_previous[tied_indices[1:]] = np.diff(ranks[order]) == 0
    return suffix_array, equals_previous


def _multikey_quicksort(
    text: np.ndarray,
    suffixes: np.ndarray,
    sizes: np.ndarray,
    max_depth: int,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort each bucket by its first ``max_depth`` bytes. Return the suffix array and tied groups' starts and sizes."""
    padded = np.concatenate((text, np.zeros(_KEY_BYTES, np.uint8)))
    keys_by_offset = np.ndarray(len(text), ">u8", padded, strides=(1,)).astype(
        np.uint64
    )
    suffix_array = np.empty_like(suffixes)
    sizes_by_start = np.zeros(len(suffixes), np.int64)
    starts, depths = sizes_to_offsets(sizes)[:-1], np.zeros(len(sizes), np.int64)
    while True:
        is_active = (sizes > 1) & (depths < max_depth)
        done = np.flatnonzero(~is_active & (sizes > 0))
        in_active_group = np.repeat(is_active, sizes)
        suffix_array[concat_ranges(starts[done], sizes[done])] = suffixes.compress(
            ~in_active_group
        )
        sizes_by_start[starts[done]] = sizes[done]
        suffixes = suffixes.compress(in_active_group)
        starts, sizes, depths = (
            column.compress(is_active) for column in (starts, sizes, depths)
        )
        if not len(suffixes):
            tied_starts = np.flatnonzero(sizes_by_start > 1)
            return suffix_array, tied_starts, sizes_by_start[tied_starts]

        offsets = sizes_to_offsets(sizes)[:-1]
        keys = keys_by_offset.take(suffixes + np.repeat(depths, sizes))
        pivots = np.repeat(
            keys.take(offsets + (rng.random(len(sizes)) * sizes).astype(np.int64)),
            sizes,
        )
        is_less, is_greater = keys < pivots, keys > pivots
        n_less, n_greater = (
            np.add.reduceat(mask, offsets, dtype=np.int64)
            for mask in (is_less, is_greater)
        )
        # Order all less-than partitions first, then equal, then greater-than. Equal partitions advance to the next key.
        suffixes = suffixes.take(
            np.argsort(is_greater.view(np.int8) - is_less.view(np.int8), kind="stable")
        )
        starts = np.concatenate((starts, starts + n_less, starts + sizes - n_greater))
        depths = np.concatenate((depths, depths + _KEY_BYTES, depths))
        sizes = np.concatenate((n_less, sizes - n_less - n_greater, n_greater))


class _BlindTries:
    """One binary blind trie per contiguous group of strings. Each node stores only the position of its branching bit.

    A *link* points to an internal node, identified by the string whose insertion created it, or to a leaf, encoded as
    the negative value ``~string``. Node n has child links 2n and 2n + 1; root links are stored after all child links.
    """

    def __init__(
        self,
        text: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        length: int,
        rng: np.random.Generator,
    ) -> None:
        n_strings = len(starts)
        self._text = text
        self._starts = starts
        self._strings = sliding_window_view(text, length)
        self._firsts = sizes_to_offsets(sizes)[:-1]
        self._roots = 2 * n_strings + np.arange(len(sizes))
        self._targets = np.concatenate(
            (np.zeros(2 * n_strings, np.int64), ~self._firsts)
        )
        self._branch_bits = np.zeros(n_strings, np.int64)
        self._leaves = np.arange(n_strings)

        pending = rng.permutation(concat_ranges(self._firsts + 1, sizes - 1))
        links = np.repeat(self._roots, sizes)[pending]
        while len(pending):
            pending, links = self._insert(pending, links)

    def _insert(
        self, string_ids: np.ndarray, links: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Insert strings below ``links``, adding at most one node per link. Return deferred strings and their links."""
        nearest = ~self._targets[
            self._descend(string_ids, links, np.full(len(string_ids), _NO_DIFFERENCE))
        ]
        diff_bits = self._first_difference(string_ids, nearest)
        is_new = diff_bits != _NO_DIFFERENCE
        self._leaves[string_ids[~is_new]] = nearest[~is_new]
        string_ids = string_ids[is_new]
        diff_bits = diff_bits[is_new]
        links = self._descend(string_ids, links[is_new], diff_bits)

        split_links, selected = np.unique(links, return_index=True)
        nodes = string_ids[selected]
        sides = self._bit(string_ids[selected], diff_bits[selected])
        self._branch_bits[nodes] = diff_bits[selected]
        self._targets[2 * nodes + sides] = ~nodes
        self._targets[2 * nodes + 1 - sides] = self._targets[split_links]
        self._targets[split_links] = nodes
        return np.delete(string_ids, selected), np.delete(links, selected)

    def _descend(
        self, string_ids: np.ndarray, links: np.ndarray, stop_bits: np.ndarray
    ) -> np.ndarray:
        """Follow each string's branching bits down to a leaf or a node that branches at or after its stop bit."""
        links, active = links.copy(), np.arange(len(links))
        while len(active):
            nodes = self._targets[links[active]]
            can_descend = (nodes >= 0) & (self._branch_bits[nodes] < stop_bits[active])
            active = active[can_descend]
            nodes = nodes[can_descend]
            links[active] = 2 * nodes + self._bit(
                string_ids[active], self._branch_bits[nodes]
            )
        return links

    def _bit(self, string_ids: np.ndarray, bit_offsets: np.ndarray) -> np.ndarray:
        return (
            self._text[self._starts[string_ids] + (bit_offsets >> 3)]
            >> (7 - (bit_offsets & 7))
        ) & 1

    def _first_difference(
        self, left_ids: np.ndarray, right_ids: np.ndarray
    ) -> np.ndarray:
        left = self._starts[left_ids]
        right = self._starts[right_ids]
        byte_offsets = np.empty(len(left), np.int64)
        for start in range(0, len(left), _COMPARISON_BATCH_SIZE):
            batch = slice(start, start + _COMPARISON_BATCH_SIZE)
            byte_offsets[batch] = (
                self._strings[left[batch]] != self._strings[right[batch]]
            ).argmax(axis=1)
        xor_bytes = self._text[left + byte_offsets] ^ self._text[right + byte_offsets]
        _, bit_length = np.frexp(xor_bytes.astype(np.float32))
        return np.where(
            xor_bytes > 0, 8 * byte_offsets + 8 - bit_length, _NO_DIFFERENCE
        )

    def ranks(self) -> np.ndarray:
        """Rank each string by the number of strings in earlier groups or leaves. Equal strings share a leaf."""
        levels = []
        leaf_links_by_level = []
        links = self._roots
        while len(links):
            is_internal = self._targets[links] >= 0
            leaf_links_by_level.append(links[~is_internal])
            left = 2 * self._targets[links[is_internal]]
            levels.append((links[is_internal], left))
            links = np.concatenate((left, left + 1))
        leaf_links = np.concatenate(leaf_links_by_level)
        leaves = ~self._targets[leaf_links]

        subtree_sizes = np.zeros_like(self._targets)
        start_ranks = np.zeros_like(self._targets)
        subtree_sizes[leaf_links] = np.bincount(
            self._leaves, minlength=len(self._leaves)
        )[leaves]
        for links, left in reversed(levels):
            subtree_sizes[links] = subtree_sizes[left] + subtree_sizes[left + 1]
        start_ranks[self._roots] = self._firsts
        for links, left in levels:
            start_ranks[left], start_ranks[left + 1] = (
                start_ranks[links],
                start_ranks[links] + subtree_sizes[left],
            )
        leaf_ranks = np.empty_like(self._leaves)
        leaf_ranks[leaves] = start_ranks[leaf_links]
        return leaf_ranks[self._leaves]
