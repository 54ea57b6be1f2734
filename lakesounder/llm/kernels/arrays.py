"""Utilities for text and other ragged data stored as flat arrays with offsets."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Multipliers from the SplitMix64 generator.
HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Limits a task's temporary arrays to a few tens of megabytes.
TEXT_BATCH_BYTES = 2 * 2**20


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each (start, size) pair."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in every column."""
    num_rows = len(columns[0])
    is_boundary = np.zeros(num_rows + 1, bool)
    is_boundary[[0, num_rows]] = True
    for column in columns:
        is_boundary[1:num_rows] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def split_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive index ranges with a total weight up to ``max_weight``. An oversized item gets its own range."""
    offsets = sizes_to_offsets(weights)
    start = 0
    while start < len(weights):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
        )
        yield start, end
        start = end


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit hash mixer in which every input bit affects every output bit."""
    mixed = values.astype(np.uint64) + HASH_MULTIPLIERS[1]
    for multiplier in HASH_MULTIPLIERS:
        mixed ^= mixed >> 30
        mixed *= multiplier
    return mixed ^ (mixed >> 31)


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Encode values as zero-based integer codes, in order of first appearance."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def find_sorted(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the values found in ``sorted_keys``, and their positions in ``sorted_keys``."""
    if not len(sorted_keys):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    positions = np.searchsorted(sorted_keys, values)
    matched_indices = np.flatnonzero(sorted_keys.take(positions, mode="clip") == values)
    return matched_indices, positions[matched_indices]


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of a non-null string or binary array, and the value offsets into it."""
    large_binary = values.cast(pa.large_binary())
    _, offset_buffer, data = large_binary.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(large_binary) + 1, large_binary.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by slicing a contiguous array at ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by slicing ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def count_characters(texts: pa.Array, characters: str) -> np.ndarray:
    """Count occurrences of the given ASCII characters in each text."""
    data, offsets = get_bytes_and_offsets(texts)
    byte_mask = np.zeros(256, bool)
    byte_mask[list(characters.encode("ascii"))] = True
    return np.diff(np.searchsorted(np.flatnonzero(byte_mask.take(data)), offsets))


def matches(texts: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words, in order: word i is ``vocabulary[codes[i]]`` and belongs to text ``texts[i]``.

    This allows per-word properties to be computed once per distinct word.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    texts: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        """Tokenize non-null texts on ASCII whitespace."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0).take(codes)
        text_ids = pc.list_parent_indices(tokens).to_numpy()[is_word]
        word_counts = np.diff(np.searchsorted(text_ids, np.arange(len(texts) + 1)))
        return cls(
            encoded.dictionary, codes[is_word].astype(np.int64), text_ids, word_counts
        )

    def total(self, vocab_counts: np.ndarray) -> np.ndarray:
        """Sum ``vocab_counts``, which has one value per vocabulary entry, over the words of each text."""
        return np.diff(
            sizes_to_offsets(vocab_counts.take(self.codes))[
                sizes_to_offsets(self.per_text)
            ]
        )


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their ``text`` column, since row count is a poor proxy for size."""
    for batch in batches:
        for start, end in split_by_weight(
            pc.binary_length(batch["text"]).to_numpy(), TEXT_BATCH_BYTES
        ):
            yield batch[start:end]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key_col: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by the integer column ``key_col`` so that no key spans multiple batches."""
    group_buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key_col].to_numpy()
        group_end = (
            int(np.searchsorted(keys, group_buffer[0][key_col][0].as_py(), "right"))
            if group_buffer
            else 0
        )
        if group_end:
            group_buffer.append(batch[:group_end])
        if group_end == len(keys):
            continue
        if group_buffer:
            yield pa.concat_batches(group_buffer)
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        group_buffer = [batch[last_group_start:]]
        if last_group_start > group_end:
            yield batch[group_end:last_group_start]
    if group_buffer:
        yield pa.concat_batches(group_buffer)
