"""Anchors (minimizers) for co-locating identical text windows without shuffling each window separately.

A window's anchor is its fixed-length substring with the smallest hash (Roberts et al., "Reducing storage
requirements for biological sequence comparison", 2004). Identical windows have the same anchor, and adjacent
windows usually share one, so an entire *run* of windows can be shuffled as a single text fragment.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lakesounder.llm.kernels.arrays import (
    HASH_MULTIPLIERS,
    to_binary_array,
    split_by_weight,
    get_bytes_and_offsets,
    sizes_to_offsets,
    concat_ranges,
    find_run_offsets,
)

# Sized so that a chunk's hashes fit in the CPU cache.
_CHUNK_BYTES = 2**15
# Repetitive text can keep the same anchor indefinitely, so runs are also split at roughly this length.
_MAX_RUN_LENGTH = 1024
_POSITION_MASK = np.uint64(2**24 - 1)


class AnchorRuns(NamedTuple):
    """Runs of windows sharing an ``anchor``. A run's windows begin at bytes ``[start, end)`` of text ``row``."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    anchor_uses: np.ndarray

    def take(self, selection: np.ndarray) -> AnchorRuns:
        return AnchorRuns(*(column[selection] for column in self))

    def fragments(self, texts: pa.Array, window: int) -> pa.Array:
        """Return the bytes covered by each run's windows."""
        data, offsets = get_bytes_and_offsets(texts)
        sizes = self.end - self.start + window - 1
        return to_binary_array(
            data.take(concat_ranges(offsets[self.row] + self.start, sizes)),
            sizes_to_offsets(sizes),
        )


def find_anchor_runs(texts: pa.Array, window: int, anchor_bytes: int) -> AnchorRuns:
    """Group the sliding windows of each text into runs. A text's runs are independent of the other texts."""
    chunk_runs = [AnchorRuns(*np.empty((len(AnchorRuns._fields), 0), np.int64))]
    for first_row, chunk_start, data, offsets in _iter_text_chunks(texts, window):
        runs = _find_chunk_runs(data, offsets, window, anchor_bytes)
        chunk_runs.append(
            runs._replace(
                row=runs.row + first_row,
                start=runs.start + chunk_start,
                end=runs.end + chunk_start,
            )
        )
    return AnchorRuns(*map(np.concatenate, zip(*chunk_runs)))


def _iter_text_chunks(
    texts: pa.Array, window: int
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield chunks, batching short texts together and splitting long ones with ``window - 1`` bytes of overlap."""
    data, offsets = get_bytes_and_offsets(texts)
    for start, end in split_by_weight(np.diff(offsets), _CHUNK_BYTES):
        batch_data = data[offsets[start] : offsets[end]]
        for chunk_start in range(0, len(batch_data) - window + 1, _CHUNK_BYTES):
            chunk = batch_data[chunk_start : chunk_start + _CHUNK_BYTES + window - 1]
            yield start, chunk_start, chunk, np.minimum(
                offsets[start : end + 1] - offsets[start], len(chunk)
            )


def _find_chunk_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_bytes: int
) -> AnchorRuns:
    hashes = _hash_substrings(data, anchor_bytes)
    # Pack the position into the low bits so that the minimum also gives the argmin, with ties going to the leftmost.
    minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(1, window - anchor_bytes + 1):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])

    boundaries = np.union1d(
        find_run_offsets(minimizers)[:-1], offsets[offsets < len(minimizers)]
    )
    row = np.searchsorted(offsets, boundaries, "right") - 1
    ends = np.minimum(
        np.append(boundaries[1:], len(minimizers)), offsets[row + 1] - window + 1
    )
    boundaries, row, ends = (
        column[boundaries < ends] for column in (boundaries, row, ends)
    )
    anchor = hashes[minimizers[boundaries] & _POSITION_MASK].view(np.int64)
    starts, ends = boundaries - offsets[row], ends - offsets[row]

    run_offsets = find_run_offsets(row, anchor, starts // _MAX_RUN_LENGTH)
    first = run_offsets[:-1]
    last = run_offsets[1:] - 1
    return AnchorRuns(
        row[first], starts[first], ends[last], anchor[first], np.diff(run_offsets)
    )


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    initial_width = 8 if length >= 8 else 1
    hashes = (
        np.ndarray(
            len(data) - initial_width + 1, f"<u{initial_width}", data, strides=(1,)
        )
        * HASH_MULTIPLIERS[0]
    )
    for step in _doubling_steps(initial_width, length):
        hashes ^= hashes >> 32
        hashes = (
            hashes[:-step] * HASH_MULTIPLIERS[0] + hashes[step:] * HASH_MULTIPLIERS[1]
        )
    return hashes


def _doubling_steps(width: int, target_width: int) -> Iterator[int]:
    """Yield the shifts at which to combine a sliding aggregate with itself to grow ``width`` to ``target_width``."""
    while width < target_width:
        yield (step := min(width, target_width - width))
        width += step
