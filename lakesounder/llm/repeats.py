"""Exact substring deduplication across a corpus using partitioned suffix arrays.

A *window* is the first ``min_bytes`` bytes of a suffix. Equal windows are adjacent in a suffix array, but the array for
a whole corpus does not fit on one machine. Suffixes are therefore bucketed by their window's anchor (see
``kernels.anchors``), which co-locates equal windows, and a suffix array is built for each bucket:

1. Count the anchors. An anchor that occurs once cannot have duplicate windows, so its text is not sent to a bucket.
2. Shuffle the remaining runs of windows to their buckets as text fragments. Buckets too large for one task are split
   using progressively longer anchors, up to the full window.
3. Sort each bucket with deep-shallow suffix sorting and emit the windows that differ from both neighbours.
4. Remove every window not identified as unique.

Emitting unique windows rather than duplicates avoids sending results back to the many copies of a frequent substring.
Hashes are only used for bucketing; windows are compared byte by byte, so the result is exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesounder.llm.corpus import Corpus
from lakesounder.llm.kernels import arrays
from lakesounder.llm.kernels.anchors import AnchorRuns, find_anchor_runs
from lakesounder.llm.kernels.suffix_sort import sort_suffixes
from lakesounder.llm.tasks import Batches, BatchResults, map_batches
from lakesounder.llm.workspace import Workspace
from lakesounder.scaling.frames import ensure_parallelism, union_all
from lakesounder.scaling.joins import Lookup
from lakesounder.scaling.scratch import stage

# The stretch column encodes a span of windows starting at byte offsets [start, end), packed as start * 2^32 + end.
_RUNS_SCHEMA = "anchor bigint, uses bigint, key bigint, stretch bigint"
_FRAGMENTS_SCHEMA = (
    "anchor bigint, copies bigint, key bigint, start bigint, text binary"
)
_UNIQUE_SPANS_SCHEMA = "key bigint, stretch bigint"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"

_FRAGMENT_BATCH_BYTES = 2**20


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 200, max_bucket_bytes: int = 2 * 2**20
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that occurs more than once in the corpus.

    Returns (doc_id, n_bytes, removed, kept) for every row. ``removed`` lists the maximal byte ranges, end-exclusive.
    ``kept`` is the remaining UTF-8 text as bytes, since a range boundary may split a multi-byte character.

    All occurrences are removed, including overlapping ones and those within one document; matches never span documents.
    Duplicate rows count as repeats. Nothing is removed from null, empty or short texts. ``max_bucket_bytes`` limits how
    much data a task sorts at a time and does not affect the result.
    """
    if not 0 < min_bytes <= 2**20:
        raise ValueError("min_bytes must lie between 1 and 2^20")
    corpus = Corpus(docs)
    texts = ensure_parallelism(corpus.distinct.select("key", "copies", "text"))
    initial_anchor_length, *longer_anchor_lengths = _choose_anchor_lengths(min_bytes)
    anchor_params = {"window": min_bytes, "anchor_bytes": initial_anchor_length}

    with Workspace(docs.sparkSession) as workspace:
        unique_anchor_spans = workspace.stage(
            _group_spans_by_document(
                _filter_unique_anchor_runs(
                    map_batches(texts, _emit_anchor_runs, _RUNS_SCHEMA, **anchor_params)
                )
            )
        )
        fragments = workspace.stage(
            map_batches(
                texts.join(unique_anchor_spans, "key", "left"),
                _extract_shared_anchor_fragments,
                _FRAGMENTS_SCHEMA,
                **anchor_params,
            )
        )
        buckets = _split_oversized_buckets(
            workspace, fragments, min_bytes, longer_anchor_lengths, max_bucket_bytes
        )
        partitioned = buckets.repartition("anchor").sortWithinPartitions("anchor")
        unique_window_spans = _group_spans_by_document(
            map_batches(
                partitioned, _sort_buckets, _UNIQUE_SPANS_SCHEMA, window=min_bytes
            )
        )
        merged_spans = F.flatten(F.collect_list("singles")).alias("singles")
        unique_spans = stage(
            unique_anchor_spans.unionByName(unique_window_spans)
            .groupBy("key")
            .agg(merged_spans)
        )

    rows = ensure_parallelism(corpus.rows.select("key", "doc_id", "text"))
    return map_batches(
        rows.join(unique_spans, "key", "left"),
        _remove_repeated_ranges,
        _RESULT_SCHEMA,
        window=min_bytes,
    )


def _choose_anchor_lengths(window: int) -> list[int]:
    """Return ascending anchor lengths. Short anchors give longer runs and a smaller shuffle; long ones are more selective."""
    return sorted(
        {max(1, window // 3), window - window // 5, window - window // 25, window}
    )


def _filter_unique_anchor_runs(runs: DataFrame) -> DataFrame:
    run_aggs = (F.min(name).alias(name) for name in ("key", "stretch"))
    return (
        runs.groupBy("anchor")
        .agg(F.sum("uses").alias("uses"), *run_aggs)
        .filter(F.col("uses") == 1)
    )


def _group_spans_by_document(spans: DataFrame) -> DataFrame:
    # A document's spans are spread across all tasks, so map-side aggregation would not reduce the shuffle.
    partitioned = spans.select("key", "stretch").repartition("key")
    return partitioned.groupBy("key").agg(F.collect_list("stretch").alias("singles"))


def _split_oversized_buckets(
    workspace: Workspace,
    fragments: DataFrame,
    window: int,
    anchor_lengths: list[int],
    max_bytes: int,
) -> DataFrame:
    """Split oversized buckets using progressively longer anchors, down to one distinct window per bucket if needed."""
    within_limit = []
    for anchor_bytes in anchor_lengths:
        sizes = fragments.groupBy("anchor").agg(F.sum(F.length("text")).alias("bytes"))
        oversized = Lookup(
            sizes.filter(F.col("bytes") > max_bytes).select("anchor"), ["anchor"]
        )
        if oversized.is_empty:
            return union_all([*within_limit, fragments])
        within_limit.append(oversized.join(fragments, "key", "left_anti"))
        to_split = _deduplicate_fragments(oversized.join(fragments, "key", "left_semi"))
        fragments = workspace.stage(
            map_batches(
                to_split,
                _split_fragments,
                _FRAGMENTS_SCHEMA,
                window=window,
                anchor_bytes=anchor_bytes,
            )
        )
    return union_all([*within_limit, _deduplicate_fragments(fragments)])


def _deduplicate_fragments(fragments: DataFrame) -> DataFrame:
    """Deduplicate fragments and sum their ``copies``. ``key`` and ``start`` are only meaningful for unique fragments."""
    source_aggs = (F.min(name).alias(name) for name in ("key", "start"))
    return fragments.groupBy("anchor", "text").agg(
        F.sum("copies").alias("copies"), *source_aggs
    )


def _emit_anchor_runs(batches: Batches, window: int, anchor_bytes: int) -> BatchResults:
    for batch in arrays.split_text_batches(batches):
        runs = find_anchor_runs(batch["text"], window, anchor_bytes)
        yield {
            "anchor": runs.anchor,
            "uses": runs.anchor_uses * batch["copies"].to_numpy()[runs.row],
            "key": batch["key"].take(runs.row),
            "stretch": runs.start << 32 | runs.end,
        }


def _extract_shared_anchor_fragments(
    batches: Batches, window: int, anchor_bytes: int
) -> BatchResults:
    for batch in arrays.split_text_batches(batches):
        runs = find_anchor_runs(batch["text"], window, anchor_bytes)
        unique_rows, unique_starts, _ = _unpack_spans(batch["singles"])
        is_unique = np.isin(
            runs.row << 32 | runs.start,
            unique_rows << 32 | unique_starts,
            assume_unique=True,
        )
        yield from _emit_fragments(
            batch, runs.take(~is_unique), np.zeros(len(batch), np.int64), window
        )


def _split_fragments(batches: Batches, window: int, anchor_bytes: int) -> BatchResults:
    for batch in arrays.split_text_batches(batches):
        runs = find_anchor_runs(batch["text"], window, anchor_bytes)
        yield from _emit_fragments(batch, runs, batch["start"].to_numpy(), window)


def _emit_fragments(
    batch: pa.RecordBatch, all_runs: AnchorRuns, text_starts: np.ndarray, window: int
) -> BatchResults:
    for start, end in arrays.split_by_weight(
        all_runs.end - all_runs.start + window, _FRAGMENT_BATCH_BYTES
    ):
        runs = all_runs.take(np.arange(start, end))
        fragments = {
            "anchor": runs.anchor,
            "copies": batch["copies"].take(runs.row),
            "key": batch["key"].take(runs.row),
            "start": text_starts[runs.row] + runs.start,
            "text": runs.fragments(batch["text"], window),
        }
        yield dict(
            zip(
                fragments,
                _deduplicate_fragment_batch(pa.record_batch(fragments)).columns,
            )
        )


def _deduplicate_fragment_batch(fragments: pa.RecordBatch) -> pa.RecordBatch:
    """Deduplicate fragments within one batch, like ``_deduplicate_fragments``, preserving row order."""
    codes = arrays.factorize(fragments["text"])
    copies = np.bincount(codes, fragments["copies"].to_numpy()).astype(np.int64)
    deduplicated = fragments.take(np.unique(codes, return_index=True)[1])
    return deduplicated.set_column(
        deduplicated.schema.get_field_index("copies"), "copies", pa.array(copies)
    )


def _sort_buckets(batches: Batches, window: int) -> BatchResults:
    for batch in arrays.rebatch_by_group(batches, "anchor"):
        bucket_offsets = arrays.find_run_offsets(batch["anchor"].to_numpy())
        _, offsets = arrays.get_bytes_and_offsets(batch["text"])
        for start, end in arrays.split_by_weight(
            np.diff(offsets[bucket_offsets]), _FRAGMENT_BATCH_BYTES
        ):
            yield _find_unique_windows(
                batch[bucket_offsets[start] : bucket_offsets[end]], window
            )


def _find_unique_windows(
    fragments: pa.RecordBatch, window: int
) -> dict[str, np.ndarray]:
    """Return the spans of windows that occur exactly once. ``fragments`` must contain complete buckets."""
    fragments = _deduplicate_fragment_batch(fragments)
    anchors = fragments["anchor"].to_numpy()
    is_unique_fragment = fragments["copies"].to_numpy() == 1
    # Skip buckets in which every fragment is duplicated, since they have no unique windows.
    is_candidate = np.isin(anchors, anchors[is_unique_fragment])
    fragments = fragments.filter(is_candidate)
    is_unique_fragment = is_unique_fragment[is_candidate]

    text, offsets = arrays.get_bytes_and_offsets(fragments["text"])
    window_counts = np.diff(offsets) - window + 1
    bucket_sizes = np.diff(
        arrays.sizes_to_offsets(window_counts)[
            arrays.find_run_offsets(anchors[is_candidate])
        ]
    )
    suffix_array, equals_previous = sort_suffixes(
        text, arrays.concat_ranges(offsets[:-1], window_counts), bucket_sizes, window
    )

    is_unique_window = np.zeros(len(text), bool)
    is_unique_window[suffix_array] = ~(equals_previous | np.roll(equals_previous, -1))
    boundaries = np.union1d(arrays.find_run_offsets(is_unique_window), offsets)
    rows = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    unique_indices = np.flatnonzero(
        is_unique_window[boundaries[:-1]] & is_unique_fragment[rows]
    )
    shift = (fragments["start"].to_numpy() - offsets[:-1])[rows[unique_indices]]
    return {
        "key": fragments["key"].to_numpy()[rows[unique_indices]],
        "stretch": (boundaries[unique_indices] + shift) << 32
        | (boundaries[unique_indices + 1] + shift),
    }


def _unpack_spans(span_lists: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and end of every packed span in a list column."""
    packed_spans = span_lists.flatten().to_numpy()
    rows = np.repeat(
        np.arange(len(span_lists)),
        pc.list_value_length(span_lists).fill_null(0).to_numpy(),
    )
    return rows, packed_spans >> 32, packed_spans & 0xFFFFFFFF


def _remove_repeated_ranges(batches: Batches, window: int) -> BatchResults:
    for batch in arrays.split_text_batches(batches):
        data, offsets = arrays.get_bytes_and_offsets(batch["text"])
        rows, starts, ends = _find_repeated_ranges(offsets, batch["singles"], window)
        ranges = pa.StructArray.from_arrays(
            [starts - offsets[rows], ends - offsets[rows]], ["start", "end"]
        )
        range_offsets = np.searchsorted(rows, np.arange(len(offsets)))
        boundaries = np.concatenate(
            ([0], np.column_stack((starts, ends)).ravel(), [len(data)])
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        yield {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(offsets),
            "removed": arrays.to_list_array(ranges, range_offsets),
            "kept": arrays.to_binary_array(
                data[keep_mask],
                offsets - arrays.sizes_to_offsets(ends - starts)[range_offsets],
            ),
        }


def _find_repeated_ranges(
    offsets: np.ndarray, unique_spans: pa.Array, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and end of each maximal range covered by repeated windows in the concatenated texts."""
    rows, starts, ends = _unpack_spans(unique_spans)
    # No window starts in a text's last window - 1 bytes. Repeats start in the gaps between these tails and unique spans.
    tail_starts = np.maximum(offsets[:-1], offsets[1:] - window + 1)
    gap_ends = np.sort(np.concatenate((offsets[rows] + starts, tail_starts)))
    gap_starts = np.sort(np.concatenate((offsets[rows] + ends, offsets[:-1])))
    is_gap = gap_starts < gap_ends
    starts = gap_starts[is_gap]
    ends = gap_ends[is_gap] + window - 1
    rows = np.searchsorted(offsets, starts, "right") - 1
    run_offsets = arrays.find_run_offsets(rows, np.cumsum(starts > np.roll(ends, 1)))
    return rows[run_offsets[:-1]], starts[run_offsets[:-1]], ends[run_offsets[1:] - 1]
