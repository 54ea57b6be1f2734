"""Quality filtering for documents, based on their share of content versus boilerplate.

Two heuristic rules apply first: a document fails if it is very short or highly repetitive. A linear-chain conditional
random field then labels each line as content or boilerplate, taking neighbouring lines into account. The document is
kept if a large enough fraction of its characters is in content lines.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from lakesounder.llm.corpus import sample_labelled_documents, select_texts
from lakesounder.llm.kernels import arrays
from lakesounder.llm.kernels.crf import LinearChainCRF
from lakesounder.llm.kernels.line_features import PRIOR_WEIGHTS, Lines
from lakesounder.llm.tasks import Batches, BatchResults, map_batches
from lakesounder.scaling.frames import ensure_parallelism

# The untrained model's transition weights favour the same label for adjacent lines.
DEFAULT_LINE_MODEL = LinearChainCRF(np.array(list(PRIOR_WEIGHTS.values())), np.eye(2))

# In training, a short line found in at least this many good documents is treated as boilerplate (a banner or footer).
_BOILERPLATE_LINE_OCCURRENCES = 5
_BOILERPLATE_LINE_WORDS = 20
_LINES_PER_CHAIN = 32

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_QUALITY_SCHEMA = f"doc_id bigint, {' bigint, '.join(_COUNT_COLUMNS)} bigint, content_chars bigint, is_content array<boolean>"
_CHAINS_SCHEMA = (
    "doc_id bigint, first_line bigint, "
    "lines array<struct<features: array<float>, may_be_content: boolean, is_short: boolean, hash: bigint>>"
)


def fit_line_model(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = 5000
) -> LinearChainCRF:
    """Train the line classifier on documents that ``labels`` (doc_id, quality) marks as good or bad.

    All lines of a bad document count as boilerplate, as do the duplicate lines and frequent short lines of a good one.
    Documents are split into chains of 32 lines; ``max_training_rows`` limits both the documents read and the chains
    collected. Null and conflicting labels are ignored. With no labels, the result is ``DEFAULT_LINE_MODEL``.
    """
    quality_labels = labels.select("doc_id", F.col("quality").cast("boolean"))
    chains = map_batches(
        sample_labelled_documents(docs, quality_labels, "quality", max_training_rows),
        _build_training_chains,
        _CHAINS_SCHEMA,
    )
    sampled_chains = (
        chains.orderBy(F.xxhash64("first_line", "doc_id"))
        .limit(max_training_rows)
        .toArrow()["lines"]
    )
    features, may_be_content, is_short, hashes = pc.list_flatten(
        sampled_chains
    ).flatten()

    is_content_candidate = may_be_content.to_numpy()
    _, line_ids = np.unique(hashes.to_numpy(), return_inverse=True)
    is_boilerplate = is_short.to_numpy() & (
        np.bincount(line_ids, is_content_candidate)[line_ids]
        >= _BOILERPLATE_LINE_OCCURRENCES
    )
    return DEFAULT_LINE_MODEL.refined(
        pc.list_flatten(features)
        .to_numpy()
        .reshape(-1, len(PRIOR_WEIGHTS))
        .astype(float),
        (is_content_candidate & ~is_boilerplate).astype(np.int64),
        arrays.sizes_to_offsets(pc.list_value_length(sampled_chains).to_numpy()),
    )


def evaluate_quality(
    docs: DataFrame,
    model: LinearChainCRF = DEFAULT_LINE_MODEL,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_content_share: float = 0.5,
) -> DataFrame:
    """Return the quality metrics, line labels and ``kept`` flag for every row.

    Words are split on ASCII whitespace and lines on line feeds. ``word_chars`` counts code points, ``n_symbols`` the
    characters ``#*$%&|<>``, ``n_dup_lines`` the duplicates of earlier lines, and ``n_repeat_words`` the words in
    trigrams that occur more than once in the text. ``is_content`` has one label per non-blank line.
    A null or blank text has all-zero metrics, fails the heuristic rules and is not kept.
    """
    labelled = map_batches(
        ensure_parallelism(select_texts(docs)),
        _label_lines,
        _QUALITY_SCHEMA,
        model=model,
    )
    n_words = F.col("n_words")
    fails_rules = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    content_share = F.col("content_chars") / F.greatest("word_chars", F.lit(1))
    return labelled.select(
        "doc_id",
        *_COUNT_COLUMNS,
        fails_rules.alias("base_failed"),
        (~fails_rules & (content_share >= min_content_share)).alias("kept"),
        content_share.alias("content_share"),
        "is_content",
    )


def _label_lines(batches: Batches, model: LinearChainCRF) -> BatchResults:
    for batch in arrays.split_text_batches(batches):
        lines = Lines.of(batch["text"])
        is_content = model.decode(lines.features, lines.offsets)
        yield {
            "doc_id": batch["doc_id"],
            **{name: lines.per_text(lines.counts[name]) for name in _COUNT_COLUMNS},
            "content_chars": lines.per_text(lines.counts["word_chars"] * is_content),
            "is_content": arrays.to_list_array(is_content, lines.offsets),
        }


def _build_training_chains(batches: Batches) -> BatchResults:
    for batch in arrays.split_text_batches(batches):
        lines = Lines.of(batch["text"])
        n_lines = len(lines.content)
        doc_indices = np.repeat(np.arange(len(batch)), np.diff(lines.offsets))
        line_numbers = np.arange(n_lines) - lines.offsets[doc_indices]
        chain_starts = np.flatnonzero(line_numbers % _LINES_PER_CHAIN == 0)
        line_bytes = lines.content.cast(pa.binary()).to_pylist()
        fields = {
            "features": arrays.to_list_array(
                lines.features.ravel(), np.arange(n_lines + 1) * len(PRIOR_WEIGHTS)
            ),
            "may_be_content": batch["label"].to_numpy(zero_copy_only=False)[doc_indices]
            & ~lines.counts["n_dup_lines"],
            "is_short": lines.counts["n_words"] <= _BOILERPLATE_LINE_WORDS,
            "hash": np.fromiter(
                map(xxh3_64_intdigest, line_bytes), np.uint64, n_lines
            ).view(np.int64),
        }
        yield {
            "doc_id": batch["doc_id"].take(doc_indices[chain_starts]),
            "first_line": line_numbers[chain_starts],
            "lines": arrays.to_list_array(
                pa.StructArray.from_arrays(list(fields.values()), list(fields)),
                [*chain_starts, n_lines],
            ),
        }
