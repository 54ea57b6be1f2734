"""Word n-gram shingling with 64-bit hashes."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from lakesounder.llm.kernels.arrays import (
    HASH_MULTIPLIERS,
    EncodedWords,
    sizes_to_offsets,
    concat_ranges,
    find_run_offsets,
)


def build_shingle_sets(
    texts: pa.Array, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes and the text index of each hash. Only ASCII letters are lowercased.

    A text with fewer than ``ngram_size`` words produces a single shingle; a text with no words produces none.
    """
    words = EncodedWords.of(pc.ascii_lower(texts))
    word_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )

    # Zero-pad after each text so that short texts still form a full shingle.
    padded = np.zeros(len(words.codes) + (len(texts) + 1) * ngram_size, np.uint64)
    padded[np.arange(len(words.codes)) + words.texts * ngram_size] = word_hashes.take(
        words.codes
    )
    hashes = np.zeros(len(padded) - ngram_size, np.uint64)
    for offset in range(ngram_size):
        hashes += padded[offset : offset + len(hashes)]
        hashes *= HASH_MULTIPLIERS[0]
        hashes ^= hashes >> 32

    counts = np.maximum(words.per_text - ngram_size + 1, np.minimum(words.per_text, 1))
    shingles = hashes.view(np.int64).take(
        concat_ranges(sizes_to_offsets(words.per_text + ngram_size)[:-1], counts)
    )
    for start, end in pairwise(sizes_to_offsets(counts).tolist()):
        shingles[start:end].sort()
    text_indices = np.repeat(np.arange(len(texts)), counts)
    distinct_indices = find_run_offsets(shingles, text_indices)[:-1]
    return shingles.take(distinct_indices), text_indices.take(distinct_indices)
