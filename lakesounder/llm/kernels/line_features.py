"""Line-level counts and features for distinguishing prose from boilerplate such as menus, banners and other noise."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakesounder.llm.kernels import arrays

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3

# Line feature weights before training. Positive weights favour classifying a line as content.
PRIOR_WEIGHTS = {
    "constant": 2.0,
    "length": 1.0,
    "is_short": -1.0,
    "symbols": -8.0,
    "shouting": -4.0,
    "exclaiming": -2.0,
    "digits": -3.0,
    "without_letters": -6.0,
    "repeated_words": -3.0,
    "ends_sentence": 0.5,
    "is_duplicate": -3.0,
    "is_first": 0.0,
    "is_last": 0.0,
}


class Lines(NamedTuple):
    """The non-blank lines of a batch of texts. Text i spans lines ``offsets[i]:offsets[i + 1]``."""

    content: pa.Array
    offsets: np.ndarray
    counts: dict[str, np.ndarray]
    features: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Lines:
        lines = pc.split_pattern(texts, "\n")
        non_blank = np.flatnonzero(arrays.matches(lines.flatten(), r"[^\x20\x09-\x0D]"))
        content = lines.flatten().take(non_blank)
        text_indices = pc.list_parent_indices(lines).to_numpy()[non_blank]
        offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        words = arrays.EncodedWords.of(content)
        vocabulary = words.vocabulary
        n_words = words.per_text

        symbol_counts = arrays.count_characters(vocabulary, SYMBOLS)
        is_repeated = _in_repeated_window(
            words.codes, text_indices[words.texts], len(vocabulary)
        )
        counts = {
            "n_words": n_words,
            "word_chars": words.total(pc.utf8_length(vocabulary).to_numpy()),
            "n_symbols": words.total(symbol_counts),
            "n_dup_lines": _mark_duplicates(
                text_indices * len(content) + arrays.factorize(content)
            ),
            "n_repeat_words": np.bincount(
                words.texts[is_repeated], minlength=len(content)
            ),
        }
        last_words = vocabulary.take(
            words.codes[arrays.sizes_to_offsets(n_words)[1:] - 1]
        )
        line_indices = np.arange(len(content))
        features = {
            "constant": np.ones(len(content)),
            "length": np.log10(np.minimum(n_words, 100)),
            "is_short": n_words <= 3,
            "symbols": words.total(symbol_counts > 0) / n_words,
            "shouting": words.total(
                pc.utf8_is_upper(vocabulary).to_numpy(zero_copy_only=False)
            )
            / n_words,
            "exclaiming": words.total(arrays.count_characters(vocabulary, "!?") > 0)
            / n_words,
            "digits": words.total(
                arrays.count_characters(vocabulary, string.digits) > 0
            )
            / n_words,
            "without_letters": words.total(~arrays.matches(vocabulary, r"\pL"))
            / n_words,
            "repeated_words": counts["n_repeat_words"] / n_words,
            "ends_sentence": arrays.matches(last_words, r"""[.!?。]["'”»)]?$"""),
            "is_duplicate": counts["n_dup_lines"],
            "is_first": line_indices == offsets[text_indices],
            "is_last": line_indices == offsets[text_indices + 1] - 1,
        }
        return cls(
            content,
            offsets,
            counts,
            np.column_stack([features[name] for name in PRIOR_WEIGHTS]),
        )

    def per_text(self, line_values: np.ndarray) -> np.ndarray:
        return np.diff(arrays.sizes_to_offsets(line_values)[self.offsets])


def _mark_duplicates(values: np.ndarray) -> np.ndarray:
    is_duplicate = np.ones(len(values), bool)
    is_duplicate[np.unique(values, return_index=True)[1]] = False
    return is_duplicate


def _in_repeated_window(
    codes: np.ndarray, text_indices: np.ndarray, vocabulary_size: int
) -> np.ndarray:
    """Return a mask of words covered by an n-gram of ``REPEAT_WINDOW`` words that repeats within the same text."""
    starts = np.flatnonzero(
        text_indices[: 1 - REPEAT_WINDOW] == text_indices[REPEAT_WINDOW - 1 :]
    )
    ngram_ids = text_indices[starts]
    # Each pass extends the n-grams by one word and keeps only those that still have a duplicate.
    for offset in range(REPEAT_WINDOW):
        ngram_ids = arrays.factorize(
            ngram_ids * vocabulary_size + codes.take(starts + offset)
        )
        repeated_indices = np.flatnonzero((np.bincount(ngram_ids) > 1).take(ngram_ids))
        starts = starts.take(repeated_indices)
        ngram_ids = ngram_ids.take(repeated_indices)
    is_covered = np.zeros(len(codes), bool)
    is_covered[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return is_covered
