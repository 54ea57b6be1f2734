"""Batch tokenization using a tokenizer definition from the ``tokenizers`` library."""

from __future__ import annotations

import string
from itertools import chain, product
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from xxhash import xxh3_64_intdigest

from lakesounder.llm.kernels.arrays import (
    EncodedWords,
    to_binary_array,
    get_bytes_and_offsets,
    matches,
    sizes_to_offsets,
    concat_ranges,
)

# Memory budget per Python worker for cached words and their token ids: about two million typical words.
MAX_REMEMBERED_BYTES = 48 * 2**20
# Number of hash slots in the word cache. A word evicted from its slot is re-encoded.
SLOTS = 2**22

# A plain word contains only Latin-1 letters. The punctuation marks are those that most often follow a word.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = ".,"
_PLAIN_WORD_PATTERN = f"^[{_LETTERS}]+$"
_LETTERS_IN_UTF8 = [int.from_bytes(letter.encode()) for letter in _LETTERS]

_WORDS_PER_CALL = 256
_PROBE_TEXTS = (
    "It's a test.\n\tTwo  lines,\r\n12 345 -- naïve ́ ΟΔΟΣ 语言 ",
    " x\x0by\x0cz",
    "a a\na",
)


class Encoder:
    """Produces the same token ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    If the tokenizer drops whitespace and encodes words independently, each distinct word is encoded once and cached.
    If it also normalizes plain words character by character and splits off trailing punctuation, those words are cached
    without the punctuation and passed directly to its model. Both properties are probed when the tokenizer is loaded.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = max(self._tokenizer.get_vocab().values()) + 1
        added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self.by_word = all(
            self._ids(text) == [i for word in text.split() for i in self._ids(word)]
            for text in chain(_PROBE_TEXTS, added)
        )
        self.spellings = self._spellings(added) if self.by_word else None
        self._slots = np.full(SLOTS, -1, np.int32)
        self._words = pa.array([], pa.string())
        self._word_ids = np.empty(0, np.min_scalar_type(self.vocabulary_size - 1))
        self._word_offsets = np.zeros(1, np.int32)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` appended to each text, and the per-text offsets."""
        if self.by_word:
            ids, offsets = self._encode_by_word(texts)
        else:
            ids_per_text = [
                np.array(self._ids(text), np.uint32) for text in texts.to_pylist()
            ]
            ids, offsets = np.concatenate(ids_per_text), sizes_to_offsets(
                [len(ids) for ids in ids_per_text]
            )
        return np.insert(
            ids.astype(np.uint32), offsets[1:], end_id
        ), offsets + np.arange(len(offsets))

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _pieces(self, text: str) -> list[str]:
        """Normalize and pre-tokenize a text into the pieces passed to the tokenizer's model."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
        )

    def _spellings(self, added_tokens: list[str]) -> dict[int, str] | None:
        """Build a translation table that reproduces normalization and pre-tokenization for plain words.

        Returns None if an added token could interfere or the table is incorrect for any probed character pair.
        """
        if any(
            token.isalpha() or set(token) & set(_PUNCTUATION) for token in added_tokens
        ):
            return None
        table = {
            ord(c): " " * (c in _PUNCTUATION) + "".join(self._pieces(c))
            for c in _LETTERS + _PUNCTUATION
        }
        letter_pairs = (letter + letter.join(_LETTERS) for letter in _LETTERS)
        probe = " ".join(
            chain(letter_pairs, map("".join, product(_LETTERS, _PUNCTUATION)))
        )
        return (
            table if probe.translate(table).split(" ") == self._pieces(probe) else None
        )

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = EncodedWords.of(
            (_separate_punctuation(texts) if self.spellings else texts).cast(
                pa.string()
            )
        )
        cache_idx = self._places_of(words.vocabulary)
        starts = self._word_offsets[cache_idx]
        token_counts = (self._word_offsets[cache_idx + 1] - starts).take(words.codes)
        ids = self._word_ids.take(concat_ranges(starts.take(words.codes), token_counts))
        return ids, sizes_to_offsets(token_counts)[sizes_to_offsets(words.per_text)]

    def _places_of(self, vocabulary: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and caching any misses."""
        while (
            self._words.nbytes + self._word_ids.nbytes + self._word_offsets.nbytes
            > MAX_REMEMBERED_BYTES
        ):
            # Evict the newer half of the cache, since frequent words tend to be seen early.
            n_retained = len(self._words) // 2
            self._words, self._word_offsets = (
                self._words[:n_retained],
                self._word_offsets[: n_retained + 1],
            )
            self._word_ids = self._word_ids[: self._word_offsets[-1]]
            self._slots[self._slots >= n_retained] = -1
        word_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        slots = np.fromiter(
            map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        ) % len(self._slots)
        cache_idx = self._slots[slots]
        is_cached = pc.equal(
            self._words.take(pa.array(cache_idx, mask=cache_idx < 0)), vocabulary
        ).fill_null(False)
        misses = np.flatnonzero(~is_cached.to_numpy(zero_copy_only=False))

        is_plain = matches(vocabulary.take(misses), _PLAIN_WORD_PATTERN) & (
            self.spellings is not None
        )
        plain_misses = misses[is_plain]
        other_misses = misses[~is_plain]
        cache_idx[np.concatenate((plain_misses, other_misses))] = len(
            self._words
        ) + np.arange(len(misses))
        self._remember(vocabulary.take(plain_misses), vocabulary.take(other_misses))
        self._slots[slots[misses]] = cache_idx[misses]
        return cache_idx

    def _remember(self, plain_words: pa.Array, other_words: pa.Array) -> None:
        encoded = [(self._word_ids, np.empty(0, np.int64))]
        for words, encode in (plain_words, self._encode_plain_words), (
            other_words,
            self._encode_any_words,
        ):
            word_list = words.to_numpy(zero_copy_only=False).tolist()
            encoded += (
                encode(word_list[i : i + _WORDS_PER_CALL])
                for i in range(0, len(word_list), _WORDS_PER_CALL)
            )
        ids, token_counts = map(np.concatenate, zip(*encoded))
        new_offsets = len(self._word_ids) + np.cumsum(token_counts, dtype=np.int32)
        self._words = pa.concat_arrays([self._words, plain_words, other_words])
        self._word_ids, self._word_offsets = ids, np.concatenate(
            (self._word_offsets, new_offsets)
        )

    def _encode_any_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count for each word."""
        encoding = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        word_ends = np.cumsum([len(word) + 1 for word in words])
        word_indices = np.searchsorted(
            word_ends, [end for _, end in encoding.offsets], "right"
        )
        return np.array(encoding.ids, self._word_ids.dtype), np.bincount(
            word_indices, minlength=len(words)
        )

    def _encode_plain_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        tokens = list(
            map(
                self._tokenizer.model.tokenize,
                " ".join(words).translate(self.spellings).split(" "),
            )
        )
        ids = np.fromiter(
            map(attrgetter("id"), chain.from_iterable(tokens)), self._word_ids.dtype
        )
        return ids, np.fromiter(map(len, tokens), np.int64, len(tokens))


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space before each ``_PUNCTUATION`` character that follows a letter and precedes a space or newline."""
    data, offsets = get_bytes_and_offsets(texts)
    punct_idx = 2 + np.flatnonzero(
        np.logical_or.reduce([data[2:-1] == ord(char) for char in _PUNCTUATION])
    )
    prev_bytes = data[punct_idx - 1]
    next_bytes = data[punct_idx + 1]
    prev_chars = np.where(
        prev_bytes < 0x80,
        prev_bytes,
        data[punct_idx - 2].astype(np.uint16) << 8 | prev_bytes,
    )
    punct_idx = punct_idx[
        np.isin(prev_chars, _LETTERS_IN_UTF8) & np.isin(next_bytes, list(b" \n"))
    ]
    return to_binary_array(
        np.insert(data, punct_idx, ord(" ")),
        offsets + np.searchsorted(punct_idx, offsets),
    )
