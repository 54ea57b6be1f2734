"""Dense abuse detection features: lexicon density, second-person targeting, casing, punctuation and obfuscation."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakesounder.llm.kernels import arrays

# Second-person pronouns in English, French, German and Spanish.
SECOND_PERSON_PRONOUNS = (
    *("you", "your", "yours", "yourself", "you're", "u", "ur"),
    *("tu", "toi", "ton", "tes", "vous", "votre"),
    *("du", "dich", "dir", "dein", "deine", "euch"),
    *("tú", "tus", "usted", "ustedes", "vosotros"),
)
# Leetspeak digits and symbols, and the letters they replace.
LOOK_ALIKES = b"013457@$!"
MEANT_LETTERS = b"oieastasi"
# A term is either a full word or a stem (a prefix followed by a space) that matches all of its inflections.
STEM_LENGTHS = (4, 5, 6, 7)
CONTEXT_WINDOW_WORDS = 3
NUM_STYLE_FEATURES = 6

_EDGE_PUNCTUATION = string.punctuation + "¡¿«»“”„‘’…"
_OBFUSCATION_PATTERN = r"\pL[0-9@$*!#%]+\pL|(\pL[.\-_]){3}"
_DEOBFUSCATION_TABLE = np.frombuffer(
    bytes.maketrans(LOOK_ALIKES, MEANT_LETTERS), np.uint8
)


def get_term_forms(vocabulary: pa.Array) -> list[pa.Array]:
    """Return the normalized words, followed by their stems for each stem length (null where a word is too short)."""
    data, offsets = arrays.get_bytes_and_offsets(
        pc.utf8_trim(pc.utf8_lower(vocabulary), _EDGE_PUNCTUATION)
    )
    normalized = arrays.to_binary_array(_DEOBFUSCATION_TABLE.take(data), offsets).cast(
        pa.string()
    )
    lengths = pc.utf8_length(normalized)
    stems = (
        pc.utf8_rpad(pc.utf8_slice_codeunits(normalized, 0, length), length + 1)
        for length in STEM_LENGTHS
    )
    return [
        normalized,
        *(
            pc.if_else(pc.greater_equal(lengths, n), stem, None)
            for n, stem in zip(STEM_LENGTHS, stems)
        ),
    ]


class TextProfiles(NamedTuple):
    """Intermediate statistics for computing the features of a batch of texts. ``style`` has one row per text.

    The other fields have one entry per matched (text, lexicon term) pair. ``share`` is the fraction of the text's words
    that match the term. ``aimed_share`` counts only matches near a second-person pronoun, which may target the reader.
    """

    style: np.ndarray
    text: np.ndarray
    term: np.ndarray
    share: np.ndarray
    aimed_share: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, terms: pa.Array) -> TextProfiles:
        words = arrays.EncodedWords.of(texts)
        forms = get_term_forms(words.vocabulary)
        n_words = np.maximum(words.per_text, 1)
        is_pronoun = pc.is_in(forms[0], pa.array(SECOND_PERSON_PRONOUNS)).to_numpy(
            zero_copy_only=False
        )
        style_counts = (
            words.total(is_pronoun),
            words.total(
                arrays.count_characters(words.vocabulary, string.ascii_uppercase)
            ),
            words.total(
                pc.utf8_is_upper(words.vocabulary).to_numpy(zero_copy_only=False)
            ),
            words.total(arrays.count_characters(words.vocabulary, "!?")),
            words.total(arrays.matches(words.vocabulary, _OBFUSCATION_PATTERN)),
        )
        style = np.column_stack(
            [np.log(n_words), *(count / n_words for count in style_counts)]
        )

        vocab_term_ids = np.array(
            [pc.index_in(form, terms).fill_null(-1).to_numpy() for form in forms]
        )
        matched_positions = np.flatnonzero(
            (vocab_term_ids >= 0).any(axis=0).take(words.codes)
        )
        term_ids = vocab_term_ids[:, words.codes[matched_positions]]
        positions = matched_positions[np.nonzero(term_ids >= 0)[1]]
        context = np.clip(
            positions[:, None]
            + np.arange(-CONTEXT_WINDOW_WORDS, CONTEXT_WINDOW_WORDS + 1),
            0,
            len(words.codes) - 1,
        )
        is_targeted = (
            is_pronoun[words.codes[context]]
            & (words.texts[context] == words.texts[positions, None])
        ).any(axis=1)

        pairs, pair_ids = np.unique(
            words.texts[positions] << 32 | term_ids[term_ids >= 0], return_inverse=True
        )
        text_ids = pairs >> 32
        counts = np.bincount(pair_ids)
        targeted_counts = np.bincount(pair_ids, is_targeted)
        return cls(
            style,
            text_ids,
            pairs & 0xFFFFFFFF,
            counts / n_words[text_ids],
            targeted_counts / n_words[text_ids],
        )

    def features(self, lexicons: np.ndarray) -> np.ndarray:
        """Return the style features plus each lexicon's density, targeted density, total weight and maximum weight.

        Each row of ``lexicons`` holds the term weights of one lexicon.
        """
        columns = [self.style]
        for weights in lexicons[:, self.term]:
            for factor in (self.share, self.aimed_share, 1):
                columns.append(
                    np.bincount(self.text, weights * factor, len(self.style))
                )
            max_weights = np.zeros(len(self.style))
            np.maximum.at(max_weights, self.text, weights)
            columns.append(max_weights)
        return np.column_stack(columns)
