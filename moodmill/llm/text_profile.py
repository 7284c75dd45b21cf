"""Extract text features in the range [0, 1] for quality classification.

Extraction is vectorized per batch, with no per-word objects, to keep time and memory use low on long texts.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from moodmill.llm.batches import (
    unflatten_bytes,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    runs,
    segment_sums,
)
from moodmill.llm.quality_rules import STOP_WORDS

# Character classes used for ratio features: uppercase letters, digits, punctuation, and markup or spam symbols.
CHARACTER_CLASSES = (string.ascii_uppercase, string.digits, ".,;:!?", "#*$%&|<>")

# Text length, plus ten ratios and their square roots, which let a linear model fit nonlinear effects.
N_FEATURES = 21

_LONG_WORD_BYTES = 12


def profile(texts: pa.Array) -> pa.Array:
    """Compute :data:`N_FEATURES` features for each text independently. All features are 0 for an empty text.

    The ratios are mean word length; the share of each character class, stop words, repeated word trigrams and
    repeated lines; lines per word; and the share of lines that end a sentence.
    """
    data, offsets = flatten_bytes(texts)
    non_whitespace = ~_is_one_of(data, string.whitespace)
    words, word_offsets = _extract_byte_runs(data, non_whitespace, offsets)
    lines, line_offsets = _extract_byte_runs(data, ~_is_one_of(data, "\r\n"), offsets)
    n_bytes = segment_sums(non_whitespace, offsets)
    n_words = np.diff(word_offsets)
    n_lines = np.diff(line_offsets)

    is_stop_word = pc.is_in(pc.utf8_lower(words.dictionary), pa.array(STOP_WORDS)).take(
        words.indices
    )
    ends_sentence = pc.match_substring_regex(lines.dictionary, r"[^.][.!?]\s*$").take(
        lines.indices
    )
    fractions = [
        (n_bytes, _LONG_WORD_BYTES * n_words),
        *(
            (segment_sums(_is_one_of(data, char_class), offsets), n_bytes)
            for char_class in CHARACTER_CLASSES
        ),
        (segment_sums(np.asarray(is_stop_word), word_offsets), n_words),
        (_count_repeated_ngrams(words, word_offsets, width=3), n_words),
        (_count_repeated_ngrams(lines, line_offsets, width=1), n_lines),
        (n_lines, n_words),
        (segment_sums(np.asarray(ends_sentence), line_offsets), n_lines),
    ]
    ratios = np.column_stack(
        [numerator / np.maximum(denominator, 1) for numerator, denominator in fractions]
    )
    features = np.column_stack([np.log1p(n_words) / 8, ratios, np.sqrt(ratios)]).clip(
        max=1
    )
    return to_list_array(features.ravel(), np.arange(len(texts) + 1) * N_FEATURES)


def _is_one_of(data: np.ndarray, characters: str) -> np.ndarray:
    return np.frombuffer(
        data.tobytes().translate(bytes(chr(byte) in characters for byte in range(256))),
        bool,
    )


def _extract_byte_runs(
    data: np.ndarray, mask: np.ndarray, offsets: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the byte runs selected by ``mask`` as dictionary-encoded strings, and each text's first run index."""
    starts, ends = runs(mask, offsets)
    tokens = unflatten_bytes(data[mask], lengths_to_offsets(ends - starts)).view(
        pa.large_string()
    )
    return tokens.dictionary_encode(), np.searchsorted(starts, offsets)


def _count_repeated_ngrams(
    tokens: pa.DictionaryArray, offsets: np.ndarray, width: int
) -> np.ndarray:
    """Count, per text, the occurrences of n-grams of ``width`` tokens that appear in it more than once."""
    token_ids = tokens.indices.to_numpy()
    lengths = np.diff(offsets)
    remaining = np.repeat(offsets[1:], lengths) - np.arange(len(token_ids))
    # Seed each n-gram id with its text's index, then dictionary-encode it again after appending each token.
    ngram_ids = np.repeat(np.arange(len(lengths)), lengths)
    for shift in range(width):
        packed = ngram_ids.astype(np.int64) << 32 | np.where(
            remaining > shift, np.roll(token_ids, -shift) + 1, 0
        )
        ngram_ids = pa.array(packed).dictionary_encode().indices.to_numpy()
    return segment_sums(np.bincount(ngram_ids)[ngram_ids] > 1, offsets)
