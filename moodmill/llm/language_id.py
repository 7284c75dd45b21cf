"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each language has a sample text and a suffix automaton built from it. A document is split greedily into the longest
phrases that occur in the sample. Encoding a phrase costs log2(sample length) bits, which makes samples of different
lengths comparable. The language that needs the fewest bits is the prediction.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.llm.batches import (
    flatten_bytes,
    map_texts,
    lengths_to_offsets,
    to_struct_array,
    segment_sums,
    sanitized_text,
)
from moodmill.llm.documents import draw, matches
from moodmill.operators.joins import join_lookup
from moodmill.operators.ordering import top_k_per_group
from moodmill.sources.tables import collect_model_table

UNDETERMINED = "und"

# An automaton takes about 15 MB in every Python worker.
MAX_LANGUAGES = 128

# Texts are parsed in blocks of this many bytes, vectorized across a batch. Phrases never cross a block boundary.
BLOCK_BYTES = 256

# Cost of a byte that is absent from a sample: higher than any phrase, and the same for every language.
_UNSEEN_BITS = 24

# Phrases are not independent, so it takes a difference of this many bits to double a language's odds.
_BITS_PER_DOUBLING = 4

_PADDING, _UNSEEN = 0, 1
_SPACE = ord(" ")
_NORMALISATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else _SPACE for byte in range(256)
)


class SuffixAutomaton:
    """Automaton that accepts the substrings of a sample. On a mismatch, its transition table starts a new phrase."""

    def __init__(self, sample: bytes):
        alphabet = {
            byte: symbol for symbol, byte in enumerate(sorted(set(sample)), start=2)
        }
        self.symbols = bytes(
            [_PADDING, *(alphabet.get(byte, _UNSEEN) for byte in range(1, 256))]
        )
        self.phrase_bits = math.log2(len(sample) + 1)
        edges = _build_automaton_edges(sample.translate(self.symbols))
        width = len(alphabet) + 2

        # Each transition packs the next state's row offset with a new-phrase flag in the lowest bit.
        transitions = np.empty((len(edges), width), np.int32)
        transitions[:] = [
            edges[0].get(symbol, 0) * width << 1 | 1 for symbol in range(width)
        ]
        transitions[:, _PADDING] = 0
        for state, state_edges in enumerate(edges[1:], start=1):
            for symbol, target in state_edges.items():
                transitions[state, symbol] = target * width << 1
        self.moves = transitions.ravel()

    def parse(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase count and unseen byte count for each zero-padded column of ``blocks``."""
        symbols = np.frombuffer(
            blocks.tobytes().translate(self.symbols), np.uint8
        ).reshape(blocks.shape)
        transition, n_phrase_starts = np.zeros((2, blocks.shape[1]), np.int32)
        for symbol_row in symbols:
            transition = self.moves.take((transition >> 1) + symbol_row)
            n_phrase_starts += transition & 1
        n_unseen = (symbols == _UNSEEN).sum(axis=0, dtype=np.uint16)
        return n_phrase_starts - n_unseen, n_unseen


@dataclass(frozen=True)
class LanguageModel:
    """A sample text for each language. Only the samples are broadcast; each worker builds the automata once."""

    samples: dict[str, bytes]

    def __reduce__(self):
        return LanguageModel, (self.samples,)

    @cached_property
    def automata(self) -> list[SuffixAutomaton]:
        return [SuffixAutomaton(sample) for sample in self.samples.values()]

    def identify(self, texts: pa.Array) -> pa.Array:
        if not self.samples:
            nulls = pa.nulls(len(texts), pa.float64())
            return to_struct_array(
                lang_pred=pa.repeat(UNDETERMINED, len(texts)),
                score=np.zeros(len(texts)),
                entropy=nulls,
            )
        text_bytes, offsets = normalise(texts)
        blocks, block_offsets = _split_into_blocks(text_bytes, offsets)
        counts = [
            [segment_sums(count, block_offsets) for count in automaton.parse(blocks)]
            for automaton in self.automata
        ]
        n_phrases, n_unseen = np.transpose(counts, (1, 2, 0))
        bits = (
            n_phrases * [automaton.phrase_bits for automaton in self.automata]
            + n_unseen * _UNSEEN_BITS
        )
        best_idx = bits.argmin(axis=1)
        min_bits = bits.min(axis=1)
        n_bytes = np.maximum(np.diff(offsets), 1)
        coverage = 1 - n_unseen[np.arange(len(texts)), best_idx] / n_bytes
        score = coverage / np.exp2((min_bits[:, None] - bits) / _BITS_PER_DOUBLING).sum(
            axis=1
        )
        has_letter = pc.match_substring_regex(texts, r"\pL")
        return to_struct_array(
            lang_pred=pc.if_else(
                has_letter, pa.array(list(self.samples)).take(best_idx), UNDETERMINED
            ),
            score=pc.if_else(has_letter, score, 0.0),
            entropy=pc.if_else(has_letter, min_bits / n_bytes, None),
        )


def fit_language_model(
    labelled_docs: DataFrame,
    docs_per_language: int = 512,
    passages_per_language: int = 400,
) -> LanguageModel:
    """Build a sample text for each language from the columns ``doc_id``, ``text`` and ``lang``.

    About ``docs_per_language`` documents are sampled by hash and split into passages of up to 256 characters. At most
    ``passages_per_language`` distinct passages form the sample. Rows with no language or no letters yield no passages.
    """
    docs = labelled_docs.filter(F.col("lang").isNotNull()).select(
        "lang", "text", draw("doc_id", "text").alias("draw")
    )
    docs_with_counts = join_lookup(
        docs, docs.groupBy("lang").count(), ["lang"], salt_by="draw"
    )
    sampled = docs_with_counts.filter(
        F.col("draw") * F.col("count") < docs_per_language
    )
    passages = sampled.select(
        "lang",
        F.explode(matches(sanitized_text(), r"\p{L}[^\n]{0,255}+")).alias("passage"),
    )
    top_passages = top_k_per_group(
        passages.distinct(),
        ["lang"],
        [draw("passage"), "passage"],
        passages_per_language,
    )
    texts = top_passages.groupBy("lang").agg(
        F.concat_ws(" ", F.sort_array(F.collect_list("passage"))).alias("text")
    )
    table = collect_model_table(texts, "the list of languages", MAX_LANGUAGES).sort_by(
        "lang"
    )
    return LanguageModel(
        {
            row["lang"]: normalise(pa.array([row["text"]]))[0].tobytes()
            for row in table.to_pylist()
        }
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``entropy`` (bits per byte) for each row, without a shuffle.

    The score is the predicted language's probability among the known languages, times the fraction of the text's
    bytes that occur in its sample, so an unknown script scores low. Ties go to the language that sorts first. Null
    texts, texts with no letters, and all texts if the model is empty get ``und``, a score of 0 and null entropy.
    """
    return docs.select(
        "doc_id", _predict_language(docs.sparkSession, model).alias("found")
    ).select("doc_id", "found.*")


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.3
) -> DataFrame:
    """Return the rows whose language score is above ``min_score``, with all their columns."""
    return docs.filter(_predict_language(docs.sparkSession, model)["score"] > min_score)


def normalise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased UTF-8 bytes and text offsets, collapsing each run of ASCII non-letters to one space."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    normalised = np.frombuffer(data.tobytes().translate(_NORMALISATION_TABLE), np.uint8)
    is_extra_space = np.zeros(len(normalised) + 1, bool)
    is_extra_space[1:-1] = (normalised[1:] == _SPACE) & (normalised[:-1] == _SPACE)
    is_extra_space[offsets] = False
    return normalised[~is_extra_space[:-1]], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    return map_texts(
        spark, model.identify, "lang_pred string, score double, entropy double"
    )


def _split_into_blocks(
    text_bytes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one zero-padded block per column, and the column offset of each text."""
    block_offsets = lengths_to_offsets(-(-np.diff(offsets) // BLOCK_BYTES))
    padded = np.zeros(block_offsets[-1] * BLOCK_BYTES, np.uint8)
    for start, stop, target in zip(
        offsets.tolist(), offsets[1:].tolist(), (block_offsets * BLOCK_BYTES).tolist()
    ):
        padded[target : target + stop - start] = text_bytes[start:stop]
    return np.ascontiguousarray(padded.reshape(-1, BLOCK_BYTES).T), block_offsets


def _build_automaton_edges(symbols: bytes) -> list[dict[int, int]]:
    """Build the edges of each suffix automaton state, using the online construction of Blumer et al. (1985)."""
    edges, links, lengths, last = [{}], [-1], [0], 0

    def add_state(state_edges: dict[int, int], link: int, length: int) -> int:
        edges.append(state_edges)
        links.append(link)
        lengths.append(length)
        return len(edges) - 1

    for symbol in symbols:
        state = last
        last = add_state({}, 0, lengths[last] + 1)
        while state >= 0 and symbol not in edges[state]:
            edges[state][symbol] = last
            state = links[state]
        if state < 0:
            continue
        target = links[last] = edges[state][symbol]
        if lengths[target] > lengths[state] + 1:
            clone = links[target] = links[last] = add_state(
                dict(edges[target]), links[target], lengths[state] + 1
            )
            while state >= 0 and edges[state].get(symbol) == target:
                edges[state][symbol] = clone
                state = links[state]
    return edges
