"""Toxicity scoring based on fuzzy lexicon matching.

The lexicon is learned from labelled documents. Each match is weighted by its context: quoted or reported speech
is down-weighted, and abuse directed at the reader is up-weighted. A logistic regression converts the weighted
matches of each text into a score.
"""

from __future__ import annotations

import math
import sys
import unicodedata
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.llm.batches import (
    flatten_bytes,
    to_list_array,
    map_texts,
    lengths_to_offsets,
    runs,
    to_struct_array,
    sanitized_text,
)
from moodmill.llm.documents import sample_labelled_documents, let, matches
from moodmill.llm.lexicon import FuzzyLexicon
from moodmill.llm.logistic import collect_examples, fit_logistic, log_odds, probability
from moodmill.sources.storage import materialize
from moodmill.sources.tables import collect_model_table

# Seed lexicon of common English insults, used even without labelled data.
INSULTS = (
    "asshole",
    "bastard",
    "cretin",
    "dumbass",
    "idiot",
    "imbecile",
    "moron",
    "scumbag",
    "stupid",
)

# Cue words for second-person address and reported speech, in English, German, French and Spanish.
SECOND_PERSON_WORDS = tuple(
    "you your yourself dich dir dein bist tu toi vous tú eres usted".split()
)
REPORTED_SPEECH_WORDS = tuple("""
    said says called calling wrote quoted word term insult slur
    sagte nannte schrieb wort beleidigung dit traité écrit mot insulte dijo llamó escribió palabra insulto
    """.split())

# Leetspeak substitutions. Non-digit symbols are part of a word only when they appear between two letters.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
    "*": "*",
}
QUOTES = "\"'“”„‘’«»"

# In words: the maximum distance from a match to a cue and to a quotation mark, and the passage length.
CUE_WINDOW = 4
QUOTE_WINDOW = 12
PASSAGE_WORDS = 50

# Match weight multipliers.
QUOTED = 0.1
REPORTED = 0.3
ADDRESSED = 1.5
MISSPELLED = 0.8

# Priors: the expected number of abusive terms in a vocabulary, and the fraction of their uses that are harmless.
_EXPECTED_TERMS, _HARMLESS_USES = 100, 0.05
_MIN_TERM_WEIGHT = 0.15
_PRIOR_WEIGHTS = (-4.0, 1.5, 1.0, 1.0, 0.0)

_EVIDENCE_SCHEMA = (
    "n_words bigint, abuse double, peak double, mentioned double, "
    "matches array<struct<start bigint, end bigint, term string, edits int, quoted boolean, weight double>>"
)


class AbuseMatcher:
    """Finds fuzzy matches of weighted ``terms`` and adjusts their weights for context.

    Terms of four or more letters allow up to ``max_edits`` edits. ``allowlist`` maps harmless words to the term they
    resemble. Allowlisted words never match, and each one lowers the weight of that term's other misspellings.
    """

    def __init__(
        self,
        terms: Mapping[str, float],
        max_edits: int = 1,
        allowlist: Mapping[str, str] | None = None,
    ):
        self.terms = sorted(terms, key=lambda term: (-terms[term], term))
        allowlist_counts = Counter((allowlist or {}).values())
        self._weights = np.array([terms[term] for term in self.terms])
        self._trust = np.array(
            [MISSPELLED / (1 + allowlist_counts[term]) for term in self.terms]
        )
        exact_words = [
            *SECOND_PERSON_WORDS,
            *REPORTED_SPEECH_WORDS,
            *sorted(allowlist or ()),
        ]
        edit_limits = [max_edits if len(term) >= 4 else 0 for term in self.terms] + [
            0
        ] * len(exact_words)
        self._lexicon = FuzzyLexicon([*self.terms, *exact_words], edit_limits)

    def misspelled_terms(self, words: pa.Array) -> pa.Array:
        """Return the term that each word matches as a misspelling, or null if there is none."""
        code_points, offsets = _to_code_points(words)
        entries, edits = self._lexicon.match(
            _build_normalisation_table()[code_points], offsets[:-1], offsets[1:]
        )
        return pa.array(self.terms, pa.string()).take(
            pa.array(entries, mask=edits == 0)
        )

    def evidence(self, texts: pa.Array) -> pa.Array:
        code_points, offsets = _to_code_points(texts)
        normalised, starts, ends = _split_words(code_points, offsets)
        entries, edits = self._lexicon.match(normalised, starts, ends)
        word_offsets = np.searchsorted(starts, offsets)
        cue_ids = entries - len(self.terms)
        hits = np.flatnonzero((entries >= 0) & (cue_ids < 0))
        rows = np.searchsorted(word_offsets, hits, "right") - 1
        term_ids = entries[hits]
        edits = edits[hits]

        def get_window(radius: int) -> tuple[np.ndarray, np.ndarray]:
            return np.maximum(hits - radius, word_offsets[rows]), np.minimum(
                hits + radius + 1, word_offsets[rows + 1]
            )

        def has_cue(first_cue: int, n_cues: int) -> np.ndarray:
            cue_positions = np.flatnonzero(
                (cue_ids >= first_cue) & (cue_ids < first_cue + n_cues)
            )
            lower, upper = np.searchsorted(cue_positions, get_window(CUE_WINDOW))
            return upper > lower

        is_quoted = _is_quoted(
            code_points, offsets, starts, ends, hits, *get_window(QUOTE_WINDOW)
        )
        base_weights = self._weights[term_ids] * self._trust[term_ids] ** edits
        intent_factor = np.where(is_quoted, QUOTED, 1) * np.where(
            has_cue(len(SECOND_PERSON_WORDS), len(REPORTED_SPEECH_WORDS)), REPORTED, 1
        )
        # Use integer thousandths so that sums are exact and independent of the other texts in the batch.
        weights = np.rint(
            1000
            * base_weights
            * intent_factor
            * np.where(has_cue(0, len(SECOND_PERSON_WORDS)), ADDRESSED, 1)
        ).astype(np.int64)
        prefix_sums = lengths_to_offsets(weights)
        hit_offsets = np.searchsorted(hits, word_offsets)
        peaks = np.zeros(len(texts), np.int64)
        np.maximum.at(
            peaks,
            rows,
            prefix_sums[np.searchsorted(hits, get_window(PASSAGE_WORDS - 1)[1])]
            - prefix_sums[:-1],
        )
        match_structs = to_struct_array(
            start=starts[hits] - offsets[rows],
            end=ends[hits] - offsets[rows],
            term=pa.array(self.terms, pa.string()).take(term_ids),
            edits=edits,
            quoted=is_quoted,
            weight=weights / 1000,
        )
        return to_struct_array(
            n_words=np.diff(word_offsets),
            abuse=np.diff(prefix_sums[hit_offsets]) / 1000,
            peak=peaks / 1000,
            mentioned=np.bincount(
                rows, base_weights * (1 - intent_factor), len(texts)
            ).astype(float),
            matches=to_list_array(match_structs, hit_offsets),
        )


@dataclass(frozen=True)
class ToxicityModel:
    finder: AbuseMatcher
    weights: tuple[float, ...] = _PRIOR_WEIGHTS


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    known_terms: Sequence[str] = INSULTS,
    max_edits: int = 1,
    max_rows: int = 50_000,
) -> ToxicityModel:
    """Fit the lexicon and logistic regression on up to ``max_rows`` documents with ``toxic`` 0 or 1 in ``labels``.

    Word counts for the sample are computed in Spark. Without labels, falls back to ``known_terms`` and default weights.
    """
    spark = docs.sparkSession
    sample_df = sample_labelled_documents(docs, labels, "toxic", max_rows)
    vocabulary_df = materialize(_count_words(sample_df), "vocabulary")
    terms = _select_abusive_terms(vocabulary_df) | {
        term.lower(): 1.0 for term in known_terms
    }

    matched_term = map_texts(
        spark, AbuseMatcher(terms, max_edits).misspelled_terms, "string"
    )
    clean_words_df = vocabulary_df.filter(F.col("clean_uses") > 0).select(
        F.col("word").alias("text")
    )
    allowlist = collect_model_table(
        clean_words_df.select("text", matched_term.alias("term")).dropna(),
        "the innocent words",
    )
    matcher = AbuseMatcher(terms, max_edits, dict(zip(*allowlist.to_pydict().values())))

    evidence_df = sample_df.withColumn("evidence", _extract_evidence(spark, matcher))
    features, targets = collect_examples(
        evidence_df, _features(F.col("evidence")), max_rows
    )
    return ToxicityModel(
        matcher, fit_logistic(features, targets, _PRIOR_WEIGHTS, penalty=1.0)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 and the ``matches`` for each input row, without a shuffle.

    Each match has ``start`` and ``end`` code point offsets, ``term``, ``edits``, ``quoted`` and its final ``weight``.
    Ties in edit distance go to the highest-weighted term. Null and empty texts score the same as texts without
    matches. The score depends only on the text, so duplicate rows get identical scores.
    """
    evidence_df = docs.select(
        "doc_id", _extract_evidence(docs.sparkSession, model.finder).alias("evidence")
    )
    score = probability(log_odds(model.weights, _features(F.col("evidence"))))
    return evidence_df.select("doc_id", score.alias("score"), "evidence.matches")


def _extract_evidence(spark: SparkSession, matcher: AbuseMatcher) -> Column:
    return map_texts(spark, matcher.evidence, _EVIDENCE_SCHEMA)


def _features(evidence: Column) -> list[Column]:
    """Build the features: total match weight, peak passage weight, weight per 100 words, and quoted/reported weight."""
    density = F.least(
        100 * evidence["abuse"] / (evidence["n_words"] + PASSAGE_WORDS), F.lit(3.0)
    )
    return [
        F.log1p(evidence["abuse"]),
        F.log1p(evidence["peak"]),
        density,
        F.log1p(evidence["mentioned"]),
    ]


def _count_words(sample_df: DataFrame) -> DataFrame:
    """Count each word's occurrences in clean and toxic texts, and its distinct toxic contexts (previous and next word).

    Counting distinct contexts prevents duplicates of one toxic document from marking all of its words as abusive.
    """

    def add_context(words: Column) -> Column:
        def build_occurrence(word: Column, index: Column) -> Column:
            context = F.when(
                F.col("label") == 1,
                F.xxhash64(F.get(words, index - 1), F.get(words, index + 1)),
            )
            return F.struct(word.alias("word"), context.alias("context"))

        return F.transform(words, build_occurrence)

    occurrences_df = sample_df.select(
        F.inline(
            let(matches(F.lower(sanitized_text()), r"[\p{L}\p{M}]++"), add_context)
        )
    )
    is_toxic = F.col("context").isNotNull().cast("int")
    return (
        occurrences_df.groupBy("word", "context")
        .count()
        .groupBy("word")
        .agg(
            F.sum(is_toxic).alias("toxic_contexts"),
            F.sum(F.col("count") * is_toxic).alias("toxic_uses"),
            F.sum(F.col("count") * (1 - is_toxic)).alias("clean_uses"),
        )
    )


def _select_abusive_terms(vocabulary_df: DataFrame) -> dict[str, float]:
    """Return candidate abusive terms, mapped to their posterior probability of being abusive."""
    n_words, toxic_count, clean_count = vocabulary_df.agg(
        F.count("*"), F.sum("toxic_uses"), F.sum("clean_uses")
    ).first()
    if not toxic_count or not clean_count:
        return {}
    toxic_rate = toxic_count / (toxic_count + clean_count)
    weight = probability(
        math.log(min(_EXPECTED_TERMS / n_words, 0.01))
        + F.col("toxic_contexts") * max(math.log((1 - _HARMLESS_USES) / toxic_rate), 0)
        + F.col("clean_uses") * min(math.log(_HARMLESS_USES / (1 - toxic_rate)), 0)
    )
    terms_df = vocabulary_df.select("word", weight.alias("weight")).filter(
        F.col("weight") >= _MIN_TERM_WEIGHT
    )
    return dict(zip(*collect_model_table(terms_df, "the lexicon").to_pydict().values()))


@cache
def _build_normalisation_table() -> np.ndarray:
    """Build a lookup table from each code point to its normalised lowercase form, or 0 for non-word characters."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    for character in map(chr, range(len(table))):
        if unicodedata.category(character)[0] in "LMN":
            table[ord(character)] = ord(character.lower()[0])
    table[list(map(ord, LEETSPEAK_MAP))] = list(map(ord, LEETSPEAK_MAP.values()))
    return table


def _to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    code_points = np.frombuffer(
        flatten_bytes(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    return code_points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def _is_one_of(code_points: np.ndarray, charset: str) -> np.ndarray:
    table = np.zeros(ord(max(charset)) + 2, bool)
    table[list(map(ord, charset))] = True
    return table.take(code_points, mode="clip")


def _split_words(
    code_points: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the normalised code points and the start and end offsets of each word."""
    normalised = _build_normalisation_table().take(code_points)
    is_symbol = _is_one_of(
        code_points, "".join(char for char in LEETSPEAK_MAP if not char.isdigit())
    )
    in_word = (normalised > 0) & ~is_symbol
    starts, ends = runs(is_symbol, offsets)
    is_infix = (
        ~np.isin(starts, offsets)
        & ~np.isin(ends, offsets)
        & in_word[starts - 1]
        & in_word.take(ends, mode="clip")
    )
    in_word[is_symbol] = np.repeat(is_infix, ends - starts)
    return normalised, *runs(in_word, offsets)


def _is_quoted(
    code_points: np.ndarray,
    offsets: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    hits: np.ndarray,
    window_start: np.ndarray,
    window_end: np.ndarray,
) -> np.ndarray:
    """Check whether each word in ``hits`` is in a quotation within the word range ``[window_start, window_end)``.

    A quotation mark directly before a word is an opening quote, one inside a word is an apostrophe, and any other
    is a closing quote.
    """
    quote_offsets = np.flatnonzero(_is_one_of(code_points, QUOTES))
    next_words = np.searchsorted(starts, quote_offsets)
    before_word = (np.append(starts, -1)[next_words] == quote_offsets + 1) & ~np.isin(
        quote_offsets + 1, offsets
    )
    after_word = (np.append(ends, -1)[next_words - 1] == quote_offsets) & ~np.isin(
        quote_offsets, offsets
    )
    opening_words = np.append(-1, next_words[before_word & ~after_word])
    closing_words = np.append(next_words[~before_word] - 1, len(starts))
    closing_offsets = np.append(quote_offsets[~before_word], len(code_points))
    opening_word = opening_words[np.searchsorted(opening_words, hits, "right") - 1]
    closing_idx = np.searchsorted(closing_words, opening_word)
    in_same_text = (
        closing_offsets[closing_idx]
        < offsets[np.searchsorted(offsets, starts[hits], "right")]
    )
    return (
        (opening_word >= window_start)
        & (closing_words[closing_idx] >= hits)
        & (closing_words[closing_idx] < window_end)
        & in_same_text
    )
