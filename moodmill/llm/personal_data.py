"""Detect and mask personal data (PII).

Regex patterns with validation detect well-formed email addresses, IP addresses, card numbers and international phone
numbers. A conditional random field (CRF) over word shapes detects entities with no fixed format: names, credentials,
account numbers, local phone numbers and spelled-out addresses.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from importlib import resources
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.llm.batches import map_texts, sanitized_text
from moodmill.llm.crf import fit_crf, viterbi
from moodmill.llm.documents import draw
from moodmill.llm.word_shapes import N_FEATURES, WordSpans
from moodmill.sources.tables import create_local_df

# The lookbehinds do not affect the matches. They avoid retrying at every character of a long word or number.
PATTERNS = {
    "email": regex.compile(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+"
    ),
    "ip": regex.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+"),
    "card": regex.compile(r"[0-9]++(?:[\x20-][0-9]++)*+"),
    "phone": regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}

# BIO encoding: label 0 is outside any span, 2k + 1 begins a span of kind k, and 2k + 2 continues it.
KINDS = (*PATTERNS, "name", "secret", "account")

ENTITY_TYPES = (
    "array<struct<kind string, start bigint, end bigint, by_pattern boolean>>"
)

SPANS_SCHEMA = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "by_pattern": pa.bool_(),
    }
)
_ANNOTATION = re.compile(r"\{(\w+) ([^}]*)\}")


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    by_pattern: bool


@dataclass(frozen=True)
class Tagger:
    """PII tagger holding the CRF emission weights (feature by label) and transition weights (label by label)."""

    weights: np.ndarray
    transitions: np.ndarray

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        spans_by_row = [[] for _ in range(len(texts))]
        crf_spans = self._tag(texts)
        candidate_rows = np.flatnonzero(pc.match_substring_regex(texts, "[0-9@]"))
        for row in {*candidate_rows.tolist(), *crf_spans}:
            text = texts[row].as_py()
            matched, covered = list(find_pattern_spans(text)), np.zeros(len(text), bool)
            for span in matched:
                covered[span.start : span.end] = True
            extra_spans = (
                span
                for span in crf_spans.get(row, ())
                if not covered[span.start : span.end].all()
            )
            matched += [
                span
                for span in extra_spans
                if is_valid(span.kind, text[span.start : span.end])
            ]
            spans_by_row[row] = sorted(
                matched, key=lambda span: (KINDS.index(span.kind), span.start, span.end)
            )
        return spans_by_row

    def find(self, texts: pa.Array) -> pa.Array:
        return pa.array(self.spans(texts), pa.list_(SPANS_SCHEMA))

    def mask(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_mask_spans, texts.to_pylist(), self.spans(texts)), pa.string()
        )

    def _tag(self, texts: pa.Array) -> dict[int, list[Span]]:
        words = WordSpans(texts)
        emissions = np.zeros((len(words.starts), len(self.transitions)), np.float32)
        for feature_ids, indices in words.features():
            emissions += self.weights[feature_ids].sum(axis=1).take(indices, axis=0)
        labels = viterbi(emissions, self.transitions, words.line_offsets)

        kinds = (labels - 1) // 2
        is_inside = np.append((labels % 2 == 0) & (kinds == np.roll(kinds, 1)), False)
        is_inside[words.line_offsets] = False
        first = np.flatnonzero((labels > 0) & ~is_inside[:-1])
        last = np.flatnonzero((labels > 0) & ~is_inside[1:])
        spans_by_row = {}
        for kind, row, start, end in np.column_stack(
            [kinds[first], *words.locate(first, last)]
        ).tolist():
            spans_by_row.setdefault(row, []).append(
                Span(KINDS[kind], start, end, False)
            )
        return spans_by_row


def fit_tagger(
    labelled: DataFrame, max_rows: int = 2000, max_chars: int = 1000
) -> Tagger:
    """Train a tagger on a small table of ``text`` and ``spans`` (``kind``, plus ``start`` and ``end`` in code points).

    Uses at most ``max_rows`` distinct rows of up to ``max_chars`` characters, sampled by hash. Null spans and spans
    whose kind is not in :data:`KINDS` are ignored. With no training rows, the tagger returns only regex matches.
    """
    eligible = (
        labelled.select(sanitized_text().alias("text"), "spans")
        .filter(F.length("text") <= max_chars)
        .distinct()
    )
    table = eligible.orderBy(draw("text"), "text", "spans").limit(max_rows).toArrow()
    words = WordSpans(pa.array(table["text"].to_pylist(), pa.string()))
    rows, starts, ends = words.locate(*[np.arange(len(words.starts))] * 2)
    labels = np.zeros(len(rows), np.int64)
    for row, spans in enumerate(table["spans"].to_pylist()):
        for span in spans or ():
            if (
                span
                and span["kind"] in KINDS
                and None not in (span["start"], span["end"])
            ):
                word_indices = np.flatnonzero(
                    (rows == row) & (ends > span["start"]) & (starts < span["end"])
                )
                labels[word_indices] = (
                    2 * KINDS.index(span["kind"])
                    + 1
                    + (word_indices > word_indices[:1])
                )
    features = np.hstack(
        [feature_ids[indices] for feature_ids, indices in words.features()]
    )
    return Tagger(
        *fit_crf(features, labels, words.line_offsets, N_FEATURES, 2 * len(KINDS) + 1)
    )


def annotated_sentences(spark: SparkSession) -> DataFrame:
    """Load the bundled training data. Add labelled rows from your own corpus to improve the tagger."""
    lines = (
        (resources.files(__package__) / "annotated_sentences.txt")
        .read_text(encoding="utf-8")
        .splitlines()
    )
    rows = [
        parse_annotated(line) for line in lines if line and not line.startswith("#")
    ]
    return create_local_df(spark, rows, f"text string, spans {ENTITY_TYPES}")


def parse_annotated(line: str) -> tuple[str, list[Span]]:
    """Parse a line with ``{kind value}`` annotations into its plain text and spans."""
    text, *parts = _ANNOTATION.split(line)
    spans = []
    for kind, value, trailing_text in zip(parts[::3], parts[1::3], parts[2::3]):
        spans.append(Span(kind, len(text), len(text) + len(value), False))
        text += value + trailing_text
    return text, spans


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Return ``doc_id`` and the detected PII ``spans`` for each input row, without a shuffle.

    Each span has a ``kind``, ``start`` and exclusive ``end`` in code points, and ``by_pattern``. Spans are sorted in
    :data:`KINDS` order, then by start. Regex spans are always kept and may overlap across kinds; CRF spans are added
    unless regex spans fully cover them. Null and empty texts have no spans. Detection depends only on the text, so
    duplicate rows and null ids get no special handling.
    """
    return docs.select(
        "doc_id", map_texts(docs.sparkSession, tagger.find, ENTITY_TYPES).alias("spans")
    )


def mask_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``<EMAIL>``, preserving nulls and other columns."""
    masked = map_texts(docs.sparkSession, tagger.mask, "string")
    return docs.withColumn("text", F.when(F.col("text").isNotNull(), masked))


def find_pattern_spans(text: str) -> Iterator[Span]:
    """Yield each pattern's valid, leftmost non-overlapping matches. Substrings of an invalid match are not retried."""
    for kind, pattern in PATTERNS.items():
        if kind != "email" or "@" in text:
            yield from (
                Span(kind, *match.span(), True)
                for match in pattern.finditer(text)
                if is_valid(kind, match[0])
            )


def is_valid(kind: str, value: str) -> bool:
    """Check whether a value has a plausible format for its entity kind.

    An email address needs an "at" and a "dot", as symbols or words. IPv4 octets must be at most 255. A card number
    needs 13 to 19 digits and a valid Luhn checksum. A phone number needs 9 to 15 digits, or 7 to 15 without a country
    code. A name has at most five words.
    """
    if kind == "name":
        return len(value.split()) <= 5
    if kind == "email":
        return all(
            re.search(pattern, value, re.IGNORECASE)
            for pattern in (r"@|\bat\b", r"\.[\w-]|\bdot\b")
        )
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip" and ":" not in value:
        parts = value.split(".")
        return len(parts) == 4 and all(
            re.fullmatch("0*(1?[0-9]?[0-9]|2[0-4][0-9]|25[0-5])", part)
            for part in parts
        )
    if kind == "card":
        doubled = digits[-2::-2].translate(str.maketrans("0123456789", "0246813579"))
        return (
            13 <= len(digits) <= 19 and sum(map(int, digits[::-2] + doubled)) % 10 == 0
        )
    return kind != "phone" or (9 if value.startswith("+") else 7) <= len(digits) <= 15


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span.start, -span.end)):
        if end > cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
            cursor = end
    return "".join([*parts, text[cursor:]])
