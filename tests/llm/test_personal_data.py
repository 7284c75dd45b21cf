"""Tests the CRF against brute-force enumeration and the PII patterns against reference regexes. All PII is synthetic."""

import hashlib
import itertools
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from moodmill.llm import jobs, personal_data
from moodmill.llm.crf import likelihood_gradient, viterbi
from moodmill.llm.personal_data import (
    ENTITY_TYPES,
    Tagger,
    annotated_sentences,
    fit_tagger,
    parse_annotated,
)
from moodmill.sources.tables import create_local_df
from tests.llm.corpora import EDGE_CASE_ROWS, make_numbered_corpus

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

CHAINS = np.array([0, 1, 5, 5, 8])


@pytest.fixture(scope="module")
def tagger(spark) -> Tagger:
    return fit_tagger(annotated_sentences(spark))


def find_reference_spans(text: str) -> list[tuple]:
    def is_valid_match(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
        luhn_sum = sum(
            sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        return {
            "email": True,
            "card": 13 <= len(digits) <= 19 and luhn_sum % 10 == 0,
            "phone": 9 <= len(digits) <= 15,
        }[kind]

    candidates = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span())
        for kind, match in candidates
        if is_valid_match(kind, match[0])
    ]


def path_scores(emissions: np.ndarray, transitions: np.ndarray) -> dict[tuple, float]:
    return {
        path: sum(emissions[pos, label] for pos, label in enumerate(path))
        + sum(transitions[pair] for pair in itertools.pairwise((0, *path, 0)))
        for path in itertools.product(range(3), repeat=len(emissions))
    }


@pytest.mark.parametrize("seed", range(30))
def test_viterbi_finds_best_path(seed):
    rng = np.random.default_rng(seed)
    emissions = rng.normal(size=(8, 3)) * (1 + seed % 4)
    transitions = rng.normal(size=(3, 3))
    chain_scores = [
        path_scores(emissions[start:stop], transitions)
        for start, stop in itertools.pairwise(CHAINS)
    ]
    assert viterbi(emissions, transitions, CHAINS).tolist() == [
        label for scores in chain_scores for label in max(scores, key=scores.get)
    ]


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    params = rng.normal(size=(11, 3))
    labels = rng.integers(3, size=8)

    def loss(potentials: np.ndarray) -> float:
        chains = [
            (path_scores(potentials[a:b], potentials[8:]), tuple(labels[a:b]))
            for a, b in itertools.pairwise(CHAINS)
        ]
        return sum(
            np.logaddexp.reduce(list(scores.values())) - scores[path]
            for scores, path in chains
        )

    numerical_gradient = [
        (loss(params + delta) - loss(params - delta)) / 2e-5
        for delta in np.eye(33).reshape(33, 11, 3) * 1e-5
    ]
    gradient = np.vstack(likelihood_gradient(params[:8], params[8:], labels, CHAINS))
    np.testing.assert_allclose(gradient.ravel(), numerical_gradient, atol=1e-6)


TEXT_FRAGMENTS = [
    "a",
    "@",
    ".",
    "b.c",
    "a@b.c",
    "_",
    "+",
    "+1",
    " ",
    "-",
    "(",
    "1.",
    "0255",
    "256",
    "4111 1111 1111 1111",
    "é",
    "٣",
]


@settings(deadline=None, max_examples=1000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
@example("a@a.-")
def test_pattern_spans_match_reference_regexes(text):
    assert [
        span[:3] for span in personal_data.find_pattern_spans(text)
    ] == find_reference_spans(text)


@pytest.mark.parametrize(
    "line",
    [
        "😀 Später kam Dr. {name Ines Öztürk} into the room.",
        "Hello, my name is {name Victor Lang} and this is a test.",
        "Please call {phone (303) 555-0123} before noon.",
        "He chose password={secret q7Zt93kLm2} again.",
        "Write to {email pat at example dot net} today.",
        "Her SSN is {account 912-34-5678} on paper.",
        "Version 4.2.1 of the Grand Atlas came out on 2020-01-02 at 12:30.",
        "The card 4111 1111 1111 1112 and the host 300.1.2.3 are impossible.",
    ],
)
def test_tagger_generalizes_to_unseen_sentences(tagger, line):
    text, spans = parse_annotated(line)
    assert tagger.spans(pa.array(["Ask Mr.", text, "Smith"]))[1:] == [spans, []]


def test_job_reports_all_pattern_spans_and_does_not_flag_clean_texts(
    spark, data_dir, documents
):
    rows = jobs.personal_data_report(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(documents)
    for row in rows:
        text = documents[row.doc_id]["text"]
        expected_spans = [
            ":".join(map(str, span)) for span in find_reference_spans(text)
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert row[1:5] == tuple(
            sum(span.startswith(kind) for span in expected_spans)
            for kind in REFERENCE_PATTERNS
        )
        assert set(expected_spans) <= set(row.spans.split(","))
        assert not row.spans or re.search("[0-9]|[A-Z]{16}", text)
    assert any("secret" in row.spans for row in rows)


def test_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs, tagger):
    rows = personal_data.find_personal_data(odd_docs, tagger).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and [
        span.kind for row in rows for span in row.spans
    ] == ["email"]
    assert personal_data.find_personal_data(no_docs, tagger).collect() == []

    pathological_text = "a" * 300_000 + "@ " + "9" * 300_000 + " " + "1 " * 5000
    docs_df = make_numbered_corpus(
        spark, ["é x@10.0.0.1 é", None, "", pathological_text]
    )
    masked_df = personal_data.mask_personal_data(docs_df, tagger).orderBy("doc_id")
    assert masked_df.columns == docs_df.columns and [
        row.text for row in masked_df.collect()
    ] == ["é <EMAIL> é", None, "", pathological_text]


@pytest.mark.parametrize(
    "rows", [[], [(None, None), ("", []), ("a b", [None, ("other", 0, 1, False)])]]
)
def test_tagger_without_valid_training_data_returns_only_pattern_spans(spark, rows):
    tagger = fit_tagger(
        create_local_df(spark, rows, f"text string, spans {ENTITY_TYPES}")
    )
    assert tagger.spans(pa.array(["Dr. Roe, a@b.c"])) == [[("email", 9, 14, True)]]
