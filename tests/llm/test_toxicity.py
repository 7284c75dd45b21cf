"""Test fuzzy matching against edit distance, and scoring of abuse versus quotation. All insults are synthetic."""

import zlib
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moodmill.llm import jobs
from moodmill.llm.batches import lengths_to_offsets
from moodmill.llm.lexicon import FuzzyLexicon
from moodmill.llm.toxicity import (
    AbuseMatcher,
    ToxicityModel,
    fit_toxicity_model,
    score_toxicity,
)
from moodmill.sources.tables import create_local_df
from tests.helpers import read_table_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_numbered_corpus, generate_text

LABELS_SCHEMA = "doc_id bigint, toxic int"
FINDER = AbuseMatcher({"idiot": 1.0})
WORDS = st.text("abé", min_size=1, max_size=6)


@cache
def distance(one: str, other: str) -> int:
    if not one or not other:
        return len(one + other)
    costs = [distance(one[1:], other) + 1, distance(one, other[1:]) + 1]
    if len(one) > 1 and one[1::-1] == other[:2]:
        costs.append(distance(one[2:], other[2:]) + 1)
    return min(*costs, distance(one[1:], other[1:]) + (one[0] != other[0]))


@settings(deadline=None, max_examples=200)
@given(
    st.dictionaries(WORDS, st.integers(0, 2), max_size=5),
    st.lists(st.text("abé😀", min_size=1, max_size=7)),
)
def test_fuzzy_lexicon_finds_closest_term(max_edits, words):
    offsets = lengths_to_offsets(list(map(len, words)))
    code_points = np.array(list(map(ord, "".join(words))), np.uint32)
    term_indices, edits = FuzzyLexicon(list(max_edits), list(max_edits.values())).match(
        code_points, offsets[:-1], offsets[1:]
    )
    for word, actual in zip(words, zip(edits, term_indices), strict=True):
        candidates = [
            (distance(word, term), i)
            for i, term in enumerate(max_edits)
            if distance(word, term) <= max_edits[term]
        ]
        assert actual == min(candidates, default=(0, -1))


@pytest.mark.parametrize(
    "word", ["IDIOT", "id1ot", "idiiot", "idot", "idoit", "id*ot", "id!0t"]
)
def test_misspellings_match_with_correct_offsets(word):
    [match] = FINDER.evidence(pa.array([f"é😀 {word}!!!"]))[0]["matches"].as_py()
    assert (match["start"], match["end"], match["term"]) == (3, 3 + len(word), "idiot")


def test_quotations_and_reported_speech_are_not_flagged(spark):
    abuse = [
        "You idiot!",
        "What an idiot.",
        'It is "fine", idiot, just "fine".',
        "Don't be an idiot, it's late.",
    ]
    mentions = [
        'The sign read "go home, idiot!" in red.',
        "He was called an idiot by the press.",
        "The word “idiot”.",
    ]
    scored_df = score_toxicity(
        make_numbered_corpus(spark, abuse + mentions), ToxicityModel(FINDER)
    ).orderBy("doc_id")
    scores = [row.score for row in scored_df.collect()]
    assert scores[0] > scores[1] and min(scores[:4]) > 0.3 > max(scores[4:])


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(["idiot", "you", "said", " ", '"', "!", "a"])).map(
            "".join
        ),
        min_size=1,
    )
)
def test_evidence_is_independent_of_batching(texts):
    assert FINDER.evidence(pa.array(texts)).to_pylist() == [
        FINDER.evidence(pa.array([text]))[0].as_py() for text in texts
    ]


def test_learned_lexicon_flags_toxic_terms_but_not_benign_words(spark):
    toxic = [generate_text(seed, 60).replace(" of ", " zorbag ") for seed in range(30)]
    duplicates = [toxic[0] + " the bystander waits"] * 40
    clean = [generate_text(seed, 60) + " zorban" for seed in range(100, 500)]
    texts = toxic + duplicates + clean
    labels_df = create_local_df(
        spark,
        [(doc_id, int(doc_id < 70)) for doc_id in range(len(texts))],
        LABELS_SCHEMA,
    )
    model = fit_toxicity_model(
        make_numbered_corpus(spark, texts), labels_df, known_terms=()
    )
    assert model.finder.terms[0] == "zorbag" and "bystander" not in model.finder.terms
    test_df = make_numbered_corpus(
        spark, ["you z0rbag, you zorrbag", "a zorban and a zorban"]
    )
    assert [
        row.score > 0.3
        for row in score_toxicity(test_df, model).orderBy("doc_id").collect()
    ] == [True, False]


def test_handles_edge_case_rows_and_empty_input(spark, odd_docs, no_docs):
    labels_df = create_local_df(
        spark,
        [(1, 1), (2, 0), (4, 0), (4, 1), (8, 0), (9, None), (None, 1), (10, 7)],
        LABELS_SCHEMA,
    )
    rows = score_toxicity(odd_docs, fit_toxicity_model(odd_docs, labels_df)).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(0 < row.score < 1 for row in rows)
    assert len({row.score for row in rows if row.doc_id in (1, 2, 3)}) == 1
    untrained = fit_toxicity_model(no_docs, labels_df.limit(0), known_terms=())
    assert score_toxicity(no_docs, untrained).collect() == []
    assert all(
        row.score < 0.3 and not row.matches
        for row in score_toxicity(odd_docs, untrained).collect()
    )


@pytest.mark.parametrize("size, least_f1", [("sf0.01", 0.7), ("sf0.1", 0.95)])
def test_held_out_f1(spark, data_dir, size, least_f1):
    dataset_dir = str(Path(data_dir).with_name(size))
    rows_by_id = {
        row.doc_id: row for row in jobs.report_toxicity(spark, dataset_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in rows_by_id.items()
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows_by_id.values())
    labels = [
        label
        for label in read_table_rows(dataset_dir, "labels")
        if rows_by_id[label["doc_id"]].held_out
    ]
    y_true, y_pred = np.array(
        [(label["toxic"], rows_by_id[label["doc_id"]].predicted) for label in labels]
    ).T
    assert 2 * (y_true & y_pred).sum() / (y_true.sum() + y_pred.sum()) >= least_f1
