"""Tests that cross-parsing matches a brute-force substring search and identifies the language of held-out documents."""

import zlib

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from moodmill.llm import jobs
from moodmill.llm.language_id import (
    LanguageModel,
    SuffixAutomaton,
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    corpus,
    make_numbered_corpus,
    generate_text,
)


@settings(deadline=None, max_examples=300)
@given(st.text("abc", min_size=1, max_size=40), st.text("abcd", max_size=40))
def test_parse_matches_greedy_longest_substring_search(sample, text):
    n_phrases, pos = 0, 0
    while pos < len(text):
        match_length = max(
            size
            for size in range(len(text) - pos + 1)
            if text[pos : pos + size] in sample
        )
        n_phrases, pos = n_phrases + bool(match_length), pos + max(match_length, 1)
    block = np.frombuffer(text.encode().ljust(40, b"\0"), np.uint8)[:, None]
    counts = [count.item() for count in SuffixAutomaton(sample.encode()).parse(block)]
    assert counts == [n_phrases, sum(char not in sample for char in text)]


def test_held_out_accuracy(spark, data_dir, documents):
    rows = jobs.predict_languages(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(documents)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean(
            [
                row.lang_pred == documents[row.doc_id]["lang"]
                for row in rows
                if row.held_out
            ]
        )
        >= 0.99
    )


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    model = fit_language_model(odd_docs)
    assert list(model.samples) == ["de", "en"] and model == fit_language_model(
        odd_docs.repartition(5)
    )
    rows = identify_languages(odd_docs, model).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert sorted(
        (row.doc_id, row.score) for row in rows if row.lang_pred == "und"
    ) == [(n, 0) for n in (1, 2, 3, 10)]
    assert {row.lang_pred for row in rows if row.doc_id in (None, -7, 8)} == {"en"}

    assert identify_languages(no_docs, model).collect() == []
    assert {
        row.lang_pred
        for row in identify_languages(odd_docs, fit_language_model(no_docs)).collect()
    } == {"und"}


def test_detects_rare_language_and_rejects_unknown_script(spark):
    rows = [(seed, generate_text(seed, 200), "en") for seed in range(200)] + [
        (200, generate_text(0, 100, "de"), "de")
    ]
    model = fit_language_model(corpus(spark, rows))
    docs_df = make_numbered_corpus(
        spark,
        [
            generate_text(901, 20, "de"),
            generate_text(902, 20).upper(),
            "Это совсем другой язык",
            "1 + 1",
            None,
        ],
    )
    assert [
        row.lang_pred
        for row in identify_languages(docs_df, model).orderBy("doc_id").take(2)
    ] == ["de", "en"]
    filtered_df = filter_by_language_score(docs_df, model)
    assert filtered_df.columns == docs_df.columns and sorted(
        row.doc_id for row in filtered_df.collect()
    ) == [0, 1]


def test_prediction_uses_full_text_and_is_independent_of_batch():
    model = LanguageModel(
        {lang: generate_text(1, 2000, lang).encode() for lang in ("de", "en")}
    )
    texts = pa.array(
        [
            generate_text(2, 500) + " " + generate_text(3, 1500, "de"),
            "",
            " ther  ",
            " ung",
        ]
    )
    batch_predictions = model.identify(texts).to_pylist()
    assert batch_predictions[0]["lang_pred"] == "de"
    assert batch_predictions == [
        model.identify(texts[i : i + 1])[0].as_py() for i in range(len(texts))
    ]


def test_tie_resolves_to_first_language():
    [prediction] = (
        LanguageModel({"aa": b"same", "bb": b"same"})
        .identify(pa.array(["same"]))
        .to_pylist()
    )
    assert (prediction["lang_pred"], prediction["score"]) == ("aa", 0.5)
