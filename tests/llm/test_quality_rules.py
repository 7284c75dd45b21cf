"""Tests that quality metrics match reference counts and that the rules compile to a single projection."""

import random
import re
from collections import Counter

from moodmill.llm import jobs
from moodmill.llm.quality_rules import Rule, apply_rules, verdict
from tests.helpers import assert_same_rows, collect_rows, physical_plan, read_table_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_numbered_corpus,
    generate_text,
    split_words,
)


def compute_expected_counts(doc_id: int | None, text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                pos + k
                for pos, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for k in range(3)
            }
        ),
    }


def test_metrics_match_reference_on_edge_case_and_random_texts(
    spark, odd_docs, no_docs
):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a", "b", "é", "#", " ", " ", "\n", "\r"], k=size))
        for size in range(200)
    ]
    expected = [
        compute_expected_counts(*row[:2])
        for row in [*EDGE_CASE_ROWS, *enumerate(texts)]
    ]
    result_df = apply_rules(odd_docs.unionByName(make_numbered_corpus(spark, texts)))
    assert_same_rows(collect_rows(result_df.select(*expected[0])), expected)
    assert apply_rules(no_docs).collect() == []


def test_each_rule_rejects_violating_text(spark):
    valid_text = generate_text(1, 200)
    lines = [generate_text(seed, 12).replace("\n", " ") for seed in range(10)]
    texts_by_rule = {
        "too_short": "The end of it.",
        "word_length": " ".join(word * 3 for word in valid_text.split()),
        "symbols": valid_text.replace(" ", " | "),
        "stop_words": " ".join(word for word in valid_text.split() if len(word) > 3),
        "capitals": valid_text.upper(),
        "repeated_words": valid_text.replace("\n", " ") * 2,
        "repeated_lines": valid_text + "\nread more" * 30,
        "bullet_lines": "\n".join(f" - {line}" for line in lines),
        "ellipsis_lines": "\n".join(f"{line}..." for line in lines),
    }
    valid_row, *invalid_rows = (
        apply_rules(make_numbered_corpus(spark, [valid_text, *texts_by_rule.values()]))
        .orderBy("doc_id")
        .collect()
    )
    assert valid_row.kept and valid_row.broken_rules == []
    assert all(
        name in row.broken_rules and not row.kept
        for name, row in zip(texts_by_rule, invalid_rows, strict=True)
    )


def test_bounds_are_inclusive_and_zero_denominator_passes(spark):
    docs_df = make_numbered_corpus(spark, ["a#", "a# b", "a# b c", "a# b c d e", None])
    rules = [Rule("some_symbols", "n_symbols", "n_words", at_least=1 / 3, at_most=0.5)]
    assert sorted(
        row.doc_id for row in docs_df.filter(verdict(rules)["kept"]).collect()
    ) == [1, 2, 4]
    assert docs_df.filter(verdict([])["kept"]).count() == 5


def test_job_keeps_high_quality_documents_in_single_projection(
    spark, data_dir, documents
):
    result_df = jobs.rule_verdicts(spark, data_dir)
    plan = physical_plan(result_df)
    assert (
        not re.search("Exchange|Python|Generate", plan)
        and plan.count("array_distinct(flatten") == 1
    )
    rows_by_id = {row["doc_id"]: row for row in collect_rows(result_df)}
    assert rows_by_id.keys() == documents.keys()
    for doc_id, row in rows_by_id.items():
        expected = compute_expected_counts(doc_id, documents[doc_id]["text"])
        assert {name: row[name] for name in expected} == expected
        assert row["base_failed"] == (
            row["n_words"] < 50 or 100 * row["n_repeat_words"] > 50 * row["n_words"]
        )
        assert not (row["kept"] and row["base_failed"])
    labels = [
        label
        for label in read_table_rows(data_dir, "labels")
        if not rows_by_id[label["doc_id"]]["base_failed"]
    ]
    assert sum(
        rows_by_id[label["doc_id"]]["kept"] == label["quality"] for label in labels
    ) >= 0.99 * len(labels)
