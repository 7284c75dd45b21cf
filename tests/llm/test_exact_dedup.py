"""Tests that exact deduplication groups texts if and only if they are identical, even when chunk IDs collide."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from moodmill.llm import exact_dedup, jobs
from moodmill.llm.exact_dedup import (
    content_defined_chunks,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from moodmill.llm.sql import EXACT_DUPLICATES_QUERY
from moodmill.operators import joins
from tests.helpers import (
    assert_same_rows,
    collect_rows,
    largest_task_share,
    physical_plan,
    run_duckdb_query,
)
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, make_numbered_corpus


def test_job_matches_reference_sql(spark, data_dir):
    assert_same_rows(
        collect_rows(jobs.report_exact_duplicates(spark, data_dir)),
        run_duckdb_query(data_dir, EXACT_DUPLICATES_QUERY),
    )


def test_chunking_is_lossless_and_stable_under_edits(spark):
    texts = [
        LONG_TEXT,
        "A new start. " + LONG_TEXT,
        "..\n\n.",
        *(row[1] or "" for row in EDGE_CASE_ROWS),
    ]
    chunked_df = (
        make_numbered_corpus(spark, texts)
        .select("doc_id", content_defined_chunks(F.col("text"), 32))
        .orderBy("doc_id")
    )
    chunks = [row[1] for row in chunked_df.collect()]
    assert list(map("".join, chunks)) == texts
    assert len(chunks[0]) > 100 and len(set(chunks[1]) - set(chunks[0])) <= 2


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    rows = find_exact_duplicates(odd_docs).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    duplicates = sorted(
        (row.doc_id, row.keep_id, row.group_size, row.kept)
        for row in rows
        if row.group_size > 1
    )
    assert duplicates == [
        (-7, 4, 3, False),
        (1, 2, 2, False),
        (2, 2, 2, True),
        (4, 4, 3, False),
        (4, 4, 3, True),
    ]
    assert all(
        row.kept and row.keep_id == row.doc_id for row in rows if row.group_size == 1
    )

    deduplicated_df = drop_exact_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert sorted(row.text for row in deduplicated_df.collect()) == sorted(
        {row[1] or "" for row in EDGE_CASE_ROWS}
    )
    assert drop_exact_duplicates(no_docs).collect() == []


@pytest.mark.parametrize(
    "identifier", [F.xxhash64, F.length], ids=["sound", "colliding"]
)
def test_grouping_depends_on_chunk_order_and_content(spark, monkeypatch, identifier):
    monkeypatch.setattr(exact_dedup, "chunk_id", identifier)
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a.", "b.", "A.", "a\n", "long one."], k=3))
        for _ in range(300)
    ]
    max_id_by_text = {text: doc_id for doc_id, text in enumerate(texts)}
    rows = (
        find_exact_duplicates(make_numbered_corpus(spark, texts), segments_per_chunk=1)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.keep_id, row.group_size) for row in rows] == [
        (max_id_by_text[text], texts.count(text)) for text in texts
    ]


def test_large_duplicate_group_does_not_skew_partitions(spark):
    texts = ["the same" if i % 3 else str(i) for i in range(6000)]
    assert (
        largest_task_share(find_exact_duplicates(make_numbered_corpus(spark, texts)))
        < 0.45
    )


def test_duplicates_are_verified_when_bitmap_is_saturated(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "chunk_id", F.length)
    monkeypatch.setattr(exact_dedup, "_BITMAP_WORDS", 1)
    result_df = find_exact_duplicates(
        make_numbered_corpus(spark, [f"{i % 200:03}" for i in range(300)])
    ).orderBy("doc_id")
    assert [row.kept for row in result_df.collect()] == [False] * 100 + [True] * 200


def test_shuffles_texts_only_when_duplicates_exceed_broadcast_limit(
    spark, odd_docs, monkeypatch
):
    assert "Exchange hashpartitioning" not in physical_plan(
        drop_exact_duplicates(make_numbered_corpus(spark, ["a", "b", "a"]))
    )
    broadcast_result = Counter(drop_exact_duplicates(odd_docs).collect())
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 1)
    assert Counter(drop_exact_duplicates(odd_docs).collect()) == broadcast_result
