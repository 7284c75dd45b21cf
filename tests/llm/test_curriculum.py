"""Tests that source targets match a reference budget allocation and that ordering follows the schedules."""

from collections import Counter, defaultdict

import pytest
from pyspark.errors import PySparkException

from moodmill.llm import jobs
from moodmill.llm.curriculum import (
    plan_mix,
    assign_schedules_round_robin,
    apply_mix_plan,
)
from moodmill.sources.tables import create_local_df
from tests.helpers import largest_task_share
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, split_words


def make_schedules_df(spark, **schedules):
    return create_local_df(
        spark, list(schedules.items()), "source string, schedule array<double>"
    )


def compute_redistributed_targets(source_sizes: dict) -> dict:
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        remaining_budget = 1.5 * sum(source_sizes.values()) - sum(
            capped_targets.values()
        )
        targets = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            sources_over_cap := [
                source
                for source, target in targets.items()
                if target > 2 * source_sizes[source]
            ]
        ):
            return capped_targets | targets
        for source in sources_over_cap:
            capped_targets[source] = 2 * source_sizes[source]
            del weights[source]


def assert_mix_matches_targets(rows, documents: list[tuple]) -> None:
    source_sizes = defaultdict(int)
    rows_by_source = defaultdict(list)
    for _, text, source in documents:
        source_sizes[source] += len(split_words(text))
    for row in rows:
        rows_by_source[row.source].append(row)
    assert Counter(row[:2] for row in rows) == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in documents
    )
    for source, target in compute_redistributed_targets(source_sizes).items():
        source_rows = rows_by_source[source]
        assert all(
            row.source_size == source_sizes[source]
            and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert all(row.taken in (0, row.size, 2 * row.size) for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )


def test_job_meets_targets_and_is_deterministic(spark, data_dir, documents):
    rows = jobs.plan_curriculum_mix(spark, data_dir).collect()
    assert_mix_matches_targets(
        rows,
        [(row["doc_id"], row["text"], row["source"]) for row in documents.values()],
    )
    positions = [row.first_position for row in rows if row.taken]
    assert (
        positions == sorted(positions)
        and rows == jobs.plan_curriculum_mix(spark, data_dir).collect()
    )


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    plan_df = plan_mix(
        odd_docs, assign_schedules_round_robin(odd_docs, jobs.SCHEDULES), 1.5, 2
    )
    rows = plan_df.collect()
    assert_mix_matches_targets(
        rows, [(doc_id, text, source) for doc_id, text, _, source in EDGE_CASE_ROWS]
    )
    mixed_df = apply_mix_plan(odd_docs, plan_df)
    assert mixed_df.columns == odd_docs.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        row.doc_id for row in rows for _ in row.positions
    )
    assert (
        apply_mix_plan(
            no_docs,
            plan_mix(no_docs, assign_schedules_round_robin(no_docs, jobs.SCHEDULES)),
        ).collect()
        == []
    )


def test_ordering_follows_schedules(spark):
    docs_df = corpus(
        spark,
        [(doc_id, "one word more", None, "abc"[doc_id % 3]) for doc_id in range(3000)],
    )
    plan_df = plan_mix(
        docs_df, make_schedules_df(spark, a=[1, 0], b=[0, 1]), budget=0.5
    )
    source_order = [row.source for row in apply_mix_plan(docs_df, plan_df).collect()]
    assert Counter(source_order) == {"a": 750, "b": 750}
    fractions = [
        source_order[start : start + 300].count("a") / 300
        for start in range(0, 1500, 300)
    ]
    assert fractions == pytest.approx([0.9, 0.7, 0.5, 0.3, 0.1], abs=0.01)


def test_schedules_allow_zero_and_constant_weights_but_reject_negative(spark):
    docs_df = corpus(
        spark, [(doc_id, "word", None, "ab"[doc_id % 2]) for doc_id in range(400)]
    )
    rows = plan_mix(docs_df, make_schedules_df(spark, a=[3, 0, 0, 3], b=[1])).collect()
    paused_positions, uniform_positions = (
        sorted(row.positions[0] for row in rows if row.source == source)
        for source in "ab"
    )
    assert paused_positions[99] < 1 / 3 and paused_positions[100] > 2 / 3
    assert uniform_positions == pytest.approx([(i + 0.5) / 200 for i in range(200)])
    with pytest.raises(PySparkException, match="not negative"):
        plan_mix(docs_df, make_schedules_df(spark, a=[1, -1]))


def test_dominant_source_does_not_skew_partitions(spark):
    docs_df = corpus(
        spark,
        [
            (doc_id, "word", None, "big" if doc_id % 10 else "small")
            for doc_id in range(4000)
        ],
    )
    assert (
        largest_task_share(
            plan_mix(docs_df, make_schedules_df(spark, big=[1], small=[1]))
        )
        < 0.2
    )
