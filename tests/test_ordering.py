"""Test that block-wise row numbering and top-k match a full sort and spread skewed groups across tasks."""

from itertools import accumulate

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from moodmill.operators.offsets import take_batches
from moodmill.operators.ordering import (
    OrderSpec,
    ntile_expr,
    explode_range,
    top_k_per_group,
    with_running_sums,
    with_ordinal,
    with_previous_max,
)
from moodmill.sources.tables import create_local_df
from tests.helpers import spark_setting

SCHEMA = "team string, position bigint, tie int, amount bigint"
POSITIONS = (
    st.integers(-(2**63), 2**63 - 1)
    | st.integers(-3, 3)
    | st.integers(2**16 - 2, 2**16 + 2)
)
ROWS = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", None]),
        POSITIONS,
        st.integers(0, 2),
        st.integers(0, 9),
    ),
    unique_by=lambda row: row[:3],
    max_size=40,
)
few_examples = settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    phases=["explicit", "generate"],
)


def group_by_team(rows: list[tuple]) -> list[list[tuple]]:
    return [
        sorted((row for row in rows if row[0] == team), key=lambda row: row[1:3])
        for team in ("a", "b", None)
    ]


def collect_sorted(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


@few_examples
@given(rows=ROWS, block_bits=st.sampled_from([0, 10, 16]))
@example(
    rows=[
        ("a", -(2**63), 0, 2),
        ("a", 2**63 - 1, 0, 3),
        ("a", -1, 0, 0),
        (None, 0, 0, 1),
    ],
    block_bits=16,
)
def test_weighted_ordinals_and_totals(spark, rows, block_bits):
    order = OrderSpec("position", ("tie",), block_bits)
    numbered_df = with_ordinal(
        create_local_df(spark, rows, SCHEMA),
        ["team"],
        order,
        weight=F.col("amount"),
        total="total",
    )
    expected = [
        (*row, prefix_sum, sum(member[3] for member in team))
        for team in group_by_team(rows)
        for row, prefix_sum in zip(
            team, accumulate((member[3] for member in team), initial=0)
        )
    ]
    assert collect_sorted(numbered_df) == sorted(expected, key=repr)


@few_examples
@given(rows=ROWS)
def test_running_sums_and_previous_maximum(spark, rows):
    order = OrderSpec("position", ("tie",))
    lagged_df = with_previous_max(
        create_local_df(spark, rows, SCHEMA),
        ["team"],
        order,
        "previous",
        F.col("amount"),
    )
    expected = []
    for team in group_by_team(rows):
        preceding_amounts = []
        for *key, amount in team:
            expected.append(
                (
                    *key,
                    sum(preceding_amounts) + amount,
                    max(preceding_amounts, default=None),
                )
            )
            preceding_amounts.append(amount)
    assert collect_sorted(
        with_running_sums(lagged_df, ["team"], order, ["amount"])
    ) == sorted(expected, key=repr)


@few_examples
@given(rows=ROWS, limit=st.integers(1, 5))
def test_top_k_per_group_deduplicates_rows(spark, rows, limit):
    dedup_keys = ["team", "position", "tie"]
    top_k_df = top_k_per_group(
        create_local_df(spark, rows * 3, SCHEMA),
        ["team"],
        ["position", "tie"],
        limit,
        identity=dedup_keys,
    )
    expected = [
        (*row, rank)
        for team in group_by_team(rows)
        for rank, row in enumerate(team[:limit], 1)
    ]
    assert collect_sorted(top_k_df) == sorted(expected, key=repr)


@few_examples
@given(rows=ROWS, n_parts=st.integers(1, 25))
@example(rows=[("a", position, 0, 0) for position in range(3)], n_parts=20)
def test_ntile_splits_sorted_rows_evenly(spark, rows, n_parts):
    df = create_local_df(spark, rows, SCHEMA)
    with spark_setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        ntile_df = df.withColumn(
            "part", ntile_expr(df, ["tie", "team", "position"], n_parts)
        )
    sorted_rows = sorted(rows, key=lambda row: (row[2], row[0] or "", row[1]))
    expected = [
        (*row, n_parts * index // len(rows)) for index, row in enumerate(sorted_rows)
    ]
    assert collect_sorted(ntile_df) == sorted(expected, key=repr)


def test_with_ordinal_spreads_skewed_group_across_tasks(spark):
    df = spark.range(0, 3_000_000, 3).withColumn("team", F.lit("all"))
    with spark_setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        numbered_df = with_ordinal(df, ["team"], OrderSpec("id")).withColumn(
            "task", F.spark_partition_id()
        )
        task_stats = (
            numbered_df.groupBy("task")
            .agg(F.count("*"), F.count_if(F.col("id") != 3 * F.col("ordinal")))
            .collect()
        )
    assert sum(n_rows for _, n_rows, _ in task_stats) == 1_000_000
    assert all(
        n_rows < 300_000 and n_mismatches == 0 for _, n_rows, n_mismatches in task_stats
    )


def test_long_ranges_are_exploded_in_chunks(spark):
    ranges_df = create_local_df(
        spark,
        [("long", 5, 200_004), ("one", 7, 7), ("none", 3, 2)],
        "name string, lo int, hi int",
    )
    exploded_df = explode_range(ranges_df, "value", F.col("lo"), F.col("hi"), ["name"])
    summary_df = exploded_df.groupBy("name").agg(
        F.count("*"), F.count_distinct("value"), F.min("value"), F.max("value")
    )
    assert collect_sorted(summary_df) == [
        ("long", 200_000, 200_000, 5, 200_004),
        ("one", 1, 1, 7, 7),
    ]


@pytest.mark.parametrize("limit", [999, 1000, 1001, 5000])
def test_take_batches_is_consistent_for_small_and_large_limits(spark, limit):
    columns = (
        "'t' AS topic",
        "int(id % 2) AS partition_no",
        "id div 4 * 99 AS msg_offset",
    )
    messages_df = spark.range(4000).selectExpr(*columns)
    batches_df = take_batches(messages_df, limit).select(
        "batch_no", "msg_offset", "partition_no"
    )
    assert sorted(batches_df.collect()) == [
        (index, index // 2 * 99, index % 2) for index in range(min(limit, 2000))
    ]
