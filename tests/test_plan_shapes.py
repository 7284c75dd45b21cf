"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql import functions as F

from moodmill.cli import discover_jobs
from moodmill.models.pretrained import read_tokenizer
from moodmill.operators.run_configs import run_batches, filter_valid_runs
from moodmill.sources.tables import read_table
from tests.helpers import physical_plan

JOBS = discover_jobs()

# Maximum number of shuffles allowed for each job that only builds a lazy plan.
EXPECTED_SHUFFLES = {
    "read_examples": 0,
    "validate_split_files": 0,
    "tokenize_corpus": 0,
    "truncate_tokens": 0,
    "score_texts": 0,
    "score_with_network": 0,
    "save_and_load_model": 0,
    "unbatch": 1,
    "seek_offset": 1,
    "pad_batches": 1,
    "compare_models": 1,
    "max_length_sweep": 1,
    "class_probabilities": 1,
    "peek_batches": 2,
    "take_batches": 2,
    "worst_mistakes": 2,
    "encoding_report": 2,
    "token_length_quantiles": 2,
    "select_model_on_val": 2,
    "approx_distinct_batches": 2,
    "class_metrics": 2,
    "averaged_metrics": 2,
    "batch_metrics": 2,
    "count_batches": 3,
    "delivery_check": 3,
}


@pytest.mark.parametrize("name", EXPECTED_SHUFFLES)
def test_plan_avoids_redundant_work_and_unscalable_operators(spark, small_dir, name):
    plan = physical_plan(JOBS[name](spark, small_dir))
    assert plan.count("Exchange hashpartitioning") <= EXPECTED_SHUFFLES[name]
    assert plan.count("from_json(") <= 1 and plan.count("ArrowEvalPython") <= 1
    assert not re.search("SinglePartition|Cartesian|NestedLoop|BatchEvalPython", plan)


@pytest.mark.parametrize(
    "name", ["assign_batches", "shuffle_examples", "running_metrics", "offset_gaps"]
)
def test_row_windows_are_partitioned_by_block(spark, small_dir, name):
    plan = physical_plan(JOBS[name](spark, small_dir))
    assert "_block_of_" in re.search(r"Exchange hashpartitioning\(.*", plan)[0]
    assert "Join" not in plan


def test_filters_and_projections_are_pushed_down(spark, small_dir):
    assert "GreaterThanOrEqual(msg_offset,250)" in physical_plan(
        JOBS["seek_offset"](spark, small_dir)
    )
    assert "EqualTo(split,test)" in physical_plan(
        JOBS["worst_mistakes"](spark, small_dir)
    )
    assert "msg_value" not in physical_plan(JOBS["offset_gaps"](spark, small_dir))
    assert "sentence" not in physical_plan(JOBS["assign_batches"](spark, small_dir))


@pytest.mark.parametrize(
    "name", ["peek_batches", "take_batches", "worst_mistakes", "sampled_accuracy"]
)
def test_window_group_limit_is_applied_before_shuffle(spark, small_dir, name):
    assert re.search(
        "WindowGroupLimit.*Partial", physical_plan(JOBS[name](spark, small_dir))
    )


def test_expanded_runs_are_never_broadcast(spark, small_dir):
    runs = filter_valid_runs(
        read_table(spark, small_dir, "run_configs"), "test", ["base", "saved"]
    )
    batches = run_batches(
        runs,
        read_table(spark, small_dir, "topic_messages"),
        read_tokenizer(spark, small_dir),
    )
    assert batches.collect()
    assert re.search(r"\w+Join", physical_plan(batches))[0] == "SortMergeJoin"


def test_large_batch_limit_does_not_add_tokenization_for_other_topics(spark, data_dir):
    log = read_table(spark, data_dir, "topic_messages")
    high_limit_topic, low_limit_topic = (
        row.topic
        for row in log.groupBy("topic")
        .count()
        .orderBy(F.desc("count"), "topic")
        .take(2)
    )
    rows = [(1, high_limit_topic, 10**9, 32), (2, low_limit_topic, 3, 32)]
    runs = spark.createDataFrame(
        rows, "config_id bigint, topic string, batches_per_epoch int, max_length int"
    )
    batches = run_batches(runs, log, read_tokenizer(spark, data_dir))
    tokenized = dict(
        spark.read.parquet(*batches.inputFiles()).groupBy("topic").count().collect()
    )
    assert (
        tokenized == dict(batches.groupBy("topic").count().collect())
        and tokenized[low_limit_topic] == 3 < tokenized[high_limit_topic]
    )


def test_document_packing_shuffles_text_once(spark, small_dir):
    plan = physical_plan(JOBS["document_class_metrics"](spark, small_dir))
    packing_plan = plan[plan.index("collect_list") :]
    assert (
        packing_plan.count("Exchange hashpartitioning") == 1
        and "documents.parquet" in packing_plan
    )
