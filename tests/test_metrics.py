"""Test metrics against hand-computed values, estimates against exact values, and prediction file output."""

import math
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from moodmill.operators import metrics
from moodmill.operators.ordering import OrderSpec
from moodmill.plans.end_to_end.jobs import run_test_configs, evaluate_from_topics
from moodmill.plans.scoring.jobs import sampled_accuracy
from moodmill.plans.sql import load_job_sql
from moodmill.plans.topics.jobs import approx_distinct_batches
from moodmill.sources.predictions import read_predictions, write_predictions
from moodmill.sources.tables import create_local_df
from tests.awkward import write_table
from tests.brute_force import load_reference_tables
from tests.helpers import (
    assert_same_rows,
    collect_rows,
    run_duckdb_query,
    read_table_rows,
    copy_with_replaced_table,
)

# Confusion matrix counts, keyed by (gt, pred), for 1,000 predictions. Class 1 is never predicted.
CONFUSION = {(0, 0): 403, (0, 2): 29, (1, 0): 29, (1, 2): 28, (2, 0): 42, (2, 2): 469}


@pytest.fixture(scope="module")
def predictions(spark):
    return create_local_df(
        spark, list(Counter(CONFUSION).elements()), "gt int, pred int"
    )


@pytest.mark.parametrize(
    "average, expected",
    [
        ("macro", (0.580615, 0.616893, 0.598052)),
        ("weighted", (0.822917, 0.872, 0.846534)),
        ("micro", (0.872, 0.872, 0.872)),
        ("binary", (None, None, None)),
    ],
)
def test_averaging_modes(predictions, average, expected):
    metric_fns = metrics.precision, metrics.recall, metrics.f1
    values = [
        metric_fn(predictions, average=average).first()[0] for metric_fn in metric_fns
    ]
    assert values == pytest.approx(expected, abs=1e-6)


def test_per_class_f1_and_accuracy(predictions):
    f1_by_class = dict(metrics.f1(predictions, average=None).collect())
    assert f1_by_class == pytest.approx({0: 0.889625, 1: 0, 2: 0.904532}, abs=1e-6)
    assert metrics.accuracy(predictions).first() == (1000, 0, 0.872, 0.511)


def test_weighted_f1_with_custom_num_labels_matches_mllib(spark):
    df = spark.range(500).selectExpr(
        "int(id % 7) AS gt", "int(id * id % 11 % 7) AS pred"
    )
    evaluator = MulticlassClassificationEvaluator(labelCol="gt", predictionCol="pred")
    expected = evaluator.evaluate(df.withColumn("pred", F.col("pred").cast("double")))
    assert metrics.f1(df, average="weighted", num_labels=7).first()[0] == pytest.approx(
        expected
    )


def test_rejects_unknown_averaging_mode(predictions):
    with pytest.raises(ValueError, match="unknown average"):
        metrics.recall(predictions, average="samples")


@pytest.mark.parametrize(
    "logits, probabilities, pred, loss",
    [
        ([0, 0, 0], [1 / 3] * 3, 0, math.log(3)),
        ([1, 3, 3], [0.063379, 0.468311, 0.468311], 1, 0.758624),
        ([1000, 1001, 1002], [0.090031, 0.244728, 0.665241], 2, 0.407606),
        ([1000, 0, -1000], [1, 0, 0], 0, 2000),
    ],
)
def test_softmax_prediction_and_loss(spark, logits, probabilities, pred, loss):
    scored_df = create_local_df(spark, [(logits, 2)], "logits array<double>, gt int")
    row = metrics.with_loss(
        metrics.predict_labels(metrics.class_probabilities(scored_df))
    ).first()
    assert row[2:] == pytest.approx((*probabilities, pred, loss), abs=1e-6)


def test_write_predictions_orders_rows_and_overwrites_previous_output(spark, tmp_path):
    def write_rows(n_rows: int) -> None:
        columns = (
            "if(id < 3, 'b', 'a') AS run",
            "-id AS step",
            "int(id % 3) AS gt",
            "1 AS pred",
        )
        df = spark.range(n_rows).selectExpr(*columns)
        write_predictions(
            df, "run", OrderSpec("step", block_bits=4), str(tmp_path), unsplit_lines=100
        )

    write_rows(2003)
    files = [
        path.read_text().splitlines()
        for path in sorted(tmp_path.glob("commit=*/run=a/*.csv"))
    ]
    assert len(files) > 1 and {lines[0] for lines in files} == {",gt,pred"}
    assert [line for lines in files for line in lines[1:]] == [
        f"{n},{(2002 - n) % 3},1" for n in range(2000)
    ]
    write_rows(2)
    assert len(list(tmp_path.glob("commit=*1/run=b/*.csv"))) == 1
    assert sorted(
        read_predictions(spark, str(tmp_path), "run", "string").collect()
    ) == [("b", 0, 1, 1), ("b", 1, 0, 1)]


def read_csv_lines(csv_dir: Path) -> list[str]:
    return [
        line
        for path in sorted(csv_dir.glob("*.csv"))
        for line in path.read_text().splitlines()
    ]


def expected_lines(
    data_dir: str, examples: list[dict], model_name: str, **encoding_options
) -> list[str]:
    tables = load_reference_tables(data_dir)
    counts, labels = tables.matrix(examples, **encoding_options)
    preds = (counts @ tables.weights(model_name)).argmax(axis=1)
    return [
        ",gt,pred",
        *(
            f"{index},{gt},{pred}"
            for index, (gt, pred) in enumerate(zip(labels, preds))
        ),
    ]


def test_evaluation_writes_predictions_in_offset_order(spark, awkward_dir, tmp_path):
    evaluate_from_topics(spark, awkward_dir, out_dir=tmp_path)
    [partition_dir] = (tmp_path / "save" / "results_test").glob(
        "commit=*/topic=main_test"
    )
    examples = [
        example
        for example in load_reference_tables(awkward_dir).examples("test")
        if example["topic"] == "main_test"
    ]
    assert read_csv_lines(partition_dir) == expected_lines(
        awkward_dir, examples, "saved"
    )


def test_configured_runs_write_predictions_partitioned_by_config(
    spark, awkward_dir, tmp_path
):
    runs = collect_rows(run_test_configs(spark, awkward_dir, out_dir=tmp_path))
    configs = {
        config["config_id"]: config
        for config in read_table_rows(awkward_dir, "run_configs")
    }
    examples = load_reference_tables(awkward_dir).examples("test")
    for run in runs:
        config = configs[run["config_id"]]
        topic_examples = [
            example
            for example in examples
            if example["topic"] == f"{config['dataset']}_test"
        ]
        encoding_options = {
            "max_length": config["max_length"],
            "markers": config["add_special_tokens"],
        }
        expected = expected_lines(
            awkward_dir,
            topic_examples[: run["n_examples"]],
            config["model_name"],
            **encoding_options,
        )
        [partition_dir] = (tmp_path / "results").glob(
            f"commit=*/config_id={run['config_id']}"
        )
        assert read_csv_lines(partition_dir) == expected
    rejected_configs = run_duckdb_query(
        awkward_dir,
        f"SELECT config_id FROM ({load_job_sql('check_run_configs')}) WHERE status = 'refused'",
    )
    assert_same_rows(
        collect_rows(spark.read.parquet(str(tmp_path / "refused")).select("config_id")),
        rejected_configs,
    )


def test_approx_distinct_batches_is_within_tolerance_for_large_topic(spark, tmp_path):
    rows = [
        ("t", offset % 2, offset, None, b"%d" % (offset % 60_001), 0)
        for offset in range(150_000)
    ]
    write_table(tmp_path, "topic_messages", rows)
    assert approx_distinct_batches(spark, str(tmp_path)).first() == (
        "t",
        150_000,
        pytest.approx(60_001, rel=0.03),
    )


def test_approx_distinct_batches_is_within_tolerance(spark, any_dir):
    messages_by_topic = defaultdict(dict)
    for row in read_table_rows(any_dir, "topic_messages"):
        if row["msg_value"] is not None:
            messages_by_topic[row["topic"]][row["partition_no"], row["msg_offset"]] = (
                row["msg_value"]
            )
    rows = collect_rows(approx_distinct_batches(spark, any_dir))
    assert {row["topic"]: row["n_messages"] for row in rows} == {
        topic: len(messages) for topic, messages in messages_by_topic.items()
    }
    for row in rows:
        assert row["est_distinct"] == pytest.approx(
            len(set(messages_by_topic[row["topic"]].values())), rel=0.05, abs=2
        )
        assert 1 <= row["est_distinct"] <= row["n_messages"]


def test_sampled_accuracy(spark, filled_dir):
    tables = load_reference_tables(filled_dir)
    groups = defaultdict(list)
    for record in tables.feedback("train", "val", "test"):
        groups[record["dataset"], record["split"]].append(record)
    rows = collect_rows(sampled_accuracy(spark, filled_dir, sample_size=400))
    assert len(rows) == len(groups)
    for row in rows:
        records = groups[row["dataset"], row["split"]]
        assert (row["n_records"], row["n_sampled"]) == (
            len(records),
            min(len(records), 400),
        )
        tolerance = 0.08 if len(records) > 400 else 1e-12
        assert row["est_accuracy"] == pytest.approx(
            tables.accuracy_of("saved", records), abs=tolerance
        )


def test_sampling_depends_on_seed_but_not_row_order(spark, awkward_dir, tmp_path):
    reordered_dir = copy_with_replaced_table(
        awkward_dir,
        tmp_path,
        "feedback",
        read_table_rows(awkward_dir, "feedback")[::-1],
    )
    baseline, reordered, reseeded = (
        collect_rows(
            sampled_accuracy(spark, data_dir, sample_size=5, seed=seed).orderBy(
                "dataset", "split"
            )
        )
        for data_dir, seed in ((awkward_dir, 1), (reordered_dir, 1), (awkward_dir, 2))
    )
    assert_same_rows(baseline, reordered)
    assert baseline != reseeded


def test_rejects_more_classes_than_num_labels(spark):
    predictions_df = spark.createDataFrame(
        [(0, 0), (1, 1), (3, 4), (4, 3)], "gt int, pred int"
    )
    scored_df = spark.createDataFrame(
        [([0.0, 0.0, 0.0, 5.0, 1.0],)], "logits array<double>"
    )
    for df in (
        metrics.accuracy(predictions_df),
        metrics.f1(predictions_df),
        metrics.class_probabilities(scored_df),
    ):
        with pytest.raises(Exception, match="num_labels"):
            df.collect()
    assert metrics.accuracy(predictions_df, num_labels=5).first().accuracy == 0.5
    assert metrics.class_probabilities(scored_df, num_labels=5).first().prob_3 > 0.9
