"""Test training jobs for held-out model quality, reproducibility and data leakage."""

import math
from collections import Counter
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodmill.execution import run_concurrently
from moodmill.models.pretrained import read_linear_model
from moodmill.models.store import load_model
from moodmill.plans.end_to_end.jobs import (
    publish_train_test,
    train_from_topics,
    train_then_test_topics,
)
from moodmill.plans.inputs import read_labelled_documents, read_usable_feedback
from moodmill.plans.sql import load_job_sql
from moodmill.plans.streaming.jobs import stream_train_classifier
from moodmill.plans.training import jobs
from moodmill.training.from_scratch import DocumentClassifier
from moodmill.training.passes import TrainingSet
from moodmill.training.per_group import train_per_group
from moodmill.training.synchronous import TrainingConfig, train_classifier
from tests.brute_force import (
    Adam,
    accuracy,
    example_key,
    losses,
    macro_f1,
    load_reference_tables,
    warmup_decay_lr,
)
from tests.helpers import (
    collect_rows,
    spark_setting,
    run_duckdb_query,
    read_table_rows,
    copy_with_replaced_table,
)


def test_train_from_topics(spark, data_dir, tmp_path):
    rows = collect_rows(train_from_topics(spark, data_dir, out_dir=tmp_path))
    tables = load_reference_tables(data_dir)
    assert {example_key(row): row["gt"] for row in rows} == {
        example_key(e): e["gt"] for e in tables.examples("test")
    }
    assert len(rows) == len(tables.examples("test"))
    assert accuracy(rows) >= 0.80 and macro_f1(rows) >= 0.65

    [commit_dir] = (tmp_path / "save" / "model").glob("commit=*")
    loss_curve = read_table_rows(commit_dir, "losses")
    assert [step["step_no"] for step in loss_curve] == list(range(len(loss_curve)))
    assert sum(
        step["n_examples"] for step in loss_curve
    ) == TrainingConfig.epochs * len(tables.examples("train"))
    assert loss_curve[-2]["mean_loss"] < loss_curve[0]["mean_loss"]


def test_training_on_small_dataset_outperforms_base_model(spark, small_dir):
    tables = load_reference_tables(small_dir)
    base_accuracy = tables.accuracy_of("base", tables.examples("test"))
    assert accuracy(collect_rows(train_from_topics(spark, small_dir))) > base_accuracy


def test_publish_train_test(spark, data_dir, tmp_path):
    rows = collect_rows(publish_train_test(spark, data_dir, out_dir=tmp_path))
    records = run_duckdb_query(data_dir, load_job_sql("complete_records"))
    test_records = [
        record
        for record in records
        if record["split"] == "test" and record["label_id"] in (0, 1, 2)
    ]
    assert Counter(
        (row["dataset"], row["sentence"], row["gt"]) for row in rows
    ) == Counter(
        (record["dataset"], record["sentence"], record["label_id"])
        for record in test_records
    )
    assert accuracy(rows) >= 0.79 and {row["pred"] for row in rows} == {0, 1, 2}
    files = [
        path.read_text().splitlines()
        for path in (tmp_path / "save" / "results_test").rglob("*.csv")
    ]
    assert {lines[0] for lines in files} == {",gt,pred"}
    assert sum(len(lines) - 1 for lines in files) == len(rows)


def test_training_is_independent_of_partitioning_and_arrow_batch_size(spark, data_dir):
    base = read_linear_model(spark, data_dir, "base")
    examples = read_usable_feedback(spark, data_dir, "train")
    single_partition = train_classifier(
        examples.coalesce(1), ["record_id"], base, TrainingConfig(epochs=1)
    )
    with spark_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 100):
        repartitioned = train_classifier(
            examples.repartition(8, "sentence"),
            ["record_id"],
            base,
            TrainingConfig(epochs=1),
        )
    np.testing.assert_allclose(
        repartitioned.model.parameters, single_partition.model.parameters, atol=1e-12
    )


@pytest.mark.parametrize("size", ["small_dir", "data_dir"])
def test_training_runs_configured_steps_regardless_of_data_size(spark, request, size):
    data_dir = request.getfixturevalue(size)
    config = TrainingConfig(epochs=2, steps_per_epoch=3, lr=0.1, warmup_steps=2)
    examples = read_usable_feedback(spark, data_dir, "train")
    tables = load_reference_tables(data_dir)
    trained = train_classifier(
        examples, ["record_id"], read_linear_model(spark, data_dir, "base"), config
    )

    rows = collect_rows(examples.select("*", config.step_of(["record_id"])))
    adam = Adam(tables.weights("base"))
    batches = [
        tables.matrix([row for row in rows if row["step"] == step]) for step in range(3)
    ]
    expected_losses = [
        adam.step(*batches[step % 3], warmup_decay_lr(0.1, 2, 6, step))
        for step in range(6)
    ]
    np.testing.assert_allclose(trained.losses["mean_loss"], expected_losses)
    np.testing.assert_allclose(
        trained.model.tensors["weights"], adam.weights, atol=1e-9
    )


def test_sharded_training_matches_unsharded_weights(spark, small_dir):
    base = read_linear_model(spark, small_dir, "base")
    examples = read_usable_feedback(spark, small_dir, "train")
    sizes = examples.groupBy("dataset").count()
    config = TrainingConfig(epochs=2, steps_per_epoch=2)
    unsharded, sharded = (
        dict(
            train_per_group(examples, sizes, ["record_id"], base, config, shard_size)[
                "dataset", "parameters"
            ].collect()
        )
        for shard_size in (100_000, 30)
    )
    largest_dataset, size = sizes.orderBy(F.desc("count")).first()
    assert math.ceil(size / 30) >= 3 and sharded.keys() == unsharded.keys()
    np.testing.assert_allclose(
        [sharded[dataset] for dataset in unsharded], list(unsharded.values()), atol=1e-9
    )
    standalone = train_classifier(
        examples.filter(F.col("dataset") == largest_dataset),
        ["record_id"],
        base,
        config,
    )
    np.testing.assert_allclose(
        sharded[largest_dataset], standalone.model.parameters, atol=1e-9
    )


def test_cache_eviction_does_not_change_weights(spark, small_dir, monkeypatch):
    base = read_linear_model(spark, small_dir, "base")
    examples = read_usable_feedback(spark, small_dir, "train")
    with_cache = train_classifier(examples, ["record_id"], base)
    original_add_up = TrainingSet.add_up

    def add_up_without_cache(*args):
        spark.catalog.clearCache()
        return original_add_up(*args)

    monkeypatch.setattr(TrainingSet, "add_up", add_up_without_cache)
    without_cache = train_classifier(examples, ["record_id"], base)
    np.testing.assert_array_equal(
        without_cache.model.parameters, with_cache.model.parameters
    )


def test_stream_training_scores_examples_before_updating_model(spark, data_dir):
    rows = {
        example_key(row): row
        for row in collect_rows(stream_train_classifier(spark, data_dir))
    }
    tables = load_reference_tables(data_dir)
    examples = tables.examples("train")
    assert sorted(rows) == sorted(map(example_key, examples))

    messages = {(*key[:3], row["model_version"]) for key, row in rows.items()}
    assert len(messages) == len({key[:3] for key in rows})
    group_sizes = Counter(message[3] for message in messages)
    assert sorted(group_sizes) == list(range(len(group_sizes)))
    assert max(group_sizes.values()) <= len(messages) / 5

    first_group = [
        example
        for example in examples
        if rows[example_key(example)]["model_version"] == 0
    ]
    counts, gt = tables.matrix(first_group)
    logits = counts @ tables.weights("base")
    assert [
        rows[example_key(example)]["pred"] for example in first_group
    ] == logits.argmax(axis=1).tolist()
    np.testing.assert_allclose(
        [rows[example_key(example)]["loss"] for example in first_group],
        losses(logits, gt),
    )

    median_version = np.median([row["model_version"] for row in rows.values()])
    later_examples = [
        example
        for example in examples
        if rows[example_key(example)]["model_version"] > median_version
    ]
    assert (
        accuracy([rows[example_key(example)] for example in later_examples])
        >= tables.accuracy_of("base", later_examples) + 0.05
    )


@pytest.mark.parametrize("shard_size", [100_000, 300], ids=["whole", "sharded"])
def test_train_per_dataset(spark, data_dir, tmp_path, shard_size):
    rows = collect_rows(
        jobs.train_per_dataset(spark, data_dir, shard_size=shard_size, out_dir=tmp_path)
    )
    tables = load_reference_tables(data_dir)
    test_records = tables.feedback("test")
    train_sizes = Counter(record["dataset"] for record in tables.feedback("train"))
    assert sorted(row["record_id"] for row in rows) == sorted(
        record["record_id"] for record in test_records
    )
    assert all(row["n_train"] == train_sizes[row["dataset"]] for row in rows)
    assert accuracy(rows) >= tables.accuracy_of("base", test_records) + 0.05

    [(largest_dataset, _)] = train_sizes.most_common(1)
    dataset_records = [
        record for record in test_records if record["dataset"] == largest_dataset
    ]
    logits = (
        tables.matrix(dataset_records)[0]
        @ load_model(spark, str(tmp_path / "models"), largest_dataset).tensors[
            "weights"
        ]
    )
    predictions = {row["record_id"]: row["pred"] for row in rows}
    assert [
        predictions[record["record_id"]] for record in dataset_records
    ] == logits.argmax(axis=1).tolist()


def test_per_dataset_model_uses_only_its_own_train_split(spark, awkward_dir, tmp_path):
    records = read_table_rows(awkward_dir, "feedback")
    filtered_records = [
        row
        for row in records
        if (row["dataset"] == "main") == (row["split"] == "train")
    ]
    filtered_dir = copy_with_replaced_table(
        awkward_dir, tmp_path / "reduced", "feedback", filtered_records
    )
    jobs.train_per_dataset(spark, awkward_dir, out_dir=tmp_path / "all")
    rows = collect_rows(
        jobs.train_per_dataset(spark, filtered_dir, out_dir=tmp_path / "few")
    )

    def load_weights(run: str, dataset: str) -> np.ndarray:
        return load_model(spark, str(tmp_path / run / "models"), dataset).tensors[
            "weights"
        ]

    np.testing.assert_array_equal(
        load_weights("few", "main"), load_weights("all", "main")
    )
    assert rows and {row["n_train"] for row in rows} == {0}
    for untrained in ("", "007", "x/y=z 100%", "Main", "é😀"):
        np.testing.assert_array_equal(
            load_weights("few", untrained),
            load_reference_tables(awkward_dir).weights("base"),
        )


@pytest.mark.parametrize(
    "size, least_accuracy, least_f1", [("small_dir", 0.65, 0), ("data_dir", 0.80, 0.70)]
)
def test_train_classifier(spark, request, size, least_accuracy, least_f1):
    data_dir = request.getfixturevalue(size)
    rows = collect_rows(jobs.train_classifier(spark, data_dir))
    held_out = load_reference_tables(data_dir).feedback("val", "test")
    assert sorted(row["record_id"] for row in rows) == sorted(
        record["record_id"] for record in held_out
    )
    probabilities = np.array([[row[f"prob_{k}"] for k in range(3)] for row in rows])
    np.testing.assert_allclose(probabilities.sum(axis=1), 1)
    assert probabilities.argmax(axis=1).tolist() == [row["pred"] for row in rows]
    assert accuracy(rows) >= least_accuracy and macro_f1(rows) >= least_f1


def test_class_without_training_examples_still_has_probability(
    spark, awkward_dir, tmp_path
):
    records = [
        row
        for row in read_table_rows(awkward_dir, "feedback")
        if row["encoded_sentiment"] != 2
    ]
    rows = collect_rows(
        jobs.train_classifier(
            spark, copy_with_replaced_table(awkward_dir, tmp_path, "feedback", records)
        )
    )
    assert rows and all(
        math.isclose(row["prob_0"] + row["prob_1"] + row["prob_2"], 1) for row in rows
    )
    assert 2 not in {row["pred"] for row in rows}


def test_train_document_classifier(spark, data_dir, tmp_path):
    rows = collect_rows(
        jobs.train_document_classifier(spark, data_dir, out_dir=tmp_path)
    )
    reloaded = DocumentClassifier.load(spark, str(tmp_path / "model")).classify(
        read_labelled_documents(spark, data_dir)
    )
    assert {(row["doc_id"], row["pred"]) for row in rows} <= set(
        reloaded.select("doc_id", "pred").collect()
    )
    documents = {
        row["doc_id"]: row
        for row in collect_rows(read_labelled_documents(spark, data_dir))
    }
    train = [document for doc_id, document in documents.items() if doc_id % 10 <= 6]
    assert sorted(row["doc_id"] for row in rows) == sorted(
        doc_id for doc_id in documents if doc_id % 10 >= 8
    )
    train_sentences = {document["sentence"] for document in train}
    unseen = [
        row
        for row in rows
        if documents[row["doc_id"]]["sentence"] not in train_sentences
    ]
    [(majority_class, _)] = Counter(
        document["label_id"] for document in train
    ).most_common(1)
    assert (
        macro_f1(unseen)
        >= macro_f1([row | {"pred": majority_class} for row in unseen]) + 0.10
    )


def test_document_classifier_learns_signal_spread_over_many_terms(spark):
    rng = np.random.default_rng(0)

    def make_documents(count: int):
        texts = (
            f"c{n % 3}t{rng.integers(200)} "
            + " ".join(map(str, rng.integers(500, size=20)))
            for n in range(count)
        )
        return spark.createDataFrame(
            [(text, n % 3) for n, text in enumerate(texts)], "sentence string, gt int"
        )

    assert (
        macro_f1(
            collect_rows(
                DocumentClassifier.fit(make_documents(4500)).classify(
                    make_documents(600)
                )
            )
        )
        >= 0.95
    )


def test_train_dense_classifier(spark, filled_dir):
    rows = collect_rows(
        jobs.train_dense_classifier(spark, filled_dir).orderBy(F.col("vec_id"))
    )
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_table_rows(filled_dir, "embeddings")
        if row["label"] is not None
        and np.isfinite(np.array(row["embedding"] or [], float)).tolist() == [True] * 64
    }
    assert [row["vec_id"] for row in rows] == sorted(vectors)
    assert all(row["held_out"] == (row["vec_id"] % 10 >= 8) for row in rows)
    train = [row for row in rows if not row["held_out"]]
    class_counts = Counter(row["label"] for row in train)
    classes = sorted(class_counts)
    assert all(row["pred"] == classes[np.argmax(row["probs"])] for row in rows)
    entropy = -sum(
        count / len(train) * math.log(count / len(train))
        for count in class_counts.values()
    )
    assert (
        -np.mean([math.log(row["probs"][classes.index(row["label"])]) for row in train])
        < entropy
    )

    features = np.array([[1, *vectors[row["vec_id"]]] for row in rows])
    log_odds = np.log([row["probs"][1] / row["probs"][0] for row in rows])
    np.testing.assert_allclose(
        features @ np.linalg.lstsq(features, log_odds)[0], log_odds, atol=1e-8
    )


OPEN_JOBS = [
    train_from_topics,
    publish_train_test,
    train_then_test_topics,
    stream_train_classifier,
    jobs.train_per_dataset,
    jobs.finetune_network,
    jobs.train_classifier,
    jobs.train_document_classifier,
    jobs.train_dense_classifier,
]


@pytest.mark.parametrize("job", OPEN_JOBS)
def test_jobs_handle_edge_case_and_empty_tables(spark, awkward_dir, empty_dir, job):
    edge_case_df, empty_df = run_concurrently(
        spark, partial(job, spark, awkward_dir), partial(job, spark, empty_dir)
    )
    rows = collect_rows(edge_case_df)
    assert rows and all(
        value is not None and value == value for row in rows for value in row.values()
    )
    assert empty_df.count() == 0 and empty_df.dtypes == edge_case_df.dtypes
