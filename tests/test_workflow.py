"""Tests for settings, the CLI, and the end-to-end workflow from raw JSON files to prediction files."""

import json
from collections import defaultdict
from dataclasses import replace
from pathlib import Path
from urllib.parse import unquote

import numpy as np
import pytest
import yaml

from moodmill import cli, workflow
from moodmill.models.bag_of_tokens import LinearClassifier
from moodmill.models.pretrained import read_linear_model
from moodmill.models.store import load_model, save_model
from moodmill.plans.end_to_end.jobs import train_then_test_topics
from moodmill.plans.streaming.jobs import stream_train_classifier
from moodmill.settings import Settings
from moodmill.training.adam import LearningRateSchedule
from tests.awkward import payload, write_table
from tests.brute_force import (
    Adam,
    example_key,
    mean_loss,
    load_reference_tables,
    warmup_decay_lr,
)
from tests.helpers import collect_rows, copy_with_replaced_table

WORDS = {"a": 0, "b": 1, "c": 2}


def write_records(path: Path, words: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [
        {"Sentence": word, "Sentiment": word, "Encoded_sentiment": WORDS[word]}
        for word in words
    ]
    path.write_text(json.dumps(records, indent=4))


def test_cli_writes_predictions_from_json_files(spark, awkward_dir, tmp_path, capsys):
    write_records(tmp_path / "train" / "2 later.json", "abc" * 20)
    write_records(tmp_path / "train" / "1 first.json", "ccb")
    (tmp_path / "train" / "3 cut off.json").write_text("[{")
    write_records(tmp_path / "test.json", "abcabca")
    config_path = tmp_path / "config.yml"
    config = {name: str(tmp_path / name) for name in ("topics", "work_dir", "save_dir")}
    split_files = {
        "campus": {
            "train": str(tmp_path / "train"),
            "test": str(tmp_path / "test.json"),
        }
    }
    config |= {
        "split_files": split_files,
        "model_tables": awkward_dir,
        "steps_per_epoch": 16,
    }
    config_path.write_text(yaml.safe_dump(config) + "lr: 3e-1")

    cli.main(["publish", "--config", str(config_path), "--split", "train"])
    cli.main(["publish", "--config", str(config_path), "--split", "test"])
    for mode in ("train", "test"):
        cli.main(
            [
                "run",
                "--config",
                str(config_path),
                "--mode",
                mode,
                "--save-dir",
                str(tmp_path / "elsewhere"),
            ]
        )

    first_message = (
        spark.read.parquet(config["topics"])
        .filter("topic = 'campus_train' AND msg_offset = 0")
        .first()
    )
    assert json.loads(first_message.msg_value) == {
        "sentences": list("ccba"),
        "labels": list("ccba"),
        "label_ids": [2, 2, 1, 0],
    }
    part_files = sorted(
        (tmp_path / "elsewhere" / "results_test").glob("*/topic=campus_test/*.csv")
    )
    rows = [
        line.split(",")
        for part_file in part_files
        for line in part_file.read_text().splitlines()[1:]
    ]
    assert [int(index) for index, _, _ in rows] == list(range(7))
    assert all(label == pred for _, label, pred in rows)
    [rejected_row] = spark.read.parquet(
        str(tmp_path / "work_dir" / "rejects")
    ).collect()
    assert rejected_row.reason == "unreadable" and unquote(rejected_row.path).endswith(
        "3 cut off.json"
    )
    assert (
        "campus_test" in capsys.readouterr().out
        and not (tmp_path / "save_dir").exists()
    )


def test_consume_reads_new_messages_and_respects_batch_limit(spark, tmp_path):
    def write_messages(payloads_by_offset: dict[int, bytes]) -> None:
        rows = [
            ("d_val", 0, offset, None, value, 0)
            for offset, value in payloads_by_offset.items()
        ]
        write_table(tmp_path, "topic_messages", rows)

    def consume_offsets(settings: Settings) -> list[int]:
        return sorted(
            row.msg_offset for row in workflow.consume(spark, settings, "val").collect()
        )

    settings = Settings.within(
        str(tmp_path), topics=str(tmp_path / "topic_messages.parquet")
    )
    valid_payload = payload(("a", "x", 0))
    write_messages({0: b"{", 5: valid_payload})
    assert consume_offsets(settings) == [5]
    write_messages({2: valid_payload, 5: valid_payload, 9: valid_payload})
    assert consume_offsets(settings) == [2, 5, 9]
    assert consume_offsets(replace(settings, batches_per_epoch=2)) == [2, 5]


def make_log_settings(data_dir: str, base_dir: Path, **overrides) -> Settings:
    return Settings.within(
        str(base_dir),
        topics=f"{data_dir}/topic_messages.parquet",
        model_tables=data_dir,
        **overrides,
    )


def group_by_message(examples: list[dict]) -> dict[str, dict[tuple, list[dict]]]:
    messages_by_topic = defaultdict(lambda: defaultdict(list))
    for example in examples:
        messages_by_topic[example["topic"]][
            example["partition_no"], example["msg_offset"]
        ].append(example)
    return messages_by_topic


def test_bounded_training_updates_once_per_message_of_selected_dataset(
    spark, awkward_dir, tmp_path
):
    rng = np.random.default_rng(0)
    message_rows = [
        (
            topic,
            0,
            offset,
            None,
            payload(*((word, "x", WORDS[word]) for word in rng.choice(list(WORDS), 4))),
            0,
        )
        for topic in ("own_train", "not_own_train")
        for offset in range(300)
    ]
    data_dir = copy_with_replaced_table(
        awkward_dir, tmp_path / "tables", "topic_messages", message_rows
    )
    schedule = {
        "epochs": 1,
        "batches_per_epoch": 250,
        "num_warmup_steps": 50,
        "lr": 0.001,
    }
    settings = make_log_settings(data_dir, tmp_path, datasets=["own"], **schedule)
    updates = workflow.run(spark, settings, "train").orderBy("step_no").collect()

    tables = load_reference_tables(data_dir)
    optimizer = Adam(tables.weights("base"))
    learning_rates = [warmup_decay_lr(0.001, 50, 250, step) for step in range(250)]
    messages = group_by_message(tables.examples("train"))["own_train"].values()
    expected_losses = [
        optimizer.step(*tables.matrix(examples), lr)
        for examples, lr in zip(messages, learning_rates)
    ]
    assert [(row.dataset, row.step_no) for row in updates] == [
        ("own", step) for step in range(250)
    ]
    assert max(learning_rates) == learning_rates[50] == 0.001
    np.testing.assert_allclose([row.mean_loss for row in updates], expected_losses)
    np.testing.assert_allclose(
        load_model(spark, settings.model_dir, "own").tensors["weights"],
        optimizer.weights,
        atol=1e-9,
    )
    assert (
        workflow.consume(
            spark, replace(settings, datasets=["not_own"]), "train"
        ).count()
        == 1000
    )


def test_each_dataset_is_evaluated_with_its_own_model(spark, small_dir, tmp_path):
    rows = collect_rows(train_then_test_topics(spark, small_dir, out_dir=tmp_path))
    tables = load_reference_tables(small_dir)
    expected = {}
    test_messages_by_topic = group_by_message(tables.examples("test"))
    for topic, messages in group_by_message(tables.examples("train")).items():
        optimizer = Adam(tables.weights("base"))
        dataset = topic.removesuffix("_train")
        for step, examples in enumerate(messages.values()):
            optimizer.step(
                *tables.matrix(examples),
                warmup_decay_lr(0.001, 50, len(messages), step),
            )
        for key, examples in test_messages_by_topic[f"{dataset}_test"].items():
            counts, labels = tables.matrix(examples)
            accuracy = np.mean((counts @ optimizer.weights).argmax(axis=1) == labels)
            expected[(dataset, *key)] = pytest.approx(
                (
                    len(messages),
                    len(labels),
                    mean_loss(optimizer.weights, counts, labels),
                    accuracy,
                )
            )
    assert len(rows) == len(expected) > 0
    assert {
        tuple(row.values())[:3]: tuple(row.values())[3:7] for row in rows
    } == expected


def test_train_mode_fails_and_saves_nothing_without_examples(
    spark, awkward_dir, tmp_path
):
    config_path = tmp_path / "config.yml"
    config_path.write_text(
        f"save: {tmp_path}\ntopics: {awkward_dir}/topic_messages.parquet\nmodel_tables: {awkward_dir}"
    )
    with pytest.raises(SystemExit, match="no usable example"):
        cli.main(
            [
                "run",
                "--config",
                str(config_path),
                "--mode",
                "train",
                "--datasets",
                "absent",
            ]
        )
    assert not (tmp_path / "model").exists()


def test_evaluate_uses_model_class_count_and_returns_results_dir(
    spark, awkward_dir, tmp_path
):
    message_rows = [
        (
            "d_test",
            0,
            0,
            None,
            payload(("a", "x", 0), ("a", "x", 3), ("a", "x", 4), ("a", "x", 4)),
            0,
        )
    ]
    settings = make_log_settings(
        copy_with_replaced_table(
            awkward_dir, tmp_path / "tables", "topic_messages", message_rows
        ),
        tmp_path,
    )
    encoder = read_linear_model(spark, awkward_dir, "base").encoder
    constant_class_weights = np.tile(np.eye(5)[4], (len(encoder.tokenizer), 1))
    save_model(
        spark,
        LinearClassifier(encoder, {"weights": constant_class_weights}),
        settings.model_dir,
    )
    workflow.evaluate(spark, settings)
    rerun_result = workflow.evaluate(spark, settings)
    assert (
        rerun_result.metrics.first()[1:3] == (4, 0.5)
        and rerun_result.batch_metrics.first().accuracy == 0.5
    )
    assert spark.read.csv(rerun_result.results_dir, header=True).count() == 4


def test_test_mode_scores_with_latest_streaming_model(spark, small_dir, tmp_path):
    training_df = stream_train_classifier(
        spark, small_dir, groups_per_trigger=3, out_dir=tmp_path
    )
    result = workflow.run(
        spark, make_log_settings(small_dir, tmp_path), "test", save_dir=str(tmp_path)
    )
    assert result.saved.report("progress").collect() == [(3, training_df.count())]

    tables = load_reference_tables(small_dir)
    weights = load_model(spark, str(tmp_path / "model")).tensors["weights"]
    examples = tables.examples("test")
    expected = dict(
        zip(
            map(example_key, examples),
            (tables.matrix(examples)[0] @ weights).argmax(axis=1),
        )
    )
    assert {
        example_key(row): row["pred"] for row in collect_rows(result.predictions)
    } == expected
    assert (weights != tables.weights("base")).any()


@pytest.mark.parametrize("mode", ["val", "Train", ""])
def test_rejects_unknown_modes(spark, tmp_path, mode):
    with pytest.raises(ValueError, match="unknown mode"):
        workflow.run(spark, Settings.within(str(tmp_path)), mode)


@pytest.mark.parametrize(
    "line, complaint",
    [
        ("epoch: 2", "unknown settings: epoch"),
        ("epochs: 0", "epochs"),
        ("lr: .nan", "lr"),
        ("datasets: one", "list"),
    ],
)
def test_rejects_invalid_settings(tmp_path, line, complaint):
    config_path = tmp_path / "config.yml"
    config_path.write_text(f"save: out\n{line}")
    with pytest.raises(ValueError, match=complaint):
        Settings.from_yaml(config_path)


def test_loads_shorthand_config_with_nested_sections(tmp_path, caplog):
    config_path = tmp_path / "config.yml"
    config_path.write_text(
        "data: {val: v.json}\nsave: out\ntraining: {device: cpu, epochs: 2, tokenizer: {max_length: 9}}"
    )
    assert Settings.from_yaml(config_path) == Settings(
        split_files={"feedback": {"val": "v.json"}},
        topics="out/topics",
        work_dir="out/work",
        save_dir="out",
        epochs=2,
        max_length=9,
    )
    assert "no effect: device" in caplog.text


def test_loads_example_config():
    assert (
        Settings.from_yaml(
            Path(__file__).parents[1] / "examples" / "config.yml"
        ).batch_size
        == 4
    )


def test_cli_runs_and_lists_jobs(spark, awkward_dir, tmp_path, capsys):
    cli.main(
        [
            "job",
            "peek_batches",
            "--data-dir",
            awkward_dir,
            "--set",
            "limit=2",
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert {
        row.place for row in spark.read.parquet(str(tmp_path / "out")).collect()
    } == {1, 2}
    cli.main(["jobs"])
    assert "peek_batches" in capsys.readouterr().out


def test_job_arguments_are_cast_to_types_of_their_defaults():
    jobs = cli.discover_jobs()
    assert cli.parse_job_arguments(
        jobs["train_early_stopping"], ["lr=5e-5", "patience=2"]
    ) == {"lr": 5e-5, "patience": 2}
    assert cli.parse_job_arguments(
        jobs["finetune_weights"], ["schedule={lr: 1e-2}"]
    ) == {"schedule": LearningRateSchedule(0.01, 4, 20)}
    with pytest.raises(SystemExit, match="no argument 'rate'"):
        cli.parse_job_arguments(jobs["finetune_weights"], ["rate=1"])


def test_every_job_is_documented():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert [
        name for name in cli.discover_jobs() if f"| `{name}` |" not in jobs_doc
    ] == []
