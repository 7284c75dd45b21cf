"""Test deterministic training jobs against a single-machine reference implementation."""

from itertools import groupby

import numpy as np
import pytest

from moodmill.models.store import load_model
from moodmill.plans.end_to_end.jobs import configured_train_runs
from moodmill.plans.training import jobs
from moodmill.training import passes, stepped
from moodmill.training.stepped import ResumableRun
from tests.brute_force import Adam, mean_loss, load_reference_tables, warmup_decay_lr
from tests.helpers import assert_same_rows, collect_rows, spark_setting, read_table_rows


def train_reference_epoch(data_dir: str) -> tuple[np.ndarray, list[dict]]:
    tables = load_reference_tables(data_dir)
    examples = tables.examples("train")
    adam = Adam(tables.weights("base"))
    history = []
    for step in range(20):
        batch = [
            example
            for index, example in enumerate(examples)
            if 20 * index // len(examples) == step
        ]
        loss = adam.step(*tables.matrix(batch), warmup_decay_lr(0.05, 4, 20, step))
        history.append({"step_no": step, "n_examples": len(batch), "mean_loss": loss})
    return adam.weights, history


def load_saved_weights(spark, model_dir, member=None) -> np.ndarray:
    return load_model(spark, str(model_dir), member).tensors["weights"]


def test_finetune_weights(spark, any_dir, tmp_path):
    weights, _ = train_reference_epoch(any_dir)
    expected = [
        {
            "token_id": token_id,
            **dict(zip(("w0", "w1", "w2"), weights[column].tolist())),
        }
        for token_id, column in load_reference_tables(any_dir).columns.items()
    ]
    assert_same_rows(
        collect_rows(jobs.finetune_weights(spark, any_dir, out_dir=tmp_path)),
        expected,
        1e-8,
    )
    np.testing.assert_allclose(
        load_saved_weights(spark, tmp_path / "model"), weights, atol=1e-8
    )


def test_resumed_training_matches_uninterrupted_run(spark, any_dir, tmp_path):
    weights, history = train_reference_epoch(any_dir)
    expected = [step | {"run_no": 1 if step["step_no"] <= 9 else 2} for step in history]
    assert_same_rows(
        collect_rows(jobs.resume_training(spark, any_dir, out_dir=tmp_path)), expected
    )
    np.testing.assert_allclose(
        load_saved_weights(spark, tmp_path / "model"), weights, atol=1e-8
    )


def test_checkpoint_failure_loses_only_uncommitted_steps(
    spark, awkward_dir, tmp_path, monkeypatch
):
    original_write_state = stepped._write_state

    def fail_on_final_checkpoint(staging_dir, learner, schedule, history):
        original_write_state(staging_dir, learner, schedule, history)
        if learner.steps == 20:
            raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(stepped, "_write_state", fail_on_final_checkpoint)
        jobs.finetune_weights(spark, awkward_dir, out_dir=tmp_path)
    run = ResumableRun(spark, str(tmp_path / "run"))
    assert run.history().count() == 10
    for _ in range(2):
        np.testing.assert_allclose(
            run.advance().tensors["weights"],
            train_reference_epoch(awkward_dir)[0],
            atol=1e-8,
        )
    assert run.history().count() == 20


def test_early_stopping(spark, filled_dir, tmp_path):
    tables = load_reference_tables(filled_dir)
    train = tables.matrix(tables.feedback("train"))
    val = tables.matrix(tables.feedback("val"))
    adam = Adam(tables.weights("base"))
    models = []
    val_losses = []
    while len(models) <= 20 and (
        len(models) < 4 or min(val_losses[-3:]) < min(val_losses[:-3])
    ):
        models.append(adam.weights)
        val_losses.append(mean_loss(adam.weights, *val))
        adam.step(*train, 0.1)
    best_epoch = int(np.argmin(val_losses))
    expected = [
        {
            "epoch_no": epoch,
            "train_loss": mean_loss(weights, *train),
            "val_loss": loss,
            "is_best": epoch == best_epoch,
        }
        for epoch, (weights, loss) in enumerate(zip(models, val_losses))
    ]
    assert_same_rows(
        collect_rows(jobs.train_early_stopping(spark, filled_dir, out_dir=tmp_path)),
        expected,
    )
    np.testing.assert_allclose(
        load_saved_weights(spark, tmp_path / "model"), models[best_epoch], atol=1e-8
    )


@pytest.mark.parametrize(
    "fetch_limit", [passes.MAX_FETCHED_NUMBERS, 0], ids=["fetched", "shuffled"]
)
def test_tune_learning_rate(spark, filled_dir, tmp_path, monkeypatch, fetch_limit):
    monkeypatch.setattr(passes, "MAX_FETCHED_NUMBERS", fetch_limit)
    tables = load_reference_tables(filled_dir)
    train = tables.matrix(tables.feedback("train"))
    val = tables.matrix(tables.feedback("val"))
    trials, models = [], []
    for trial_no, lr in enumerate([0.00005, 0.001, 0.01, 0.1]):
        adam = Adam(tables.weights("base"))
        for _ in range(10):
            adam.step(*train, lr)
        losses = {
            "train_loss": mean_loss(adam.weights, *train),
            "val_loss": mean_loss(adam.weights, *val),
        }
        trials.append({"trial_no": trial_no, "lr": lr, **losses})
        models.append(adam.weights)
    best_trial = min(trials, key=lambda trial: trial["val_loss"])
    expected = [trial | {"is_best": trial is best_trial} for trial in trials]
    assert_same_rows(
        collect_rows(jobs.tune_learning_rate(spark, filled_dir, out_dir=tmp_path)),
        expected,
    )
    np.testing.assert_allclose(
        load_saved_weights(spark, tmp_path / "model"),
        models[best_trial["trial_no"]],
        atol=1e-8,
    )


def is_sound_train_config(config: dict) -> bool:
    return (
        None not in config.values()
        and config["run_mode"] == "train"
        and config["model_name"] in ("base", "saved", "compact")
        and min(
            config["epochs"],
            config["batches_per_epoch"],
            config["num_warmup_steps"] + 1,
        )
        >= 1
        and 0 < config["lr"] < float("inf")
        and config["max_length"] >= 2
    )


def test_configured_train_runs(spark, filled_dir, tmp_path):
    tables = load_reference_tables(filled_dir)
    expected = []
    models = []
    examples = tables.examples("train")
    for config in filter(
        is_sound_train_config, read_table_rows(filled_dir, "run_configs")
    ):
        topic_examples = (
            example
            for example in examples
            if example["topic"] == f"{config['dataset']}_train"
        )
        messages = [
            list(group)
            for _, group in groupby(
                topic_examples, lambda row: (row["msg_offset"], row["partition_no"])
            )
        ]
        encoding_options = {
            "max_length": config["max_length"],
            "markers": config["add_special_tokens"],
        }
        batches = [
            tables.matrix(message, **encoding_options)
            for message in messages[: config["batches_per_epoch"]]
        ]
        schedule = (
            config["lr"],
            config["num_warmup_steps"],
            config["epochs"] * config["batches_per_epoch"],
        )
        adam = Adam(tables.weights(config["model_name"]))
        for epoch_no in range(config["epochs"] if batches else 0):
            loss = np.mean(
                [
                    adam.step(*batch, warmup_decay_lr(*schedule, adam.count))
                    for batch in batches
                ]
            ).item()
            row = {
                "config_id": config["config_id"],
                "epoch_no": epoch_no,
                "n_steps": len(batches),
                "mean_loss": loss,
            }
            expected.append(row)
        if batches:
            models.append((config, adam.weights))

    # Use a small Arrow batch size so that most runs span multiple batches.
    with spark_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 7):
        assert_same_rows(
            collect_rows(configured_train_runs(spark, filled_dir, out_dir=tmp_path)),
            expected,
        )
    for config, weights in models[:3]:
        model = load_model(spark, str(tmp_path / "models"), config["config_id"])
        np.testing.assert_allclose(model.tensors["weights"], weights, atol=1e-7)
        assert model.encoder.max_length == config["max_length"]
        assert model.encoder.add_special_tokens == config["add_special_tokens"]


@pytest.mark.parametrize(
    "job", [jobs.train_early_stopping, jobs.tune_learning_rate, configured_train_runs]
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).count() == 0
