"""Jobs that score feedback with stored models and compare models and settings."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.execution import run_concurrently, ensure_parallelism
from moodmill.functions.examples import SPLITS
from moodmill.functions.logits import argmax, margin, per_class_columns
from moodmill.models.classifier import Classifier
from moodmill.models.pretrained import (
    read_linear_model,
    read_linear_models,
    read_network,
)
from moodmill.models.store import load_model, load_scorer, save_model
from moodmill.operators import metrics, scoring
from moodmill.operators.batching import SEED, deterministic_random, filter_with_sentence
from moodmill.operators.ordering import top_k_per_group
from moodmill.plans import resolve_output_folder
from moodmill.plans.inputs import read_feedback_examples, read_usable_feedback


def score_texts(
    spark: SparkSession,
    data_dir: str,
    *,
    model_name: str = "saved",
    model_dir: str | None = None,
) -> DataFrame:
    """Return the logits and predicted sentiment for each record.

    If set, ``model_dir`` (the directory of a saved model or an ONNX export) overrides ``model_name``.
    """
    model = (
        load_scorer(spark, model_dir)
        if model_dir
        else read_linear_model(spark, data_dir, model_name)
    )
    scored = scoring.score_texts(read_feedback_examples(spark, data_dir), model)
    return scored.select(
        "record_id", *per_class_columns("logit", F.col("logits")), "pred"
    )


def score_with_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every sentence with the pretrained network instead of a linear classifier."""
    records = filter_with_sentence(read_feedback_examples(spark, data_dir))
    scored = metrics.class_probabilities(
        scoring.score_texts(records, read_network(spark, data_dir))
    )
    return scored.select("record_id", "prob_0", "prob_1", "prob_2", "pred")


def save_and_load_model(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Export each stored model with its tokenizer, reload it, and score the val split."""
    output_dir = resolve_output_folder(spark, out_dir)

    def export_and_load(name: str, model: Classifier) -> tuple[str, Classifier]:
        model_dir = f"{output_dir}/model-{quote(name, safe='')}"
        save_model(spark, model, model_dir)
        return name, load_model(spark, model_dir)

    models = read_linear_models(spark, data_dir)
    reloaded_models = dict(
        run_concurrently(
            spark, *(partial(export_and_load, *entry) for entry in models.items())
        )
    )
    records = filter_with_sentence(read_feedback_examples(spark, data_dir)).filter(
        F.col("split") == "val"
    )
    scored = scoring.score_per_model(records, reloaded_models, "model_name")
    return scored.select(
        "model_name", "record_id", *per_class_columns("logit", F.col("logits"))
    )


def compare_models(
    spark: SparkSession, data_dir: str, *, before: str = "base", after: str = "saved"
) -> DataFrame:
    """Compare two models on the test split, counting fixes and regressions per dataset and class."""
    models = read_linear_models(spark, data_dir, before, after)
    scored = scoring.score_with_models(
        read_usable_feedback(spark, data_dir, "test"), [models[before], models[after]]
    )
    pred_before, pred_after = (
        argmax(F.col("scores")[index]["logits"]) for index in range(2)
    )
    was_correct = pred_before == F.col("gt")
    is_correct = pred_after == F.col("gt")
    return scored.groupBy("dataset", "gt").agg(
        F.count("*").alias("n_records"),
        F.count_if(was_correct & is_correct).alias("n_both"),
        F.count_if(~was_correct & is_correct).alias("n_fixed"),
        F.count_if(was_correct & ~is_correct).alias("n_broken"),
        F.count_if(~was_correct & ~is_correct).alias("n_neither"),
        F.count_if(pred_before != pred_after).alias("n_changed"),
    )


def max_length_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    model_name: str = "saved",
    lengths: Sequence[int] = (8, 16, 32, 64, 128, 256),
) -> DataFrame:
    """Compute val accuracy and loss for each truncation length in a single pass."""
    model = read_linear_model(spark, data_dir, model_name)
    models_by_length = {
        length: model.with_encoding(max_length=length) for length in lengths
    }
    scored = scoring.score_per_model(
        read_usable_feedback(spark, data_dir, "val"), models_by_length, "max_length"
    )
    return (
        metrics.with_loss(scored)
        .groupBy("max_length")
        .agg(
            F.count("*").alias("n_records"),
            F.count_if("truncated").alias("n_truncated"),
            metrics.accuracy_agg().alias("accuracy"),
            F.avg("loss").alias("mean_loss"),
        )
    )


def select_model_on_val(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each dataset's best stored model by val accuracy and report its test accuracy."""
    records = read_usable_feedback(spark, data_dir, "val", "test")
    scored = scoring.score_per_model(
        records, read_linear_models(spark, data_dir), "model_name"
    )
    is_val = F.col("split") == "val"
    is_correct = F.col("pred") == F.col("gt")
    counts = scored.groupBy("dataset", "model_name").agg(
        F.count_if(is_val).alias("n_val"),
        F.count_if(is_val & is_correct).alias("n_val_right"),
        F.count_if(~is_val).alias("n_test"),
        F.count_if(~is_val & is_correct).alias("n_test_right"),
    )
    model_metrics = F.struct(
        "model_name",
        "n_val",
        F.try_divide("n_val_right", "n_val").alias("val_accuracy"),
        "n_test",
        F.try_divide("n_test_right", "n_test").alias("test_accuracy"),
    )
    sort_key = F.struct(-F.col("n_val_right"), "model_name")
    best_models = (
        counts.filter("n_val > 0")
        .groupBy("dataset")
        .agg(F.min_by(model_metrics, sort_key).alias("best"))
    )
    return best_models.select("dataset", "best.*")


def worst_mistakes(
    spark: SparkSession, data_dir: str, *, model_name: str = "saved", limit: int = 10
) -> DataFrame:
    """Return the most confidently misclassified test sentences for each dataset and class."""
    model = read_linear_model(spark, data_dir, model_name)
    scored = scoring.score_texts(read_usable_feedback(spark, data_dir, "test"), model)
    misclassified = scored.filter("pred != gt").withColumn(
        "margin", margin(F.col("logits"), F.col("gt"))
    )
    top_errors = top_k_per_group(
        misclassified, ["dataset", "gt"], [F.desc("margin"), "record_id"], limit
    )
    return top_errors.select(
        "dataset", "gt", "place", "record_id", "sentence", "pred", "margin"
    )


def sampled_accuracy(
    spark: SparkSession,
    data_dir: str,
    *,
    model_name: str = "saved",
    sample_size: int = 1000,
    seed: int = SEED,
) -> DataFrame:
    """Estimate a model's accuracy on each split from a random sample. Only the sample is tokenized."""
    group_cols = ["dataset", "split"]
    records = read_usable_feedback(spark, data_dir, *SPLITS)
    randomized = records.withColumn("draw", deterministic_random(["record_id"], seed))
    sample = top_k_per_group(randomized, group_cols, ["draw", "record_id"], sample_size)
    scored = scoring.score_texts(sample, read_linear_model(spark, data_dir, model_name))
    estimates = scored.groupBy(group_cols).agg(
        F.count("*").alias("n_sampled"), metrics.accuracy_agg().alias("est_accuracy")
    )
    return (
        records.groupBy(group_cols)
        .agg(F.count("*").alias("n_records"))
        .join(estimates, group_cols)
    )
