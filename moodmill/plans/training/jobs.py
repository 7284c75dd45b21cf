"""Jobs that fine-tune stored models, tune hyperparameters and fit new classifiers."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.execution import ensure_parallelism, task_count
from moodmill.functions.examples import is_topic_in_splits, is_usable
from moodmill.functions.logits import argmax
from moodmill.models.pretrained import read_linear_model, read_network, to_weights_table
from moodmill.models.store import load_model, save_model, save_models
from moodmill.operators.batching import filter_usable_examples
from moodmill.operators.joins import join_lookup
from moodmill.operators.messages import deduplicate_messages, message_examples
from moodmill.operators.metrics import class_probabilities
from moodmill.operators.scoring import score_texts, score_with_models
from moodmill.plans import resolve_output_folder
from moodmill.plans.inputs import (
    read_deliveries,
    read_feedback_examples,
    read_labelled_documents,
    split_by_id,
    read_usable_feedback,
)
from moodmill.sources.storage import materialize
from moodmill.sources.tables import create_local_df, read_table
from moodmill.training import descent, per_group, synchronous
from moodmill.training.adam import LearningRateSchedule
from moodmill.training.from_scratch import (
    DocumentClassifier,
    VectorClassifier,
    init_text_model,
)
from moodmill.training.stepped import ResumableRun
from moodmill.training.synchronous import TrainingConfig

FINETUNING_SCHEDULE = LearningRateSchedule(lr=0.05, warmup_steps=4, total_steps=20)
FROM_SCRATCH_CONFIG = TrainingConfig(lr=0.2)
NETWORK_CONFIG = TrainingConfig(lr=0.08)
PER_DATASET_CONFIG = TrainingConfig(epochs=3, lr=0.1)

# Interleave topics by offset instead of reading them sequentially.
_CROSS_TOPIC_ORDER = ("msg_offset", "partition_no", "topic", "pos")


def loss_gradient(
    spark: SparkSession, data_dir: str, *, model_name: str = "base"
) -> DataFrame:
    """Compute the full-batch gradient of the mean training loss for each observed token."""
    model = read_linear_model(spark, data_dir, model_name)
    return descent.compute_token_gradients(
        read_usable_feedback(spark, data_dir, "train"), model
    )


def finetune_weights(
    spark: SparkSession,
    data_dir: str,
    *,
    schedule: LearningRateSchedule = FINETUNING_SCHEDULE,
    out_dir: str | None = None,
) -> DataFrame:
    """Fine-tune ``base`` in one reproducible large-batch pass over all train topics and return its weights."""
    output_dir = resolve_output_folder(spark, out_dir)
    model = _prepare_run(spark, data_dir, f"{output_dir}/run", schedule).advance()
    save_model(spark, model, f"{output_dir}/model")
    return to_weights_table(spark, model)


def resume_training(
    spark: SparkSession,
    data_dir: str,
    *,
    stop_after: int = 9,
    schedule: LearningRateSchedule = FINETUNING_SCHEDULE,
    out_dir: str | None = None,
) -> DataFrame:
    """Interrupt a :func:`finetune_weights` run, resume it from its checkpoint, and return the loss history."""
    output_dir = resolve_output_folder(spark, out_dir)
    _prepare_run(spark, data_dir, f"{output_dir}/run", schedule).advance(stop_after)
    resumed_run = ResumableRun(spark, f"{output_dir}/run")
    save_model(spark, resumed_run.advance(), f"{output_dir}/model")
    return resumed_run.history()


def train_early_stopping(
    spark: SparkSession,
    data_dir: str,
    *,
    lr: float = 0.1,
    max_epochs: int = 20,
    patience: int = 3,
    out_dir: str | None = None,
) -> DataFrame:
    """Train ``base`` with early stopping on val loss and save the model from the best epoch."""
    examples = _load_train_val_examples(spark, data_dir)
    model = read_linear_model(spark, data_dir, "base")
    rows = []
    if result := descent.train_with_early_stopping(
        examples, model, lr=lr, max_epochs=max_epochs, patience=patience
    ):
        save_model(
            spark, result.model, f"{resolve_output_folder(spark, out_dir)}/model"
        )
        rows = [
            (epoch, *losses, epoch == result.best)
            for epoch, losses in enumerate(result.losses)
        ]
    return create_local_df(
        spark, rows, "epoch_no int, train_loss double, val_loss double, is_best boolean"
    )


def tune_learning_rate(
    spark: SparkSession,
    data_dir: str,
    *,
    rates: Sequence[float] = (0.00005, 0.001, 0.01, 0.1),
    updates: int = 10,
    out_dir: str | None = None,
) -> DataFrame:
    """Train ``base`` once per candidate learning rate, and save the model with the lowest val loss."""
    examples = _load_train_val_examples(spark, data_dir)
    model = read_linear_model(spark, data_dir, "base")
    rows = []
    if result := descent.search_learning_rates(examples, model, rates, updates=updates):
        save_model(
            spark, result.model, f"{resolve_output_folder(spark, out_dir)}/model"
        )
        rows = [
            (trial, rates[trial], *losses, trial == result.best)
            for trial, losses in enumerate(result.losses)
        ]
    return create_local_df(
        spark,
        rows,
        "trial_no int, lr double, train_loss double, val_loss double, is_best boolean",
    )


def train_per_dataset(
    spark: SparkSession,
    data_dir: str,
    *,
    recipe: TrainingConfig = PER_DATASET_CONFIG,
    shard_size: int = per_group.SHARD_SIZE,
    out_dir: str | None = None,
) -> DataFrame:
    """Fine-tune ``base`` separately for every dataset, save the models, and test each on its own dataset."""
    model = read_linear_model(spark, data_dir, "base")
    usable = is_usable(F.col("sentence"), F.col("label_id"))
    count_exprs = (
        F.count_if(usable & (F.col("split") == split)).alias(f"n_{split}")
        for split in ("train", "test")
    )
    sizes = materialize(
        read_feedback_examples(spark, data_dir).groupBy("dataset").agg(*count_exprs),
        "datasets",
    )

    train_df = read_usable_feedback(spark, data_dir, "train")
    dataset_models = per_group.train_per_group(
        train_df, sizes.drop("n_test"), ["record_id"], model, recipe, shard_size
    )
    save_models(
        dataset_models,
        "dataset",
        model,
        f"{resolve_output_folder(spark, out_dir)}/models",
    )

    test_df = read_usable_feedback(spark, data_dir, "test").drop("split")
    predictions = per_group.predict_per_group(
        test_df, sizes.drop("n_train"), ["record_id"], dataset_models, model, shard_size
    )
    predictions_with_sizes = join_lookup(
        predictions, sizes, ["dataset"], salt_by="record_id"
    )
    return predictions_with_sizes.select(
        "record_id", "dataset", "gt", "n_train", "pred"
    )


def finetune_network(
    spark: SparkSession,
    data_dir: str,
    *,
    recipe: TrainingConfig = NETWORK_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Fine-tune all layers of the pretrained network and return test predictions from before and after."""
    network = read_network(spark, data_dir)
    result = synchronous.train_classifier(
        read_usable_feedback(spark, data_dir, "train"), ["record_id"], network, recipe
    )
    save_model(
        spark,
        result.model,
        f"{resolve_output_folder(spark, out_dir)}/model",
        losses=result.losses,
    )
    scored = score_with_models(
        read_usable_feedback(spark, data_dir, "test"), [network, result.model]
    )
    pred_before, pred_after = (
        argmax(F.col("scores")[index]["logits"]) for index in range(2)
    )
    return scored.select(
        "record_id",
        "gt",
        pred_before.alias("pred_before"),
        pred_after.alias("pred_after"),
    )


def train_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    recipe: TrainingConfig = FROM_SCRATCH_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Fit a sentiment classifier from scratch, save and reload it, and score the val and test splits."""
    model_dir = f"{resolve_output_folder(spark, out_dir)}/model"
    train_df = read_usable_feedback(spark, data_dir, "train")
    result = synchronous.train_classifier(
        train_df, ["record_id"], init_text_model(), recipe
    )
    save_model(spark, result.model, model_dir, losses=result.losses)
    scored = score_texts(
        read_usable_feedback(spark, data_dir, "val", "test"),
        load_model(spark, model_dir),
    )
    return class_probabilities(scored).select(
        "record_id", "split", "gt", "prob_0", "prob_1", "prob_2", "pred"
    )


def train_document_classifier(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Fit the text classifier on long documents with imbalanced classes and score the test split."""
    documents = filter_usable_examples(read_labelled_documents(spark, data_dir))
    model = DocumentClassifier.fit(
        documents.filter("split = 'train'").repartition(task_count(spark), "doc_id")
    )
    model.save(spark, f"{resolve_output_folder(spark, out_dir)}/model")
    return model.classify(documents.filter("split = 'test'")).select(
        "doc_id", "gt", "pred"
    )


def train_dense_classifier(
    spark: SparkSession, data_dir: str, *, dimensions: int = 64
) -> DataFrame:
    """Train a classification head with any number of classes on precomputed embeddings."""
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    embeddings = (
        read_table(spark, data_dir, "embeddings")
        .filter(
            F.col("label").isNotNull()
            & (F.array_size("embedding") == dimensions)
            & is_finite
        )
        .withColumn("held_out", split_by_id("vec_id") == "test")
    )
    classifier = VectorClassifier.fit(embeddings.filter("NOT held_out"))
    if classifier is None:
        return create_local_df(
            spark,
            [],
            "vec_id bigint, label int, held_out boolean, probs array<double>, pred int",
        )
    return classifier.classify(embeddings).drop("embedding")


def _load_topic_examples(spark: SparkSession, data_dir: str, *splits: str) -> DataFrame:
    messages = deduplicate_messages(
        read_deliveries(spark, data_dir).filter(is_topic_in_splits(*splits))
    )
    return filter_usable_examples(message_examples(messages))


def _prepare_run(
    spark: SparkSession, data_dir: str, run_dir: str, schedule: LearningRateSchedule
) -> ResumableRun:
    run = ResumableRun(spark, run_dir)
    model = read_linear_model(spark, data_dir, "base")
    run.prepare(
        _load_topic_examples(spark, data_dir, "train"),
        _CROSS_TOPIC_ORDER,
        model,
        schedule,
    )
    return run


def _load_train_val_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    examples = ensure_parallelism(
        read_usable_feedback(spark, data_dir, "train", "val"), "record_id"
    )
    return examples.withColumn("held_out", F.col("split") == "val")
