"""End-to-end pipelines for publishing, consuming, training and testing, including config-driven runs."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodmill import workflow
from moodmill.execution import run_concurrently, task_count
from moodmill.functions.examples import is_topic_in_splits, topic_dataset
from moodmill.models.classifier import Classifier
from moodmill.models.pretrained import (
    read_linear_model,
    read_linear_models,
    read_model_names,
)
from moodmill.models.store import load_model, save_model, save_models
from moodmill.operators import batching, messages, metrics, run_configs
from moodmill.operators.joins import join_lookup
from moodmill.operators.ordering import OrderSpec
from moodmill.operators.scoring import score_texts
from moodmill.plans import resolve_output_folder
from moodmill.plans.inputs import read_deliveries, read_labelled_documents
from moodmill.settings import Settings
from moodmill.sources.commits import commit_table
from moodmill.sources.predictions import write_predictions
from moodmill.sources.storage import materialize
from moodmill.sources.tables import create_local_df, read_table, table_path
from moodmill.training.per_message import train_runs

log = logging.getLogger(__name__)

_TESTED_BATCHES_SCHEMA = (
    "dataset string, partition_no int, msg_offset bigint, n_updates bigint, n_usable int, mean_loss double, "
    "accuracy double, macro_precision double, macro_recall double, macro_f1 double"
)


def train_from_topics(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Run train mode: fine-tune ``base`` on the train topics, save it, then use it to score the test topics."""
    settings = _build_settings(
        spark, data_dir, out_dir, topics=table_path(data_dir, "topic_messages")
    )
    _, examples_df = run_concurrently(
        spark,
        partial(_train_if_data_available, spark, settings),
        partial(workflow.consume, spark, settings, "test"),
    )
    scored_df = score_texts(examples_df, load_model(spark, settings.model_dir))
    return scored_df.select(*messages.EXAMPLE_KEY, "gt", "pred")


def evaluate_from_topics(
    spark: SparkSession,
    data_dir: str,
    *,
    model_name: str = "saved",
    out_dir: str | None = None,
) -> DataFrame:
    """Run test mode: score the test topics with a stored model, write the predictions and return the metrics."""
    settings = _build_settings(
        spark, data_dir, out_dir, topics=table_path(data_dir, "topic_messages")
    )
    _install_model(spark, settings, model_name)
    return workflow.run(spark, settings, "test").metrics


def publish_then_evaluate(
    spark: SparkSession,
    data_dir: str,
    *,
    model_name: str = "saved",
    out_dir: str | None = None,
) -> DataFrame:
    """Publish the test split files, consume and score the messages, and return per-class metrics."""
    settings = _build_settings(spark, data_dir, out_dir)
    run_concurrently(
        spark,
        partial(workflow.publish, spark, settings, "test", label="test"),
        partial(_install_model, spark, settings, model_name),
    )
    predictions_df = workflow.run(spark, settings, "test").predictions
    return metrics.class_metrics(
        predictions_df.withColumn("dataset", topic_dataset("test")), ["dataset"]
    )


def publish_train_test(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline: publish the train and test files, then fine-tune, save, reload and test ``base``."""
    settings = _build_settings(spark, data_dir, out_dir)
    workflow.publish(spark, settings, "train", "test", label="train-test")
    _train_if_data_available(spark, settings)
    predictions_df = workflow.evaluate(spark, settings, keep=["sentence"]).predictions
    return predictions_df.select(
        topic_dataset("test").alias("dataset"), "sentence", "gt", "pred"
    )


def train_then_test_topics(
    spark: SparkSession,
    data_dir: str,
    *,
    datasets: Sequence[str] | None = None,
    epochs: int = 1,
    lr: float = 0.001,
    num_warmup_steps: int = 50,
    out_dir: str | None = None,
) -> DataFrame:
    """Train a model per dataset with one update per message, then return metrics for each test mini-batch."""
    train_options = {
        "update_per_message": True,
        "epochs": epochs,
        "lr": lr,
        "num_warmup_steps": num_warmup_steps,
    }
    topics_path = table_path(data_dir, "topic_messages")
    settings = _build_settings(
        spark, data_dir, out_dir, topics=topics_path, datasets=datasets, **train_options
    )
    try:
        updates_df = (
            workflow.run(spark, settings, "train")
            .groupBy("dataset")
            .agg(F.count("*").alias("n_updates"))
        )
    except workflow.NothingToLearn:
        return create_local_df(spark, [], _TESTED_BATCHES_SCHEMA)
    metrics_df = workflow.run(spark, settings, "test").batch_metrics.withColumn(
        "dataset", topic_dataset("test")
    )
    return join_lookup(metrics_df, updates_df, ["dataset"], salt_by="msg_offset").to(
        StructType.fromDDL(_TESTED_BATCHES_SCHEMA)
    )


def check_run_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, before launch, which configurations are invalid or request more batches than their topic has."""
    configs_df = read_table(spark, data_dir, "run_configs")
    return run_configs.check_run_configs(
        configs_df, read_deliveries(spark, data_dir), read_model_names(spark, data_dir)
    )


def configured_train_runs(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Run each valid train configuration, save its model and return its loss per epoch."""
    models = read_linear_models(spark, data_dir)
    template = next(iter(models.values()))
    output_path = resolve_output_folder(spark, out_dir)
    trained_df, losses_df = train_runs(
        _load_run_batches(spark, data_dir, "train", models, output_path),
        "config_id",
        models,
    )
    save_models(
        trained_df, "config_id", template, f"{output_path}/models", losses=losses_df
    )
    losses_by_epoch = losses_df.groupBy("config_id", "epoch_no")
    return losses_by_epoch.agg(
        F.count("*").alias("n_steps"), F.avg("mean_loss").alias("mean_loss")
    )


def run_test_configs(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Run each valid test configuration, write its predictions and return its metrics."""
    models = read_linear_models(spark, data_dir)
    output_path = resolve_output_folder(spark, out_dir)
    batches_df = _load_run_batches(spark, data_dir, "test", models, output_path)
    predictions_df = materialize(
        run_configs.predict_test_runs(batches_df, models), "predictions"
    )
    order = OrderSpec("batch_no", ("pos",), block_bits=10, position_bits=32)
    write_predictions(predictions_df, "config_id", order, f"{output_path}/results")
    return metrics.batch_metrics(
        predictions_df, ["config_id", "n_batches"], n_examples=F.count("*")
    )


def keyword_scorer(text: Column) -> Column:
    """Compute rule-based logits: insults raise the toxic score, and the symbol ratio raises the low-quality score."""
    n_insults = F.regexp_count(text, F.lit("idiot|worthless"))
    symbol_score = F.try_divide(
        50.0 * F.regexp_count(text, F.lit("[!#$%&*|]")), F.length(text)
    )
    return F.array(2.0 * n_insults, F.coalesce(symbol_score, F.lit(0.0)), F.lit(1.0))


def document_class_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    scorer: Callable[[Column], Column] = keyword_scorer,
) -> DataFrame:
    """Round-trip long documents through batching and message encoding, score them and return per-class metrics.

    ``scorer`` maps a text column to a logits column. Batch order does not matter, so each task batches its own
    shard of a split, and each shard may end with a partial batch.
    """
    sharded_df = read_labelled_documents(spark, data_dir).withColumn(
        "share", F.pmod(F.hash("doc_id"), F.lit(task_count(spark)))
    )
    ordinal = (
        F.row_number().over(Window.partitionBy("split", "share").orderBy("doc_id")) - 1
    )
    assigned_df = batching.assign_batches(sharded_df.withColumn("ordinal", ordinal))
    messages_df = messages.encode_messages(
        batching.collate_batches(assigned_df, ["split", "share"])
    )
    examples_df = batching.filter_usable_examples(
        batching.unbatch(messages.parse_messages(messages_df), ["split"])
    )
    predictions_df = metrics.predict_labels(
        examples_df.withColumn("logits", scorer(F.col("sentence")))
    )
    return metrics.class_metrics(predictions_df, ["split"])


def _build_settings(
    spark: SparkSession, data_dir: str, out_dir: str | None, **overrides
) -> Settings:
    splits_path = table_path(data_dir, "split_files")
    return Settings.within(
        resolve_output_folder(spark, out_dir),
        split_files=splits_path,
        model_tables=data_dir,
        **overrides,
    )


def _train_if_data_available(spark: SparkSession, settings: Settings) -> None:
    """Run train mode, falling back to the initial model if there is no training data."""
    try:
        workflow.run(spark, settings, "train")
    except workflow.NothingToLearn as exc:
        log.warning("%s, so %s is tested as it is", exc, settings.model_name)
        _install_model(spark, settings, settings.model_name)


def _install_model(spark: SparkSession, settings: Settings, model_name: str) -> None:
    """Copy a stored model to the directory where train mode saves its model."""
    save_model(
        spark,
        read_linear_model(spark, settings.model_tables, model_name),
        settings.model_dir,
    )


def _load_run_batches(
    spark: SparkSession,
    data_dir: str,
    run_mode: str,
    models: dict[str, Classifier],
    output_path: str,
) -> DataFrame:
    """Load the mini-batches for a mode's valid runs and write invalid configurations to ``<output_path>/refused``."""
    configs_df = read_table(spark, data_dir, "run_configs")
    runs_df = run_configs.filter_valid_runs(configs_df, run_mode, models)
    deliveries_df = read_deliveries(spark, data_dir).filter(
        is_topic_in_splits(run_mode)
    )
    batches_df, _ = run_concurrently(
        spark,
        partial(
            run_configs.run_batches,
            runs_df,
            deliveries_df,
            next(iter(models.values())).encoder.tokenizer,
        ),
        partial(
            commit_table,
            run_configs.filter_invalid_configs(configs_df, models),
            f"{output_path}/refused",
        ),
    )
    return batches_df
