"""Entry points for publishing splits, training on their topics, and evaluating saved models."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodmill.execution import run_concurrently
from moodmill.functions.examples import NUM_LABELS, require_split, topic_dataset
from moodmill.models.classifier import Classifier
from moodmill.models.pretrained import read_linear_model
from moodmill.models.store import SavedModel, load_model, save_model, save_models
from moodmill.operators import batching
from moodmill.operators.messages import EXAMPLE_KEY, MESSAGE_KEY, count_usable
from moodmill.operators.metrics import batch_metrics, with_loss
from moodmill.operators.offsets import take_batches
from moodmill.operators.ordering import with_ordinal
from moodmill.operators.run_configs import RUN_MODES, tokenize_usable
from moodmill.operators.scoring import score_texts
from moodmill.settings import Settings
from moodmill.sources import split_files
from moodmill.sources.commits import commit_table, commit_and_read
from moodmill.sources.predictions import write_predictions
from moodmill.sources.storage import materialize
from moodmill.sources.tables import SCHEMAS
from moodmill.sources.topics import PUBLISHED_ORDER, TRACED_ARRAYS, open_topics, origin
from moodmill.streaming.landing import LandingJob
from moodmill.streaming.learning import OnlineTrainer
from moodmill.training.per_group import predict_per_group
from moodmill.training.per_message import train_runs
from moodmill.training.synchronous import train_classifier

log = logging.getLogger(__name__)


class NothingToLearn(LookupError):
    """The chosen train topics hold no usable example."""


class Evaluation(NamedTuple):
    """Persisted outputs of test mode. ``results_dir`` holds the prediction files, and ``saved`` is the loaded model."""

    predictions: DataFrame
    metrics: DataFrame
    batch_metrics: DataFrame
    results_dir: str
    saved: SavedModel


def publish(
    spark: SparkSession,
    settings: Settings,
    split: str,
    *more_splits: str,
    label: str = "",
) -> None:
    """Publish splits of the selected datasets as mini-batches, each to its topic ``<dataset>_<split>``.

    Train keeps file order; val and test are shuffled. Unreadable files and incomplete records are listed in
    ``<work_dir>/rejects``. A failed call publishes nothing, and a call whose ``label`` was already published is
    skipped.
    """
    splits = [require_split(name) for name in (split, *more_splits)]
    files = split_files.parse_split_files(_read_split_files(spark, settings, splits))
    parsed = materialize(split_files.with_complete_count(files), "records")

    def publish_batches() -> None:
        batched = batching.assign_batches(
            number_records(parsed, splits, settings.seed), settings.batch_size
        )
        with_origin = batched.withColumn(
            "origin", origin(F.col("file_id"), F.col("record_no"))
        )
        open_topics(spark, settings.topics).publish(
            batching.collate_batches(with_origin, ["topic"], TRACED_ARRAYS), label
        )

    rejects = split_files.rejects(parsed.drop("n_complete"))
    run_concurrently(
        spark,
        publish_batches,
        partial(commit_table, rejects, f"{settings.work_dir}/rejects", label),
    )


def number_records(parsed: DataFrame, splits: Sequence[str], seed: int) -> DataFrame:
    """Return the complete records with an ``ordinal`` within each ``topic``. ``parsed`` must have ``n_complete``."""
    files = split_files.filter_complete_records(
        batching.route_accepted_records(parsed).drop("dataset")
    )
    parts = []
    if ordered_splits := [
        split for split in splits if split not in batching.SHUFFLED_SPLITS
    ]:
        parts.append(
            split_files.number_in_file_order(
                files.filter(F.col("split").isin(ordered_splits)), ["topic"]
            )
        )
    if shuffled_splits := [
        split for split in splits if split in batching.SHUFFLED_SPLITS
    ]:
        records = split_files.read_examples(
            files.filter(F.col("split").isin(shuffled_splits))
        )
        parts.append(
            batching.with_random_ordinal(
                records, ["topic"], ["file_id", "record_no"], seed
            )
        )
    return reduce(DataFrame.unionByName, parts)


def run(
    spark: SparkSession, settings: Settings, mode: str, save_dir: str | None = None
) -> DataFrame | Evaluation:
    """Run in ``train`` or ``test`` mode. ``save_dir`` overrides the configured directory in either mode."""
    if mode not in RUN_MODES:
        raise ValueError(
            f"unknown mode {mode!r}; expected one of {', '.join(RUN_MODES)}"
        )
    settings = replace(settings, save_dir=save_dir or settings.save_dir)
    return train(spark, settings) if mode == "train" else evaluate(spark, settings)


def train(spark: SparkSession, settings: Settings) -> DataFrame:
    """Fine-tune the pretrained model on the selected train topics, save it, and return the loss of each update.

    :attr:`Settings.per_message` selects one model per dataset instead of a single shared model. If there are no
    usable examples, :class:`NothingToLearn` is raised and nothing is saved.
    """
    landed, model = run_concurrently(
        spark,
        partial(land, spark, settings, "train"),
        partial(pretrained_model, spark, settings),
    )
    if landed.filter(count_usable(model.num_labels) > 0).isEmpty():
        raise NothingToLearn(
            f"the chosen train topics in {settings.topics} hold no usable example"
        )
    batches = _select_run_batches(landed, settings, model.num_labels)
    if settings.per_message:
        _train_each_dataset(batches, model, settings)
    else:
        result = train_classifier(
            _extract_usable_examples(batches, model.num_labels),
            EXAMPLE_KEY,
            model,
            settings.recipe,
        )
        save_model(spark, result.model, settings.model_dir, losses=result.losses)
    saved_model = SavedModel(spark, settings.model_dir)
    log.info("the model and the loss of each update are in %s", saved_model.commit.path)
    return saved_model.report("losses")


def start_training(
    spark: SparkSession, settings: Settings, trigger_interval: str
) -> StreamingQuery:
    """Train one model continuously on the selected train topics until the caller stops the returned query.

    Every ``trigger_interval``, the query applies up to ``steps_per_epoch`` updates from new data and saves the
    model to the directory test mode loads from. After a restart, it resumes from the saved state.
    """
    folder = _work_folder(settings, "learning")
    model = pretrained_model(spark, settings)
    trainer = OnlineTrainer(
        spark, folder, model, settings.lr, settings.steps_per_epoch, settings.model_dir
    )
    return trainer.start(
        open_topics(spark, settings.topics).stream(
            "train", datasets=settings.chosen_datasets
        ),
        trigger_interval,
    )


def evaluate(
    spark: SparkSession,
    settings: Settings,
    split: str = "test",
    keep: Sequence[str] = (),
) -> Evaluation:
    """Score a split of the selected datasets with the latest saved model, or with per-dataset models if saved.

    Under ``save_dir``, prediction files are written to ``results_<split>``, per-topic metrics to ``metrics_<split>``
    and per-batch metrics to ``batch_metrics_<split>``. Overall metrics are logged. ``keep`` lists additional
    example columns, such as ``sentence``, to include in the returned predictions.
    """
    saved_model = SavedModel(spark, settings.model_dir)
    model = saved_model.model.with_encoding(**settings.encoding)
    examples = consume(spark, settings, split, model.num_labels)
    num_labels = model.num_labels
    if saved_model.is_collection:
        examples = examples.withColumn("member", topic_dataset(split))
        group_sizes = materialize(examples.groupBy("member").count(), "sizes")
        scored = predict_per_group(
            examples, group_sizes, EXAMPLE_KEY, saved_model.members(), model
        )
    else:
        scored = score_texts(examples, model)
    scored_with_loss = with_loss(scored, num_labels).select(
        *EXAMPLE_KEY, PUBLISHED_ORDER.position, *keep, "gt", "pred", "loss"
    )
    predictions = materialize(scored_with_loss, "predictions")

    def write_metrics(name: str, keys: Sequence[str], **extra_aggs) -> DataFrame:
        return commit_and_read(
            batch_metrics(predictions, keys, num_labels, **extra_aggs),
            f"{settings.save_dir}/{name}_{split}",
        )

    example_order = replace(PUBLISHED_ORDER, ties=(*PUBLISHED_ORDER.ties, "pos"))
    metrics_by_topic, metrics_by_batch, results_dir, overall_metrics = run_concurrently(
        spark,
        partial(write_metrics, "metrics", ["topic"], n_examples=F.count("*")),
        partial(
            write_metrics,
            "batch_metrics",
            MESSAGE_KEY,
            n_usable=F.count("*").cast("int"),
            mean_loss=F.avg("loss"),
        ),
        partial(
            write_predictions,
            predictions,
            "topic",
            example_order,
            f"{settings.save_dir}/results_{split}",
        ),
        lambda: batch_metrics(
            predictions, (), num_labels, n_examples=F.count("*")
        ).first(),
    )
    log.info("%s: %s", split, overall_metrics.asDict())
    return Evaluation(
        predictions, metrics_by_topic, metrics_by_batch, results_dir, saved_model
    )


def land(spark: SparkSession, settings: Settings, split: str) -> DataFrame:
    """Ingest new messages from a split's selected topics and return all valid mini-batches with their ``position``."""
    topics = open_topics(spark, settings.topics)
    landing_job = LandingJob(spark, _work_folder(settings, f"landed_{split}"))
    landing_job.drain(
        topics.stream(require_split(split), datasets=settings.chosen_datasets)
    )
    return (
        landing_job.rows()
        .filter("is_valid")
        .withColumn(PUBLISHED_ORDER.position, topics.position())
    )


def consume(
    spark: SparkSession, settings: Settings, split: str, num_labels: int = NUM_LABELS
) -> DataFrame:
    """Ingest new messages from a split's selected topics and return the usable examples for a run."""
    return _extract_usable_examples(
        _select_run_batches(land(spark, settings, split), settings, num_labels),
        num_labels,
    )


def pretrained_model(spark: SparkSession, settings: Settings) -> Classifier:
    if settings.model_tables:
        model = read_linear_model(spark, settings.model_tables, settings.model_name)
    else:
        model = load_model(spark, settings.model_name)
    return model.with_encoding(**settings.encoding)


def _select_run_batches(
    landed: DataFrame, settings: Settings, num_labels: int
) -> DataFrame:
    usable = landed.filter(count_usable(num_labels) > 0)
    return (
        take_batches(usable, settings.batches_per_epoch, PUBLISHED_ORDER)
        if settings.batches_per_epoch
        else usable
    )


def _extract_usable_examples(batches: DataFrame, num_labels: int) -> DataFrame:
    examples = batching.unbatch(
        batches, [*MESSAGE_KEY, PUBLISHED_ORDER.position], batching.TRAINING_ARRAYS
    )
    return batching.filter_usable_examples(examples, num_labels)


def _train_each_dataset(
    batches: DataFrame, model: Classifier, settings: Settings
) -> None:
    tokenized = tokenize_usable(
        batches, model.encoder.tokenizer, model.encoder.max_length, model.num_labels
    )
    numbered = with_ordinal(
        tokenized, ["topic"], PUBLISHED_ORDER, "batch_no", total="n_batches"
    )
    runs = numbered.withColumns(
        {
            "dataset": topic_dataset("train"),
            "model_name": F.lit(settings.model_name),
            "epochs": F.lit(settings.epochs),
            "batches_per_epoch": F.coalesce(
                F.lit(settings.batches_per_epoch), "n_batches"
            ),
            "num_warmup_steps": F.lit(settings.num_warmup_steps),
            "lr": F.lit(settings.lr),
            "max_length": F.lit(model.encoder.max_length),
            "add_special_tokens": F.lit(model.encoder.add_special_tokens),
        }
    )
    members, losses = train_runs(runs, "dataset", {settings.model_name: model})
    save_models(members, "dataset", model, settings.model_dir, losses=losses)


def _work_folder(settings: Settings, name: str) -> str:
    """Return a work directory specific to the dataset selection, since a stream never revisits data it filtered out."""
    datasets = settings.chosen_datasets
    suffix = (
        ""
        if datasets is None
        else "_" + hashlib.sha256(repr(sorted(datasets)).encode()).hexdigest()[:12]
    )
    return f"{settings.work_dir}/{name}{suffix}"


def _read_split_files(
    spark: SparkSession, settings: Settings, splits: list[str]
) -> DataFrame:
    datasets = settings.chosen_datasets
    if isinstance(settings.split_files, str):
        table = spark.read.schema(SCHEMAS["split_files"]).parquet(settings.split_files)
        return table.filter(
            F.col("split").isin(splits)
            & (datasets is None or F.col("dataset").isin(*datasets))
        )
    paths = {
        dataset: {
            split: path
            for split, path in split_paths.items()
            if require_split(split) in splits
        }
        for dataset, split_paths in (settings.split_files or {}).items()
        if dataset in datasets
    }
    if not any(paths.values()):
        raise ValueError(f"the settings name no split_files for {', '.join(splits)}")
    return split_files.read_json_files(spark, paths)
