"""Streaming jobs over the message log, split files and feedback.

Each job processes all available input and returns. Rerunning with the same ``out_dir`` processes only new data.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions.logits import confidence, cross_entropy
from moodmill.models.pretrained import read_linear_model, read_tokenizer
from moodmill.models.tokenizer import MAX_LENGTH, Encoder
from moodmill.operators import encoding, metrics
from moodmill.operators.batching import BATCH_SIZE, project_examples
from moodmill.operators.messages import (
    MESSAGE_KEY,
    PAYLOAD_COLUMNS,
    decode_envelope,
    deduplicate_messages,
    parse_messages,
)
from moodmill.operators.scoring import score_deliveries
from moodmill.plans import resolve_output_folder
from moodmill.sources.tables import stream_table, table_path
from moodmill.sources.topics import FileTopics
from moodmill.streaming.consumer import AppendConsumer
from moodmill.streaming.landing import LandingJob, stream_from_timestamp
from moodmill.streaming.learning import GROUPS_PER_TRIGGER, STREAM_LR, OnlineTrainer
from moodmill.streaming.monitoring import OffsetTracker, RunningMetrics
from moodmill.streaming.publishing import Collator, FilePublisher

SUBSCRIBED_AT = datetime(2025, 3, 15, tzinfo=timezone.utc)

_MESSAGE_KEY_SCHEMA = "topic string, partition_no int, msg_offset bigint"


def read_message_stream(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Subscribe to all topics from the earliest offset, and decode each message's key and value to text."""

    def decode(deliveries: DataFrame) -> DataFrame:
        return decode_envelope(deduplicate_messages(deliveries)).select(
            *MESSAGE_KEY, "key_text", "value_text", "n_bytes"
        )

    schema = f"{_MESSAGE_KEY_SCHEMA}, key_text string, value_text string, n_bytes int"
    return _run_append_stream(
        _open_file_topics(spark, data_dir).stream(), decode, schema, out_dir
    )


def land_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    table_name: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Ingest parsed mini-batches from all topics into a landing table that can be queried with SQL."""
    job = LandingJob(
        spark,
        resolve_output_folder(spark, out_dir),
        table_name or f"landed_batches_{uuid.uuid4().hex}",
    )
    job.drain(_open_file_topics(spark, data_dir).stream())
    return spark.table(job.table_name).select(
        *MESSAGE_KEY, "is_valid", *PAYLOAD_COLUMNS
    )


def stream_from_latest(
    spark: SparkSession,
    data_dir: str,
    *,
    moment: datetime = SUBSCRIBED_AT,
    out_dir: str | None = None,
) -> DataFrame:
    """Subscribe from the latest offsets as of the given timestamp and ingest subsequent messages."""
    output_dir = resolve_output_folder(spark, out_dir)
    job = LandingJob(spark, output_dir)
    job.drain(
        stream_from_timestamp(
            _open_file_topics(spark, data_dir), moment, f"{output_dir}/starting_offsets"
        )
    )
    return job.rows().select(*MESSAGE_KEY, "is_valid", "n_examples")


def stream_ready_offsets(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Track the end of each partition's contiguous offset range as messages arrive out of order."""
    tracker = OffsetTracker(spark, resolve_output_folder(spark, out_dir))
    tracker.drain(_open_file_topics(spark, data_dir).stream().select(*MESSAGE_KEY))
    return tracker.progress()


def stream_encode_fixed_length(
    spark: SparkSession,
    data_dir: str,
    *,
    max_length: int = MAX_LENGTH,
    out_dir: str | None = None,
) -> DataFrame:
    """Encode incoming sentences as model inputs padded or truncated to ``max_length``."""
    encoder = Encoder(read_tokenizer(spark, data_dir), max_length)

    def encode(deliveries: DataFrame) -> DataFrame:
        batches = parse_messages(deduplicate_messages(deliveries))
        return encoding.pad_batches(batches, MESSAGE_KEY, encoder, fixed_width=True)

    schema = f"{_MESSAGE_KEY_SCHEMA}, pos int, label_id int, input_ids array<bigint>, attention_mask array<int>"
    return _run_append_stream(
        _open_file_topics(spark, data_dir).stream(), encode, schema, out_dir
    )


def stream_score_texts(
    spark: SparkSession,
    data_dir: str,
    *,
    model_name: str = "saved",
    out_dir: str | None = None,
) -> DataFrame:
    """Classify the sentiment of each incoming sentence."""
    model = read_linear_model(spark, data_dir, model_name)

    def score(deliveries: DataFrame) -> DataFrame:
        return score_deliveries(
            deliveries, model, confidence=confidence(F.col("logits"))
        ).drop("gt")

    schema = f"{_MESSAGE_KEY_SCHEMA}, pos int, pred int, confidence double"
    return _run_append_stream(
        _open_file_topics(spark, data_dir).stream(), score, schema, out_dir
    )


def stream_batch_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    model_name: str = "saved",
    out_dir: str | None = None,
) -> DataFrame:
    """Log loss, accuracy, precision, recall and F1 for each test mini-batch as it arrives."""
    model = read_linear_model(spark, data_dir, model_name)

    def compute_metrics(deliveries: DataFrame) -> DataFrame:
        loss = cross_entropy(F.col("logits"), F.col("gt"))
        scored = score_deliveries(deliveries, model, loss=loss).filter(
            F.col("gt").isNotNull()
        )
        return metrics.batch_metrics(
            scored,
            MESSAGE_KEY,
            n_usable=F.count("*").cast("int"),
            mean_loss=F.avg("loss"),
        )

    schema = f"{_MESSAGE_KEY_SCHEMA}, n_usable int, " + ", ".join(
        f"{name} double" for name in ("mean_loss", *metrics.SUMMARY_METRICS)
    )
    return _run_append_stream(
        _open_file_topics(spark, data_dir).stream("test"),
        compute_metrics,
        schema,
        out_dir,
    )


def stream_running_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    model_name: str = "saved",
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain running per-class precision, recall and F1 over incoming val and test batches."""
    job = RunningMetrics(
        spark,
        resolve_output_folder(spark, out_dir),
        read_linear_model(spark, data_dir, model_name),
    )
    job.drain(_open_file_topics(spark, data_dir).stream("val", "test"))
    return job.metrics()


def stream_train_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    model_name: str = "base",
    lr: float = STREAM_LR,
    groups_per_trigger: int = GROUPS_PER_TRIGGER,
    out_dir: str | None = None,
) -> DataFrame:
    """Train online on incoming train batches, scoring each batch before training on it.

    Each trigger applies up to ``groups_per_trigger`` updates and saves the model to ``<out_dir>/model``.
    """
    model = read_linear_model(spark, data_dir, model_name)
    job = OnlineTrainer(
        spark, resolve_output_folder(spark, out_dir), model, lr, groups_per_trigger
    )
    job.drain(_open_file_topics(spark, data_dir).stream("train"))
    return job.rows()


def stream_publish_files(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_size: int = BATCH_SIZE,
    out_dir: str | None = None,
) -> DataFrame:
    """Watch for new split files, publish each exactly once, and return the published messages."""
    output_dir = resolve_output_folder(spark, out_dir)
    topics = FileTopics(spark, f"{output_dir}/topics")
    FilePublisher(spark, output_dir, topics, batch_size).drain(
        stream_table(spark, data_dir, "split_files")
    )
    file_id = F.get("origins", 0)["source_id"].alias("file_id")
    return parse_messages(topics.read()).select(
        file_id, "batch_id", "topic", *PAYLOAD_COLUMNS
    )


def stream_collate_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_size: int = BATCH_SIZE,
    files_per_trigger: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Collate incoming feedback into full mini-batches per topic and return each record's batch and position.

    Any remaining partial batches are flushed once all available input has been processed.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    collator = Collator(
        spark, output_dir, FileTopics(spark, f"{output_dir}/topics"), batch_size
    )
    collator.drain(
        project_examples(stream_table(spark, data_dir, "feedback", files_per_trigger))
    )
    collator.flush()
    return collator.placements()


def _open_file_topics(spark: SparkSession, data_dir: str) -> FileTopics:
    return FileTopics(spark, table_path(data_dir, "topic_messages"))


def _run_append_stream(
    deliveries: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    schema: str,
    out_dir: str | None,
) -> DataFrame:
    spark = deliveries.sparkSession
    job = AppendConsumer(
        spark, resolve_output_folder(spark, out_dir), schema, transform
    )
    job.drain(deliveries)
    return job.rows()
