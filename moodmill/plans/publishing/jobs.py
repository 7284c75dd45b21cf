"""Jobs that batch split files and loaded feedback and publish them to topics."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill import workflow
from moodmill.execution import run_concurrently
from moodmill.functions.examples import SPLITS, is_known_split, is_usable, topic_name
from moodmill.operators import batching, messages
from moodmill.operators.batching import BATCH_SIZE, SEED
from moodmill.operators.ordering import with_ordinal
from moodmill.plans import resolve_output_folder
from moodmill.plans.inputs import read_feedback_examples
from moodmill.settings import Settings
from moodmill.sources import split_files
from moodmill.sources.commits import commit_table
from moodmill.sources.tables import read_table, table_path
from moodmill.sources.topics import TRACED_ARRAYS, FileTopics

_GROUP_KEY = ("dataset", "split")


def read_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the JSON split files as labelled examples, including each record's position in its file."""
    examples = split_files.read_examples(_load_parsed_files(spark, data_dir))
    return examples.select("file_id", "record_no", *_GROUP_KEY, *batching.BATCH_ARRAYS)


def validate_split_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the split files before publishing and flag any that would break the publisher or the model."""
    return split_files.validate_split_files(_load_parsed_files(spark, data_dir))


def project_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project feedback onto the example columns of :func:`read_examples` and flag rows usable for training."""
    usable = is_usable(F.col("sentence"), F.col("label_id")).eqNullSafe(True)
    return read_feedback_examples(spark, data_dir).withColumn("is_usable", usable)


def route_splits(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write each record to the folder of its topic, set those of unknown splits aside, and list both."""
    output_dir = resolve_output_folder(spark, out_dir)
    records = batching.route_splits(read_feedback_examples(spark, data_dir))
    # Rebalancing coalesces a small topic into one file and splits a large one across tasks.
    accepted = records.filter("accepted").drop("accepted").hint("rebalance", "topic")
    run_concurrently(
        spark,
        partial(commit_table, accepted, f"{output_dir}/accepted", partition_by="topic"),
        partial(
            commit_table,
            records.filter("NOT accepted").drop("accepted", "topic"),
            f"{output_dir}/rejected",
        ),
    )
    return records.select("record_id", "accepted", "topic")


def shuffle_examples(
    spark: SparkSession, data_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Assign ordinals within each split: seeded random order for val and test, load order for train."""
    records = read_feedback_examples(spark, data_dir).filter(is_known_split())
    return batching.shuffle_examples(records, _GROUP_KEY, seed=seed).select(
        "record_id", *_GROUP_KEY, "ordinal"
    )


def assign_batches(
    spark: SparkSession, data_dir: str, *, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Divide each split into consecutive mini-batches and return each record's batch id and position."""
    return _load_batched_records(spark, data_dir, batch_size).select(
        "record_id", *_GROUP_KEY, "batch_id", "pos"
    )


def collate_batches(
    spark: SparkSession, data_dir: str, *, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Collate each mini-batch into aligned arrays of sentences, label names and label ids."""
    return batching.collate_batches(
        _load_batched_records(spark, data_dir, batch_size), _GROUP_KEY
    )


def encode_messages(
    spark: SparkSession, data_dir: str, *, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Serialise each mini-batch as the JSON payload that consumers expect."""
    batches = collate_batches(spark, data_dir, batch_size=batch_size)
    encoded = messages.encode_messages(
        batches.withColumn("n_examples", F.array_size("sentences"))
    )
    payload = F.col("msg_value").cast("string").alias("payload")
    return encoded.select(
        topic_name().alias("topic"), "batch_id", "n_examples", payload
    )


def publish_messages(
    spark: SparkSession,
    data_dir: str,
    *,
    label: str = "feedback",
    batch_size: int = BATCH_SIZE,
    out_dir: str | None = None,
) -> DataFrame:
    """Append the feedback to existing topics and return the new messages.

    Idempotent: rerunning with the same ``label`` and ``out_dir`` does not append duplicates.
    """
    log_dir = f"{resolve_output_folder(spark, out_dir)}/topics"
    batches = collate_batches(spark, data_dir, batch_size=batch_size).withColumn(
        "topic", topic_name()
    )
    topics = FileTopics(spark, log_dir, history=table_path(data_dir, "topic_messages"))
    topics.publish(batches, label)
    appended = messages.parse_messages(topics.publication(label))
    return appended.select(*messages.MESSAGE_KEY, "batch_id", *messages.PAYLOAD_COLUMNS)


def publish_splits(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_size: int = BATCH_SIZE,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish every dataset's train, val and test files and return record-to-message lineage."""
    output_dir = resolve_output_folder(spark, out_dir)
    settings = Settings.within(
        output_dir,
        split_files=table_path(data_dir, "split_files"),
        batch_size=batch_size,
    )
    workflow.publish(spark, settings, *SPLITS, label="splits")
    published = messages.parse_messages(
        FileTopics(spark, settings.topics).publication("splits")
    )
    return batching.unbatch(published, ["topic", "batch_id"], TRACED_ARRAYS).select(
        F.col("origin.source_id").alias("file_id"),
        "origin.record_no",
        "topic",
        "batch_id",
        "pos",
        *batching.BATCH_ARRAYS,
    )


def _load_parsed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_files.parse_split_files(read_table(spark, data_dir, "split_files"))


def _load_batched_records(
    spark: SparkSession, data_dir: str, batch_size: int
) -> DataFrame:
    records = read_feedback_examples(spark, data_dir).filter(is_known_split())
    return batching.assign_batches(
        with_ordinal(records, _GROUP_KEY, batching.RECORD_ORDER), batch_size
    )
