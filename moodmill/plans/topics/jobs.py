"""Jobs that parse, count, look up and audit messages in the log. Redelivered messages are deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions.examples import is_topic_in_splits
from moodmill.operators import batching, messages, offsets
from moodmill.operators.messages import (
    MESSAGE_KEY,
    PAYLOAD_COLUMNS,
    deduplicate_messages,
)
from moodmill.operators.ordering import with_ordinal
from moodmill.plans import resolve_output_folder
from moodmill.plans.inputs import read_deliveries, read_feedback_examples
from moodmill.sources.commits import commit_and_read
from moodmill.sources.storage import materialize

BATCHES_PER_RUN = 250


def decode_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's key and value as text, along with its delivery count."""
    deliveries = read_deliveries(spark, data_dir)
    decoded = messages.decode_envelope(
        deliveries.groupBy(deliveries.columns).agg(F.count("*").alias("n_deliveries"))
    )
    return decoded.select(*MESSAGE_KEY, "key_text", "value_text", "n_deliveries")


def project_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid mini-batches and their batch ids directly from the log, without a landing table."""
    parsed = messages.parse_messages(
        deduplicate_messages(read_deliveries(spark, data_dir))
    )
    return parsed.filter("is_valid").select(*MESSAGE_KEY, "batch_id", *PAYLOAD_COLUMNS)


def parse_messages(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Parse all messages and quarantine invalid ones with a failure reason.

    The output table is partitioned by status. ``status=valid`` stores the parsed arrays as columns; the other
    partitions store the raw bytes of quarantined messages.
    """
    parsed = messages.parse_messages(
        deduplicate_messages(read_deliveries(spark, data_dir))
    )
    raw_cols = (
        F.when(~F.col("is_valid"), F.col(name)).alias(name)
        for name in ("msg_key", "msg_value")
    )
    summary_cols = [*MESSAGE_KEY, "batch_id", "status", "n_examples"]
    path = f"{resolve_output_folder(spark, out_dir)}/messages"
    return commit_and_read(
        parsed.select(*summary_cols, *PAYLOAD_COLUMNS, *raw_cols),
        path,
        partition_by="status",
    ).select(summary_cols)


def unbatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten mini-batches of any size into one row per example."""
    return messages.message_examples(
        deduplicate_messages(read_deliveries(spark, data_dir))
    )


def count_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total mini-batches, valid mini-batches and usable examples per topic."""
    return offsets.count_batches(
        messages.parse_messages(read_deliveries(spark, data_dir))
    )


def seek_offset(
    spark: SparkSession, data_dir: str, *, position: int = BATCHES_PER_RUN
) -> DataFrame:
    """Read every topic starting at the given offset, e.g. to continue after a completed run."""
    remaining = deduplicate_messages(
        offsets.seek_offset(read_deliveries(spark, data_dir), position)
    )
    return messages.parse_messages(remaining).select(
        *MESSAGE_KEY, "is_valid", *PAYLOAD_COLUMNS
    )


def peek_batches(
    spark: SparkSession, data_dir: str, *, position: int = 1, limit: int = 10
) -> DataFrame:
    """Return up to ``limit`` mini-batches per topic from the given offset, parsing only those messages."""
    next_messages = offsets.peek_batches(
        read_deliveries(spark, data_dir), position, limit
    )
    return messages.parse_messages(next_messages).select(
        "topic", "place", "partition_no", "msg_offset", *PAYLOAD_COLUMNS
    )


def get_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every batch index of a topic to the first valid message at or after that offset."""
    parsed = messages.parse_messages(read_deliveries(spark, data_dir)).select(
        *MESSAGE_KEY, "label_ids"
    )
    labels = materialize(deduplicate_messages(parsed), "labels")
    message_counts = labels.groupBy("topic").agg(F.count("*").alias("n_messages"))
    return offsets.get_batch(
        labels.filter(F.col("label_ids").isNotNull()), message_counts
    )


def take_batches(
    spark: SparkSession, data_dir: str, *, limit: int = BATCHES_PER_RUN
) -> DataFrame:
    """Return the first ``limit`` valid mini-batches of each topic."""
    valid = (
        messages.parse_messages(read_deliveries(spark, data_dir))
        .filter("is_valid")
        .select(*MESSAGE_KEY, *PAYLOAD_COLUMNS)
    )
    batch_no = F.col("batch_no").cast("int")
    return offsets.take_batches(valid, limit).select(
        "topic", batch_no, "partition_no", "msg_offset", *PAYLOAD_COLUMNS
    )


def replay_epochs(spark: SparkSession, data_dir: str, *, epochs: int = 3) -> DataFrame:
    """List the training steps for each train topic, repeating its mini-batches in the same order every epoch."""
    parsed = messages.parse_messages(
        read_deliveries(spark, data_dir).filter(is_topic_in_splits("train"))
    )
    batch_sizes = materialize(
        deduplicate_messages(
            parsed.filter("is_valid").select(*MESSAGE_KEY, "n_examples")
        ),
        "sizes",
    )
    numbered = with_ordinal(
        batch_sizes, ["topic"], offsets.OFFSET_ORDER, "batch_no", total="n_batches"
    )
    steps = batching.repeat_for_epochs(numbered, F.lit(epochs))
    return steps.select(
        "topic", "step_no", "epoch_no", "partition_no", "msg_offset", "n_examples"
    )


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each partition's missing offset ranges, which would cause index-based reads to repeat batches."""
    return offsets.offset_gaps(
        offsets.merge_offset_ranges(read_deliveries(spark, data_dir))
    )


def delivery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each topic against its source split, counting missing and extra records.

    Messages have no record ids, so the two sides are compared as multisets of values. A union and aggregation
    avoids the row explosion that frequently repeated sentences would cause in a join.
    """
    match_cols = ["topic", *batching.BATCH_ARRAYS]
    expected = batching.route_accepted_records(
        read_feedback_examples(spark, data_dir)
    ).select(*match_cols, F.lit(True).alias("is_record"))
    delivered = unbatch(spark, data_dir).select(
        *match_cols, F.lit(False).alias("is_record")
    )
    totals = (
        expected.unionByName(delivered)
        .groupBy(match_cols)
        .agg(
            F.count_if("is_record").alias("n_records"),
            F.count_if(~F.col("is_record")).alias("n_examples"),
        )
        .groupBy("topic")
        .agg(
            F.sum("n_records").alias("n_records"),
            F.sum("n_examples").alias("n_examples"),
            F.sum(F.least("n_records", "n_examples")).alias("n_matched"),
        )
    )
    n_matched = F.col("n_matched")
    return totals.withColumns(
        {
            "n_missing": F.col("n_records") - n_matched,
            "n_extra": F.col("n_examples") - n_matched,
        }
    )


def approx_distinct_batches(
    spark: SparkSession, data_dir: str, *, sketch_bits: int = 14
) -> DataFrame:
    """Estimate the number of distinct mini-batches per topic to detect splits that were published twice.

    Values are hashed to avoid shuffling payloads. An HLL sketch with 2 ** 14 registers has a standard error of 0.8%.
    """
    non_null = read_deliveries(spark, data_dir).filter(F.col("msg_value").isNotNull())
    hashed = deduplicate_messages(
        non_null.select(*MESSAGE_KEY, F.xxhash64("msg_value").alias("value_hash"))
    )
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("value_hash", sketch_bits))
    return hashed.groupBy("topic").agg(
        F.count("*").alias("n_messages"),
        F.least(estimate, F.count("*")).alias("est_distinct"),
    )
