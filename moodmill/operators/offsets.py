"""Read topics by offset.

Offsets may start at any value and have gaps, and a topic may have multiple partitions. A topic's *offset order*
sorts by offset, then by partition. Input messages may contain duplicates from redelivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodmill.operators.joins import join_lookup
from moodmill.operators.messages import (
    MESSAGE_KEY,
    PARTITION_KEY,
    count_usable,
    deduplicate_messages,
)
from moodmill.operators.ordering import (
    MAX_PRUNED_RANK,
    OrderSpec,
    explode_range,
    top_k_per_group,
    with_ordinal,
    with_previous_max,
)

# The same offsets can occur in every partition of a topic, so each block covers a small offset range.
OFFSET_ORDER = OrderSpec("msg_offset", ("partition_no",), block_bits=8)

RANGES_SCHEMA = (
    "topic string, partition_no int, first_offset bigint, last_offset bigint"
)

_BY_OFFSET = ("msg_offset", "partition_no")
_RANGE_BLOCK_BITS = 14


def count_batches(parsed: DataFrame) -> DataFrame:
    """Count partitions, messages, valid messages, examples and usable examples per topic."""
    messages = parsed.select(
        *MESSAGE_KEY, "n_examples", count_usable().alias("n_usable")
    )
    partition_counts = (
        deduplicate_messages(messages)
        .groupBy(*PARTITION_KEY)
        .agg(
            F.count("*").alias("n_messages"),
            F.count_if(F.col("n_examples") > 0).alias("n_valid"),
            F.sum("n_examples").alias("n_examples"),
            F.sum("n_usable").alias("n_usable"),
        )
    )
    sums = (
        F.sum(name).alias(name)
        for name in ("n_messages", "n_valid", "n_examples", "n_usable")
    )
    return partition_counts.groupBy("topic").agg(
        F.count("*").alias("n_partitions"), *sums
    )


def seek_offset(messages: DataFrame, start_offset: int) -> DataFrame:
    """Keep messages at or after ``start_offset``. The predicate is pushed down to the scan."""
    return messages.filter(F.col("msg_offset") >= start_offset)


def peek_batches(messages: DataFrame, start_offset: int, limit: int) -> DataFrame:
    """Return each topic's next ``limit`` messages from ``start_offset``, with a one-based rank in ``place``."""
    return top_k_per_group(
        seek_offset(messages, start_offset),
        ["topic"],
        _BY_OFFSET,
        limit,
        identity=MESSAGE_KEY,
    )


def take_batches(
    messages: DataFrame, limit: int, order: OrderSpec = OFFSET_ORDER
) -> DataFrame:
    """Return each topic's first ``limit`` messages, with a zero-based ``batch_no``."""
    if limit <= MAX_PRUNED_RANK:
        top_k = top_k_per_group(
            messages,
            ["topic"],
            (order.position, *order.ties),
            limit,
            identity=MESSAGE_KEY,
        )
        return top_k.withColumn("batch_no", F.col("place").cast("bigint") - 1).drop(
            "place"
        )
    numbered = with_ordinal(
        deduplicate_messages(messages), ["topic"], order, "batch_no"
    )
    return numbered.filter(F.col("batch_no") < limit)


def get_batch(candidates: DataFrame, topic_counts: DataFrame) -> DataFrame:
    """For every topic and ``idx``, return the first candidate with an offset at or after ``idx``.

    Indices range from 0 to ``n_messages - 1``, taken from ``topic_counts``. Each candidate is exploded over the
    indices after the previous candidate's offset, up to and including its own, which avoids a range join.
    """
    value_cols = [name for name in candidates.columns if name not in MESSAGE_KEY]
    first_per_offset = (
        candidates.groupBy("topic", "msg_offset")
        .agg(
            F.min_by(F.struct("partition_no", *value_cols), "partition_no").alias(
                "winner"
            )
        )
        .select("topic", "msg_offset", "winner.*")
    )
    with_prev = with_previous_max(
        first_per_offset,
        ["topic"],
        OrderSpec("msg_offset"),
        "previous",
        F.col("msg_offset"),
    )
    first_idx = F.coalesce(F.col("previous") + 1, F.lit(0))
    last_idx = F.least("msg_offset", F.col("n_messages") - 1)
    with_counts = join_lookup(with_prev, topic_counts, ["topic"], salt_by="msg_offset")
    exploded = explode_range(with_counts, "idx", first_idx, last_idx, ["topic"])
    return exploded.select("topic", "idx", "partition_no", "msg_offset", *value_cols)


def merge_offset_ranges(
    messages: DataFrame, existing_ranges: DataFrame | None = None
) -> DataFrame:
    """Collapse received offsets into contiguous ranges and merge them with ``existing_ranges``.

    Ranges are split at multiples of 16,384, so a partition of any size can be merged in parallel.
    """
    offset = F.col("msg_offset")
    ranges = messages.select(
        *PARTITION_KEY, offset.alias("first_offset"), offset.alias("last_offset")
    )
    ranges = (
        ranges.distinct()
        if existing_ranges is None
        else ranges.distinct().unionByName(existing_ranges)
    )
    block_window = Window.partitionBy(*PARTITION_KEY, "block").orderBy(
        "first_offset", F.desc("last_offset")
    )
    prev_max_offset = F.max("last_offset").over(
        block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    range_start = F.when(
        F.coalesce(F.col("first_offset") - 1 > prev_max_offset, F.lit(True)),
        F.col("first_offset"),
    )
    return (
        ranges.withColumn("block", F.shiftright("first_offset", _RANGE_BLOCK_BITS))
        .withColumn("opens", range_start)
        .withColumn(
            "start",
            F.max("opens").over(block_window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy(*PARTITION_KEY, "block", F.col("start").alias("first_offset"))
        .agg(F.max("last_offset").alias("last_offset"))
        .drop("block")
    )


def offset_gaps(ranges: DataFrame) -> DataFrame:
    """Return the missing offset ranges between 0 and each partition's last range."""
    with_prev = with_previous_max(
        ranges,
        PARTITION_KEY,
        OrderSpec("first_offset"),
        "previous",
        F.col("last_offset"),
    )
    gap_start = F.coalesce(F.col("previous") + 1, F.lit(0))
    return with_prev.select(
        *PARTITION_KEY,
        gap_start.alias("gap_start"),
        (F.col("first_offset") - 1).alias("gap_end"),
        (F.col("first_offset") - gap_start).alias("n_missing"),
    ).filter(F.col("n_missing") > 0)


def get_contiguous_offsets(ranges: DataFrame) -> DataFrame:
    """Return each partition's highest contiguous offset and the number of messages pending after the first gap."""
    range_size = F.col("last_offset") - F.col("first_offset") + 1
    with_prev = with_previous_max(
        ranges,
        PARTITION_KEY,
        OrderSpec("first_offset"),
        "previous",
        F.col("last_offset"),
    )
    offset_before_gap = F.when(
        F.col("previous") < F.col("first_offset") - 1, F.col("previous")
    )
    progress = with_prev.groupBy(*PARTITION_KEY).agg(
        F.sum(range_size).alias("n_messages"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        F.coalesce(F.min(offset_before_gap), F.max("last_offset")).alias(
            "ready_offset"
        ),
    )
    n_ready = F.col("ready_offset") - F.col("first_offset") + 1
    return progress.withColumn("n_waiting", F.col("n_messages") - n_ready)
