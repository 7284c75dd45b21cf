"""Exactly-once message processing, regardless of late or duplicate delivery.

Producer timestamps are unreliable, so a watermark cannot bound the state of ``dropDuplicates``, which would
store one key per message indefinitely. Consumers store one bit per message instead, in bitmaps of 32,768
consecutive offsets. The bitmaps are committed atomically with the output, so if Spark replays a committed
micro-batch, all its messages are already marked as seen and no rows are appended.

Each commit stores only the bits set by its micro-batch, and each micro-batch reads only the bitmaps covering its
offsets. Every 16th commit also compacts the state of the previous 15, every 256th that of the previous 255, and so on,
which keeps the number of state tables to read small for long-running streams.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.execution import cached
from moodmill.operators.messages import PARTITION_KEY, deduplicate_messages
from moodmill.streaming.job import PendingCommit, StreamJob

# Broadcast up to this many 4 KB bitmaps; above that, use a sort-merge join.
MAX_BROADCAST_BITMAPS = 16_384

MERGED_COMMITS = 16

_BITMAP_BITS = 15
_BUCKETS = 4096
_BITMAP_KEY = (*PARTITION_KEY, "bitmap_no")
_SEEN_SCHEMA = (
    "topic string, partition_no int, bitmap_no bigint, bitmap binary, bucket int"
)


class DeduplicatingConsumer(StreamJob):
    """A streaming job that writes each message's output rows in exactly one micro-batch.

    ``schema`` is the output schema and must include the topic, partition and offset. A message is marked as seen once
    it has an output row, so state is derived from those few output columns and the source is read only once.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        super().__init__(spark, folder)
        self.schema = schema

    @abstractmethod
    def handle(self, messages_df: DataFrame, pending_commit: PendingCommit) -> None:
        """Write the output for a micro-batch's new messages, and any additional state, to ``pending_commit``.

        ``messages_df`` may still contain duplicates of a new message. Implementations deduplicate at the
        stage where rows are smallest, which for most jobs avoids shuffling the text.
        """

    def process(self, batch_df: DataFrame, trigger_label: str) -> None:
        n_commits = len(self.commits)
        n_to_compact = _compaction_span(len(self.commits) + 1) - 1
        with self.commit() as pending_commit:
            if n_commits:
                with cached(batch_df):
                    self.handle(
                        _filter_unseen(batch_df, self._seen(last=n_commits)),
                        pending_commit,
                    )
            else:
                self.handle(batch_df, pending_commit)
            bitmaps_df = _build_offset_bitmaps(pending_commit.appended(self.schema))
            if n_to_compact:
                bitmaps_df = _merge_bitmaps(
                    bitmaps_df.unionByName(self._seen(last=n_to_compact).drop("bucket"))
                )
            pending_commit.keep(
                "seen", _with_bucket(bitmaps_df).sortWithinPartitions("bucket")
            )

    def rows(self) -> DataFrame:
        return self.commits.rows(self.schema)

    def _seen(self, last: int) -> DataFrame:
        """Read the offset bitmaps of the most recent ``last`` commits. A bitmap key may have multiple rows."""
        paths, n_remaining = [], len(self.commits)
        while n_remaining > len(self.commits) - last:
            paths.append((self.state_folder(n_remaining - 1) / "seen").path)
            n_remaining -= _compaction_span(n_remaining)
        return self.spark.read.schema(_SEEN_SCHEMA).parquet(*paths)


class AppendConsumer(DeduplicatingConsumer):
    """Appends ``transform(messages_df)``. The transform must deduplicate messages within the micro-batch."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        transform: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, folder, schema)
        self.transform = transform

    def handle(self, messages_df: DataFrame, pending_commit: PendingCommit) -> None:
        pending_commit.append(self.transform(messages_df))


def _compaction_span(n: int) -> int:
    """Return how many commits the state of the ``n``-th commit (one-based) covers, including itself."""
    return (
        1
        if n % MERGED_COMMITS
        else MERGED_COMMITS * _compaction_span(n // MERGED_COMMITS)
    )


def _with_bitmap_position(rows: DataFrame) -> DataFrame:
    bit_no = F.col("msg_offset").bitwiseAND((1 << _BITMAP_BITS) - 1)
    return rows.withColumns(
        {"bitmap_no": F.shiftright("msg_offset", _BITMAP_BITS), "bit_no": bit_no}
    )


def _with_bucket(bitmaps_df: DataFrame) -> DataFrame:
    return bitmaps_df.withColumn(
        "bucket", F.pmod(F.hash(*_BITMAP_KEY), F.lit(_BUCKETS))
    )


def _build_offset_bitmaps(rows: DataFrame) -> DataFrame:
    # Each task has only a few rows per bitmap, so shuffle the bit positions rather than partial bitmaps.
    bits_df = _with_bitmap_position(rows).repartition(*_BITMAP_KEY)
    return bits_df.groupBy(*_BITMAP_KEY).agg(
        F.bitmap_construct_agg("bit_no").alias("bitmap")
    )


def _merge_bitmaps(bitmaps_df: DataFrame) -> DataFrame:
    return bitmaps_df.groupBy(*_BITMAP_KEY).agg(
        F.bitmap_or_agg("bitmap").alias("bitmap")
    )


def _filter_unseen(messages_df: DataFrame, state_df: DataFrame) -> DataFrame:
    bitmap_keys_df = _with_bitmap_position(messages_df).select(*_BITMAP_KEY).distinct()
    bucket_counts = dict(
        _with_bucket(bitmap_keys_df).groupBy("bucket").count().collect()
    )
    if not bucket_counts:
        return messages_df
    # Choose the join strategy explicitly: bitmaps compress so well that their on-disk size would mislead the planner.
    join_hint = (
        "broadcast" if sum(bucket_counts.values()) <= MAX_BROADCAST_BITMAPS else "merge"
    )
    if join_hint == "merge":
        messages_df = deduplicate_messages(messages_df)
    pruned_state_df = state_df.filter(
        f"bucket IN ({', '.join(map(str, bucket_counts))})"
    )
    seen_df = _merge_bitmaps(
        pruned_state_df.join(
            bitmap_keys_df.hint(join_hint), list(_BITMAP_KEY), "left_semi"
        )
    )
    byte = F.conv(
        F.hex(F.substring("bitmap", F.shiftright("bit_no", 3).cast("int") + 1, 1)),
        16,
        10,
    )
    is_seen = F.getbit(byte.cast("int"), (F.col("bit_no") % 8).cast("int")).eqNullSafe(
        1
    )
    joined_df = _with_bitmap_position(messages_df).join(
        seen_df.hint(join_hint), list(_BITMAP_KEY), "left"
    )
    return joined_df.filter(~is_seen).select(messages_df.columns)
