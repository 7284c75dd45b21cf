"""Streaming jobs that publish incoming files and records to topics."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.execution import cached
from moodmill.operators.batching import (
    BATCH_ARRAYS,
    BATCH_SIZE,
    RECORD_ORDER,
    assign_batches,
    collate_batches,
    route_accepted_records,
    unbatch,
)
from moodmill.operators.joins import join_lookup
from moodmill.operators.messages import PAYLOAD_SCHEMA, parse_batch_id
from moodmill.operators.ordering import OrderSpec, with_ordinal
from moodmill.sources.split_files import (
    REJECTS_SCHEMA,
    filter_complete_records,
    parse_split_files,
    rejects,
)
from moodmill.sources.topics import ORIGINS_TYPE, TRACED_ARRAYS, Topics, origin
from moodmill.streaming.job import StreamJob

_BATCH_SCHEMA = (
    f"topic string, batch_id bigint, {PAYLOAD_SCHEMA}, origins {ORIGINS_TYPE}"
)
_OUTBOX_SCHEMA = f"{_BATCH_SCHEMA}, sequence_no bigint, finished boolean"


class FilePublisher(StreamJob):
    """Publishes each incoming split file once. Batches never span files, so only files need numbering.

    The job's output table lists the rejected files and records.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        topics: Topics,
        batch_size: int = BATCH_SIZE,
    ):
        super().__init__(spark, folder)
        self.topics = topics
        self.batch_size = batch_size

    def process(self, batch: DataFrame, trigger: str) -> None:
        if self.commits.labelled(trigger):
            return
        with cached(parse_split_files(batch)) as parsed:
            self.topics.publish(self._batches(parsed), trigger)
            with self.commit(trigger) as commit:
                commit.append(rejects(parsed))

    def rejects(self) -> DataFrame:
        return self.commits.rows(REJECTS_SCHEMA)

    def _batches(self, parsed: DataFrame) -> DataFrame:
        n_batches = F.ceil(F.array_size("records") / self.batch_size)
        files = (
            filter_complete_records(route_accepted_records(parsed))
            .withColumn("n_batches", n_batches)
            .filter("n_batches > 0")
        )
        batch_counts = files.select("topic", "file_id", "n_batches")
        offsets = with_ordinal(
            batch_counts,
            ["topic"],
            OrderSpec("file_id"),
            "first_no",
            weight=F.col("n_batches"),
        )
        lookup = offsets.select("file_id", "first_no")
        batch_records = F.slice(
            "records",
            (F.col("batch_id") * self.batch_size + 1).cast("int"),
            self.batch_size,
        )
        origins = F.transform(
            "members", lambda record: origin(F.col("file_id"), record["record_no"])
        )
        return (
            join_lookup(
                files,
                lookup,
                ["file_id"],
                salt_by="file_id",
                n_lookup_rows=parsed.count(),
            )
            .withColumn(
                "batch_id", F.explode(F.sequence(F.lit(0), F.col("n_batches") - 1))
            )
            .withColumn("members", batch_records)
            .select(
                "topic",
                "batch_id",
                (F.col("first_no") + F.col("batch_id")).alias("sequence_no"),
                *(
                    F.col(f"members.{field}").alias(array)
                    for field, array in BATCH_ARRAYS.items()
                ),
                origins.alias("origins"),
            )
        )


class Collator(StreamJob):
    """Collates a stream of individual records into full mini-batches and publishes them.

    The state holds each topic's pending batch, which may be empty. New records are numbered in parallel,
    continuing from that batch, so a hot topic does not become a bottleneck. Completed batches are committed to a
    transactional outbox together with the state, then published from there.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        topics: Topics,
        batch_size: int = BATCH_SIZE,
    ):
        super().__init__(spark, folder)
        self.topics = topics
        self.batch_size = batch_size

    def process(self, batch: DataFrame, trigger: str) -> None:
        self._send_outbox()
        if self.commits.labelled(trigger):
            return
        pending_batches = self.state_or_empty("unfinished", _BATCH_SCHEMA)
        with cached(
            route_accepted_records(batch).select("topic", "record_id", *BATCH_ARRAYS)
        ) as records:
            self._settle(self._pack(records, pending_batches), pending_batches, trigger)

    def flush(self) -> None:
        """Publish the partially filled batches. Call this after the stream has been drained or stopped."""
        self._send_outbox()
        pending_batches = self.state_or_empty("unfinished", _BATCH_SCHEMA)
        outbox_columns = {
            "sequence_no": F.lit(0).cast("bigint"),
            "finished": F.lit(True),
        }
        partial_batches = pending_batches.filter(
            F.col("origins").isNotNull()
        ).withColumns(outbox_columns)
        self._settle(partial_batches, pending_batches, f"flush.{uuid.uuid4().hex}")

    def placements(self) -> DataFrame:
        """Return the location of each published record: ``record_id``, ``topic``, ``batch_id`` and ``pos``."""
        published = self.topics.read().select(
            "topic", parse_batch_id().alias("batch_id"), "origins"
        )
        records = published.select(
            "topic",
            "batch_id",
            F.posexplode("origins.source_id").alias("pos", "record_id"),
        )
        return records.select("record_id", "topic", "batch_id", "pos")

    def _pack(self, records: DataFrame, pending_batches: DataFrame) -> DataFrame:
        first_batches = pending_batches.withColumn("first_batch", F.col("batch_id"))
        offsets = first_batches.select(
            "topic", "first_batch", F.array_size("origins").alias("n_waiting")
        )
        numbered = (
            join_lookup(
                with_ordinal(records, ["topic"], RECORD_ORDER),
                offsets,
                ["topic"],
                "left",
                salt_by="ordinal",
            )
            .fillna(0, ["first_batch", "n_waiting"])
            .withColumn(
                "ordinal",
                F.col("first_batch") * self.batch_size
                + F.col("n_waiting")
                + F.col("ordinal"),
            )
            .withColumn("origin", origin(F.col("record_id")))
        )
        buffered = unbatch(
            first_batches, ["topic", "first_batch", "batch_id"], TRACED_ARRAYS
        )
        assigned = (
            assign_batches(numbered, self.batch_size)
            .select(buffered.columns)
            .unionByName(buffered)
        )
        return (
            collate_batches(assigned, ["topic", "first_batch"], TRACED_ARRAYS)
            .withColumn("sequence_no", F.col("batch_id") - F.col("first_batch"))
            .withColumn("finished", F.array_size("origins") == self.batch_size)
            .drop("first_batch")
        )

    def _settle(
        self, batches: DataFrame, pending_batches: DataFrame, label: str
    ) -> None:
        with self.commit(label) as commit:
            outbox = commit.keep_now("outbox", batches)
            commit.keep("unfinished", _get_pending_batches(outbox, pending_batches))
        self._send_outbox()

    def _send_outbox(self) -> None:
        folder = self.state_folder()
        if folder is None or (folder / "sent").exists():
            return
        completed_batches = (
            self.state("outbox", _OUTBOX_SCHEMA).filter("finished").drop("finished")
        )
        self.topics.publish(completed_batches, self.commits.latest_label())
        (folder / "sent").write_bytes(b"")


def _get_pending_batches(outbox: DataFrame, previous_pending: DataFrame) -> DataFrame:
    """Return each topic's latest batch if it is incomplete, or else the empty batch that follows it."""
    next_batches = outbox.filter("finished").select(
        "topic", (F.col("batch_id") + 1).alias("batch_id")
    )
    candidates = (
        outbox.filter("NOT finished")
        .select(previous_pending.columns)
        .unionByName(previous_pending)
        .unionByName(next_batches, allowMissingColumns=True)
    )
    sort_key = F.struct("batch_id", F.array_size("origins"))
    latest_batch = F.max_by(F.struct("batch_id", *TRACED_ARRAYS.values()), sort_key)
    return (
        candidates.groupBy("topic")
        .agg(latest_batch.alias("batch"))
        .select("topic", "batch.*")
    )
