"""Message transports backed by a Parquet log or by Kafka.

Both publish mini-batches with a ``topic``, a ``batch_id`` and the three payload arrays, and return messages in
the ``topic_messages`` envelope schema. A mini-batch may also have these optional columns:

* ``sequence_no``: its zero-based index within its topic in the current publish call. Defaults to ``batch_id``.
* ``origins``: the lineage of each example, sent as a header alongside the message value.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.execution import task_count
from moodmill.functions.examples import SPLITS, is_topic_in_splits, require_split
from moodmill.operators.batching import BATCH_ARRAYS
from moodmill.operators.joins import join_lookup
from moodmill.operators.messages import encode_messages
from moodmill.operators.ordering import OrderSpec
from moodmill.sources.commits import CommitLog
from moodmill.sources.storage import StoragePath
from moodmill.sources.tables import SCHEMAS, create_local_df, stream_parquet

ORIGINS_TYPE = "array<struct<source_id: bigint, record_no: int>>"
TRACED_ARRAYS = BATCH_ARRAYS | {"origin": "origins"}
LOG_SCHEMA = f"{SCHEMAS['topic_messages']}, origins {ORIGINS_TYPE}"

# The order in which a topic's mini-batches were published. Its first column comes from Topics.position.
PUBLISHED_ORDER = OrderSpec("position", ("msg_offset", "partition_no"), block_bits=8)

_KAFKA_SCHEME = "kafka://"
_START_OFFSETS_PATH = "_state/starts"
_START_OFFSETS_SCHEMA = "topic string, next_offset bigint"


class Topics(Protocol):
    def publish(self, batches_df: DataFrame, label: str = "") -> None:
        """Append one message per mini-batch. ``label`` identifies the write so that it can be retried."""

    def read(self, *splits: str) -> DataFrame:
        """Read the messages delivered so far, from all topics or only those of the given splits."""

    def stream(self, *splits: str, datasets: Sequence[str] | None = None) -> DataFrame:
        """Stream the same messages as :meth:`read`, optionally limited to the exact topics of ``datasets``."""

    def position(self) -> Column:
        """Return a numeric column that sorts a topic's parsed messages in publish order."""


def open_topics(spark: SparkSession, address: str) -> Topics:
    """Return the Kafka transport for ``kafka://host:port,...``; treat any other address as a Parquet log path."""
    if address.startswith(_KAFKA_SCHEME):
        return KafkaTopics(spark, address.removeprefix(_KAFKA_SCHEME))
    return FileTopics(spark, address)


def origin(source_id: Column, record_no: Column | None = None) -> Column:
    """Build an ``origins`` element from a file id and record number, or from a record id alone."""
    record_no_col = F.lit(None).cast("int") if record_no is None else record_no
    return F.struct(source_id.alias("source_id"), record_no_col.alias("record_no"))


class FileTopics:
    """Stores all topics in one Parquet log, with one commit per publish call.

    Messages are appended to partition 0, starting at its next offset. Each write is atomic and is skipped
    if its label is already committed. ``history`` is the path of an existing message table that the log
    extends without copying or modifying it.
    """

    def __init__(self, spark: SparkSession, folder: str, history: str | None = None):
        self.spark = spark
        self.folder = StoragePath(spark, folder)
        self.history = history

    def create(self) -> FileTopics:
        """Create the log if it does not exist, so that consumers can subscribe before anything is published."""
        if not self.folder.exists():
            self.folder.make_folder()
        return self

    def publish(self, batches_df: DataFrame, label: str = "") -> None:
        commits = CommitLog(self.spark, self.folder.path)
        if label and commits.labelled(label):
            return
        messages_df = _encode_outgoing_messages(batches_df)
        offset = F.col("sequence_no")
        start_offsets_df = self._next_offsets(commits.latest())
        with commits.commit(label) as staging_dir:
            if start_offsets_df is not None:
                start_offsets_df.write.parquet((staging_dir / _START_OFFSETS_PATH).path)
                stored_offsets_df = (staging_dir / _START_OFFSETS_PATH).read_table(
                    _START_OFFSETS_SCHEMA
                )
                messages_df = join_lookup(
                    messages_df,
                    stored_offsets_df,
                    ["topic"],
                    "left",
                    salt_by="sequence_no",
                )
                offset += F.coalesce("next_offset", F.lit(0))
            envelope_df = messages_df.select(
                "topic",
                F.lit(0).alias("partition_no"),
                offset.alias("msg_offset"),
                "msg_key",
                "msg_value",
                F.current_timestamp().alias("sent_at"),
                "origins",
            )
            envelope_df.sortWithinPartitions("topic", "msg_offset").write.mode(
                "append"
            ).parquet(staging_dir.path)

    def read(self, *splits: str) -> DataFrame:
        if not (paths := self._paths()):
            return create_local_df(self.spark, [], LOG_SCHEMA)
        return _filter_subscribed_topics(
            self.spark.read.schema(LOG_SCHEMA).parquet(
                *paths, recursiveFileLookup=True
            ),
            splits,
        )

    def publication(self, label: str) -> DataFrame:
        """Read the messages published under ``label``."""
        commit = CommitLog(self.spark, self.folder.path).labelled(label)
        if commit is None:
            raise LookupError(
                f"{self.folder.path} holds no publication labelled {label!r}"
            )
        return commit.read_table(LOG_SCHEMA)

    def stream(self, *splits: str, datasets: Sequence[str] | None = None) -> DataFrame:
        if not self._paths():
            raise FileNotFoundError(f"there is no message log at {self.folder.path}")
        self.create()
        stream_dfs = (
            stream_parquet(self.spark, path, SCHEMAS["topic_messages"])
            for path in self._paths()
        )
        return _filter_subscribed_topics(
            reduce(DataFrame.unionByName, stream_dfs), splits, datasets
        )

    def position(self) -> Column:
        return F.col("msg_offset")

    def _paths(self) -> list[str]:
        return ([self.history] if self.history else []) + (
            [self.folder.path] if self.folder.exists() else []
        )

    def _next_offsets(self, latest_commit: StoragePath | None) -> DataFrame | None:
        """Return each topic's next offset. Commits store their start offsets, so only the first scans the full log."""
        if latest_commit is None and not self._paths():
            return None
        messages_df = (
            self.read()
            if latest_commit is None
            else latest_commit.read_table(LOG_SCHEMA)
        )
        offsets_df = messages_df.filter("partition_no = 0").select(
            "topic", (F.col("msg_offset") + 1).alias("next_offset")
        )
        if latest_commit is not None and (latest_commit / _START_OFFSETS_PATH).exists():
            offsets_df = offsets_df.unionByName(
                (latest_commit / _START_OFFSETS_PATH).read_table(_START_OFFSETS_SCHEMA)
            )
        return offsets_df.groupBy("topic").agg(
            F.max("next_offset").alias("next_offset")
        )


class KafkaTopics:
    """Topics on a Kafka cluster. Requires Spark's ``spark-sql-kafka-0-10`` package on the classpath.

    Kafka assigns the offsets and Spark's Kafka sink is at-least-once, so a label cannot prevent duplicates;
    the message key (``batch_id``) identifies them. ``options`` are passed to Spark's Kafka source and sink.
    """

    def __init__(self, spark: SparkSession, bootstrap_servers: str, **options: str):
        self.spark = spark
        self.options = {"kafka.bootstrap.servers": bootstrap_servers, **options}

    def publish(self, batches_df: DataFrame, label: str = "") -> None:
        to_kafka_records(batches_df).write.format("kafka").options(
            **self.options
        ).save()

    def read(self, *splits: str) -> DataFrame:
        return from_kafka_records(
            self.spark.read.format("kafka").load(**self.subscription(*splits))
        )

    def stream(self, *splits: str, datasets: Sequence[str] | None = None) -> DataFrame:
        options = self.subscription(*splits, datasets=datasets)
        return from_kafka_records(self.spark.readStream.format("kafka").load(**options))

    def position(self) -> Column:
        """Order by message key, since tasks write a topic's batches concurrently. Null keys fall back to the offset."""
        return F.coalesce("batch_id", "msg_offset")

    def subscription(
        self, *splits: str, datasets: Sequence[str] | None = None
    ) -> dict[str, str]:
        """Build the Kafka source options for the given splits and datasets (all by default)."""
        pattern = f".*_({'|'.join(map(require_split, splits or SPLITS))})"
        topic_options = (
            {"subscribePattern": pattern}
            if datasets is None
            else {"subscribe": ",".join(_names(splits, datasets))}
        )
        defaults = {
            **topic_options,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            # Allow multiple Spark tasks to read one large Kafka partition.
            "minPartitions": str(task_count(self.spark)),
        }
        return defaults | self.options


def to_kafka_records(batches_df: DataFrame) -> DataFrame:
    """Convert mini-batches to Kafka sink rows. Each block of up to 65,536 per topic is sent in order by one task."""
    header = F.struct(
        F.lit("origins").alias("key"),
        F.to_json("origins").cast("binary").alias("value"),
    )
    return (
        _encode_outgoing_messages(batches_df)
        .repartition("topic", F.shiftright("sequence_no", 16))
        .sortWithinPartitions("topic", "sequence_no")
        .select(
            "topic",
            F.col("msg_key").alias("key"),
            F.col("msg_value").alias("value"),
            F.when(F.col("origins").isNotNull(), F.array(header)).alias("headers"),
        )
    )


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to the message log schema."""
    origins_header = F.get(
        F.filter("headers", lambda header: header["key"] == "origins"), 0
    )
    return records_df.select(
        "topic",
        F.col("partition").alias("partition_no"),
        F.col("offset").alias("msg_offset"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.col("timestamp").alias("sent_at"),
        F.from_json(origins_header["value"].cast("string"), ORIGINS_TYPE).alias(
            "origins"
        ),
    )


def _encode_outgoing_messages(batches_df: DataFrame) -> DataFrame:
    defaults = {
        "sequence_no": F.col("batch_id"),
        "origins": F.lit(None).cast(ORIGINS_TYPE),
    }
    missing_columns = {
        name: default
        for name, default in defaults.items()
        if name not in batches_df.columns
    }
    return encode_messages(batches_df.withColumns(missing_columns))


def _filter_subscribed_topics(
    messages_df: DataFrame, splits: Sequence[str], datasets: Sequence[str] | None = None
) -> DataFrame:
    if datasets is not None:
        return messages_df.filter(F.col("topic").isin(_names(splits, datasets)))
    return messages_df.filter(is_topic_in_splits(*splits)) if splits else messages_df


def _names(splits: Sequence[str], datasets: Sequence[str]) -> list[str]:
    return [
        f"{dataset}_{require_split(split)}"
        for dataset in datasets
        for split in splits or SPLITS
    ]
