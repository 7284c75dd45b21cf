"""Ingest a message stream into a landing table of parsed mini-batches."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodmill.operators.joins import join_lookup
from moodmill.operators.messages import (
    PARTITION_KEY,
    PAYLOAD_SCHEMA,
    deduplicate_messages,
    parse_messages,
)
from moodmill.sources.commits import CommitLog
from moodmill.sources.storage import StoragePath
from moodmill.sources.topics import Topics
from moodmill.streaming.consumer import DeduplicatingConsumer
from moodmill.streaming.job import PendingCommit

LANDED_SCHEMA = (
    "topic string, partition_no int, msg_offset bigint, batch_id bigint, status string, is_valid boolean, "
    f"n_examples int, {PAYLOAD_SCHEMA}, landed_in int"
)


class LandingJob(DeduplicatingConsumer):
    """Writes one row per message to an append-only table. Invalid messages are flagged and have null arrays.

    If ``table_name`` is set, the table can be queried with SQL while the stream runs. ``run_no`` is written to
    the ``landed_in`` column to distinguish this run's rows from those of earlier runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        table_name: str | None = None,
        run_no: int = 1,
    ):
        super().__init__(spark, folder, LANDED_SCHEMA)
        self.table_name = table_name
        self.run_no = run_no
        self._fields = StructType.fromDDL(LANDED_SCHEMA)
        if table_name:
            self._register(table_name)

    def handle(self, messages_df: DataFrame, pending_commit: PendingCommit) -> None:
        parsed_df = parse_messages(deduplicate_messages(messages_df))
        pending_commit.append(
            parsed_df.withColumn("landed_in", F.lit(self.run_no)).to(self._fields)
        )

    def process(self, batch_df: DataFrame, trigger_label: str) -> None:
        super().process(batch_df, trigger_label)
        if self.table_name:
            self.spark.catalog.refreshTable(self.table_name)

    def _register(self, name: str) -> None:
        table_dir = self.commits.folder
        table_dir.make_folder()
        if not self.spark.catalog.tableExists(name):
            self.spark.catalog.createTable(
                name,
                table_dir.absolute(),
                "parquet",
                self._fields,
                recursiveFileLookup="true",
            )
            return
        metadata_df = self.spark.sql(
            "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", {"name": name}
        )
        location_row = metadata_df.filter("col_name = 'Location'").first()
        if (
            location_row is None
            or StoragePath(self.spark, location_row.data_type).absolute()
            != table_dir.absolute()
        ):
            raise ValueError(
                f"the table {name} exists already and is not kept in {table_dir.path}"
            )


def stream_from_timestamp(
    topics: Topics, start_timestamp: datetime, folder: str
) -> DataFrame:
    """Stream messages from each partition's offset at ``start_timestamp``, skipping earlier offsets.

    Each partition starts at its lowest offset sent at or after the timestamp; partitions without one are excluded.
    The start offsets are committed to ``folder`` before consumption begins, so restarts reuse them. After that,
    messages are filtered by offset only, not by producer timestamp.
    """
    messages_df = topics.read()
    commits = CommitLog(messages_df.sparkSession, folder)
    if commits.latest() is None:
        recent_df = messages_df.filter(F.col("sent_at") >= start_timestamp)
        with commits.commit() as staging_dir:
            start_offsets_df = recent_df.groupBy(*PARTITION_KEY).agg(
                F.min("msg_offset").alias("start")
            )
            start_offsets_df.write.mode("append").parquet(staging_dir.path)
    start_offsets_df = commits.rows("topic string, partition_no int, start bigint")
    joined_df = join_lookup(
        topics.stream(), start_offsets_df, PARTITION_KEY, salt_by="msg_offset"
    )
    return joined_df.filter("msg_offset >= start").drop("start")
