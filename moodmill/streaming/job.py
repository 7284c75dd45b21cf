"""Shared base for streaming jobs: each micro-batch atomically commits its output and state to the job directory."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from moodmill.execution import run_concurrently
from moodmill.sources.commits import CommitLog
from moodmill.sources.storage import StoragePath
from moodmill.sources.tables import create_local_df

_STATE_DIR = "_state"


class PendingCommit:
    """The staged output and state of a micro-batch that has not been committed yet."""

    def __init__(self, staging_dir: StoragePath):
        self.folder = staging_dir
        self.state_folder = staging_dir / _STATE_DIR
        self._pending = []

    def append(self, df: DataFrame) -> None:
        """Stage rows to append to the job's output table."""
        df.write.mode("append").parquet(self.folder.path)

    def appended(self, schema: str) -> DataFrame:
        """Read the rows appended by this micro-batch."""
        return self.folder.read_table(schema)

    def keep(self, name: str, state_df: DataFrame) -> None:
        """Queue a state table for the next micro-batch. Queued tables are written concurrently just before commit."""
        self._pending.append(
            partial(state_df.write.parquet, (self.state_folder / name).path)
        )

    def keep_now(self, name: str, state_df: DataFrame) -> DataFrame:
        """Like :meth:`keep`, but write immediately and read the table back for downstream use."""
        table_dir = self.state_folder / name
        state_df.write.parquet(table_dir.path)
        return table_dir.read_table(state_df.schema)

    def finish(self) -> None:
        run_concurrently(self.folder.spark, *self._pending)


class StreamJob(ABC):
    """A streaming job that stores its checkpoint, output and state in ``folder`` and resumes from there on restart.

    ``folder/table`` is a plain Parquet table of all rows appended so far.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = StoragePath(spark, folder)
        self.commits = CommitLog(spark, (self.folder / "table").path)

    @abstractmethod
    def process(self, batch_df: DataFrame, trigger_label: str) -> None:
        """Process one micro-batch. After a failure, Spark replays it with the same ``trigger_label``."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query and return it so the caller can await or stop it.

        ``every`` is the trigger interval, such as ``"5 seconds"``. If omitted, the query processes the
        available input and stops.
        """
        self.commits = CommitLog(self.spark, self.commits.folder.path)
        trigger_options = {"processingTime": every} if every else {"availableNow": True}
        writer = stream_df.writeStream.option(
            "checkpointLocation", (self.folder / "checkpoint").path
        )
        return writer.trigger(**trigger_options).foreachBatch(self._on_trigger).start()

    def drain(self, stream_df: DataFrame) -> None:
        """Process all available unprocessed input, blocking until done."""
        self.start(stream_df).awaitTermination()

    def state_folder(self, commit_no: int = -1) -> StoragePath | None:
        return self.commits[commit_no] / _STATE_DIR if len(self.commits) else None

    def state(self, name: str, schema: str) -> DataFrame | None:
        """Read a state table from the latest commit, or return None if there are no commits."""
        state_dir = self.state_folder()
        return state_dir and (state_dir / name).read_table(schema)

    def state_or_empty(self, name: str, schema: str) -> DataFrame:
        state_df = self.state(name, schema)
        return create_local_df(self.spark, [], schema) if state_df is None else state_df

    @contextmanager
    def commit(self, label: str = "") -> Iterator[PendingCommit]:
        with self.commits.commit(label) as staging_dir:
            pending_commit = PendingCommit(staging_dir)
            yield pending_commit
            pending_commit.finish()

    def _on_trigger(self, batch_df: DataFrame, trigger_id: int) -> None:
        # The query id is stored in the checkpoint, so it is stable across restarts and unique per stream.
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        self.process(batch_df, f"{query_id}.{trigger_id}")
