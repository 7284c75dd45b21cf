"""Atomic writes.

Several tables and files often belong together: a model and its tokenizer, or a micro-batch's output and state.
They are written to a hidden staging directory, which is then renamed to ``commit=<number>``. Readers never see
a partial commit, and commits are immutable: a result is superseded by committing a newer one. As with Spark's
streaming checkpoints, this requires atomic renames and a single writer per directory at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from moodmill.sources.storage import StoragePath
from moodmill.sources.tables import create_local_df

_COMMIT_NAME_PATTERN = re.compile(r"commit=(?P<number>\d+)")
_LABEL_PATTERN = re.compile(r"[\w.-]*", re.ASCII)


class CommitLog:
    """A directory of numbered commits. An optional commit label lets retries detect already committed work."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = StoragePath(spark, path)
        self._names = self.folder.names("commit=*")
        self._by_label = {_parse_label(name): name for name in self._names}

    def __len__(self) -> int:
        return len(self._names)

    def __getitem__(self, index: int) -> StoragePath:
        return self.folder / self._names[index]

    def latest(self) -> StoragePath | None:
        return self.folder / self._names[-1] if self._names else None

    def latest_label(self) -> str:
        return _parse_label(self._names[-1])

    def labelled(self, label: str) -> StoragePath | None:
        return self.folder / self._by_label[label] if label in self._by_label else None

    def rows(self, schema: str) -> DataFrame:
        """Read the Parquet data of all commits. Spark skips subdirectories whose names start with ``_``."""
        if not self._names:
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            self.folder.path, recursiveFileLookup=True
        )

    @contextmanager
    def commit(self, label: str = "") -> Iterator[StoragePath]:
        """Yield a staging directory that becomes the next commit unless the block raises."""
        if not _LABEL_PATTERN.fullmatch(label):
            raise ValueError(
                f"a label holds only letters, digits, '_', '.' and '-', not {label!r}"
            )
        commit_no = (
            int(_COMMIT_NAME_PATTERN.match(self._names[-1])["number"]) + 1
            if self._names
            else 0
        )
        commit_prefix = f"commit={commit_no:010d}"
        staging_dir = self.folder / "_drafts" / uuid.uuid4().hex
        staging_dir.make_folder()
        yield staging_dir
        if self.folder.names(f"{commit_prefix}*"):
            raise FileExistsError(
                f"another writer has committed to {self.folder.path} meanwhile"
            )
        commit_name = f"{commit_prefix}-{label}" if label else commit_prefix
        staging_dir.rename_to(self.folder / commit_name)
        self._names.append(commit_name)
        self._by_label[label] = commit_name


def commit_table(
    frame: DataFrame, folder: str, label: str = "", partition_by: str | None = None
) -> StoragePath:
    """Write ``frame`` as the next commit and return its path. An existing commit with this ``label`` is reused."""
    commits = CommitLog(frame.sparkSession, folder)
    if label and (existing_commit := commits.labelled(label)):
        return existing_commit
    with commits.commit(label) as staging_dir:
        frame.write.parquet(staging_dir.path, mode="append", partitionBy=partition_by)
    return commits.latest()


def commit_and_read(
    frame: DataFrame, folder: str, partition_by: str | None = None
) -> DataFrame:
    """Commit ``frame`` and read it back from storage."""
    return (
        commit_table(frame, folder, partition_by=partition_by)
        .read_table(frame.schema)
        .select(frame.columns)
    )


def _parse_label(commit_name: str) -> str:
    return commit_name.partition("-")[2]
