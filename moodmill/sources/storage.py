"""Paths on the cluster's shared file system, and scratch space for intermediate tables."""

from __future__ import annotations

import base64
import json
import uuid
from functools import cached_property

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class StoragePath:
    """A file or directory on any Hadoop-compatible file system. ``path / name`` returns a child path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.path}/{name}")

    def partition(self, column: str, value: str) -> StoragePath:
        """Return the partition directory that Spark writes for the given column value."""
        catalog_utils = getattr(
            self.spark._jvm,
            "org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils",
        )
        return self / catalog_utils.getPartitionPathString(column, value)

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._hadoop_path)

    def size(self) -> int:
        return self._file_system.getFileStatus(self._hadoop_path).getLen()

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted child names matching a glob pattern, or an empty list if the directory is missing."""
        statuses = self._file_system.globStatus((self / pattern)._hadoop_path) or []
        return sorted(status.getPath().getName() for status in statuses)

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def read_bytes(self) -> bytes:
        # Transfer as Base64: Py4J converts byte arrays one byte at a time, and strings are much faster.
        jvm = self.spark._jvm
        base64_buffer = getattr(jvm, "java.io.ByteArrayOutputStream")()
        encoder = getattr(jvm, "java.util.Base64").getEncoder().wrap(base64_buffer)
        input_stream = self._file_system.open(self._hadoop_path)
        getattr(jvm, "org.apache.hadoop.io.IOUtils").copyBytes(
            input_stream, encoder, 1 << 16, True
        )
        return base64.b64decode(base64_buffer.toString())

    def write_bytes(self, content: bytes) -> None:
        """Write a new file; fails if it exists."""
        stream = self._file_system.create(self._hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_table(self, schema: str | StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path)

    def read_json(self):
        return json.loads(self.read_bytes())

    def write_json(self, value: object) -> None:
        self.write_bytes(json.dumps(value, indent=2).encode())

    def read_arrow(self) -> pa.Table:
        """Read one small Parquet file without a Spark job."""
        return pq.ParquetFile(pa.BufferReader(self.read_bytes())).read()

    def write_arrow(self, table: pa.Table) -> None:
        """Write one small Parquet file without a Spark job."""
        buffer = pa.BufferOutputStream()
        pq.write_table(table, buffer)
        self.write_bytes(buffer.getvalue().to_pybytes())

    def rename_to(self, target: StoragePath) -> None:
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not rename {self.path} to {target.path}")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new path in the shared folder that ``spark.checkpoint.dir`` names.

    Where that setting is unset, the path lies in the warehouse, which all executors share too.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/moodmill-scratch"
    )
    return f"{root.rstrip('/')}/moodmill-{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a temporary Parquet table and read it back, so it is computed only once.

    The table survives executor loss, supports column pruning, and gives the join planner its actual size.
    It is written to a new, uniquely named directory that is deleted when the application exits.
    """
    spark = df.sparkSession
    scratch_dir = StoragePath(spark, scratch_path(spark, purpose))
    df.write.parquet(scratch_dir.path)
    scratch_dir._file_system.deleteOnExit(scratch_dir._hadoop_path)
    return scratch_dir.read_table(df.schema)
