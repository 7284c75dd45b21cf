"""Schemas and readers for input tables. Each is a ``<name>.parquet`` file or directory in the data directory."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodmill.sources.storage import StoragePath

SCHEMAS = {
    "split_files": "file_id bigint, dataset string, split string, file_text string",
    "feedback": (
        "record_id bigint, dataset string, split string, sentence string, sentiment string, "
        "encoded_sentiment int"
    ),
    "topic_messages": (
        "topic string, partition_no int, msg_offset bigint, msg_key binary, msg_value binary, sent_at timestamp"
    ),
    "logged_outputs": "run_id bigint, batch_no bigint, pos int, epoch_no int, gt int, logits array<float>",
    "run_configs": (
        "config_id bigint, dataset string, run_mode string, model_name string, epochs int, "
        "batches_per_epoch int, num_warmup_steps int, lr double, max_length int, add_special_tokens boolean"
    ),
    "vocab_pieces": "token_id bigint, piece string",
    "bpe_merges": "merge_rank bigint, left_piece string, right_piece string",
    "model_weights": "model_name string, token_id bigint, w0 double, w1 double, w2 double",
    "token_vectors": "token_id bigint, embedding array<float>",
    "head_weights": "layer_no int, unit_no int, bias float, weights array<float>",
    "documents": "doc_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

# Several times the largest vocabularies in use. Anything larger is a dataset rather than a model table.
MAX_MODEL_ROWS = 2_000_000

# Cap the micro-batch size when processing a backlog, to limit reprocessing after a failure.
MAX_BYTES_PER_TRIGGER = 256 << 30


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_trigger: int | None = None
) -> DataFrame:
    return stream_parquet(
        spark, table_path(data_dir, name), SCHEMAS[name], files_per_trigger
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from ``path``."""
    # By default Spark would skip a file that arrives with a modification time over a week old.
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", MAX_BYTES_PER_TRIGGER)
    location = StoragePath(spark, path)
    if not location.is_file():
        return reader.parquet(location.path)
    # The file source requires a directory or a glob, so match a single file with a glob.
    parent_dir, separator, file_name = location.path.rpartition("/")
    return reader.parquet(f"{parent_dir}{separator}{{{file_name}}}")


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple | dict], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows. Uses Arrow, so reading it does not need a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(rows, pa.struct(arrow_schema)))
    )


def collect_model_table(
    table: DataFrame, what: str, max_rows: int = MAX_MODEL_ROWS
) -> pa.Table:
    """Collect a model table to the driver, raising ``ValueError`` if it is too large to send to every task."""
    arrow_table = table.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows:
        raise ValueError(
            f"{what} has more than {max_rows:,} rows, too many to be part of a model"
        )
    return arrow_table
