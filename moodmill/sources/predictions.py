"""Read and write prediction CSVs. The header is ``,gt,pred``; the unnamed first column is a zero-based index."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.execution import task_count
from moodmill.operators.ordering import OrderSpec, with_ordinal
from moodmill.sources.commits import CommitLog

log = logging.getLogger(__name__)


def write_predictions(
    predictions: DataFrame,
    key: str,
    order: OrderSpec,
    folder: str,
    unsplit_lines: int = 50_000,
) -> str:
    """Write ``gt`` and ``pred`` as CSV partitioned by ``key``, and return the output path.

    Each call adds a commit to ``folder`` and retains earlier ones, so external readers should use the returned path.
    A partition with more than ``unsplit_lines`` rows may span several files, whose names sort in index order.
    """
    chunk_no = F.expr(f"row_no div {unsplit_lines:d}")
    output_df = (
        with_ordinal(
            predictions.select(key, order.position, *order.ties, "gt", "pred"),
            [key],
            order,
            "row_no",
        )
        .repartitionByRange(task_count(predictions.sparkSession), key, chunk_no)
        .sortWithinPartitions(key, "row_no")
        .select(F.col("row_no").alias(""), "gt", "pred", key)
    )
    commits = CommitLog(predictions.sparkSession, folder)
    with commits.commit() as staging_dir:
        output_df.write.mode("append").partitionBy(key).csv(
            staging_dir.path, header=True, emptyValue=""
        )
    log.info("the predictions are in %s", commits.latest().path)
    return commits.latest().path


def read_predictions(
    spark: SparkSession, folder: str, key: str, key_type: str
) -> DataFrame:
    """Read ``key``, ``row_no``, ``gt`` and ``pred`` from the latest commit in ``folder``."""
    latest_commit = CommitLog(spark, folder).latest()
    if latest_commit is None:
        raise FileNotFoundError(f"no predictions have been written to {folder}")
    schema = f"`` bigint, gt int, pred int, {key} {key_type}"
    raw_df = spark.read.schema(schema).csv(
        latest_commit.path, header=True, mode="FAILFAST"
    )
    return raw_df.toDF("row_no", "gt", "pred", key).select(key, "row_no", "gt", "pred")
