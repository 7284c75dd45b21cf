"""Input readers shared by multiple jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.operators.batching import project_examples, filter_usable_examples
from moodmill.sources.tables import read_table

# Document class names, indexed by label id.
DOCUMENT_CLASSES = ("toxic", "low_quality", "clean")


def read_feedback_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return project_examples(read_table(spark, data_dir, "feedback"))


def read_usable_feedback(spark: SparkSession, data_dir: str, *splits: str) -> DataFrame:
    """Read the feedback rows in the given splits that have a sentence and a ground-truth label ``gt``."""
    return filter_usable_examples(
        read_feedback_examples(spark, data_dir).filter(F.col("split").isin(*splits))
    ).drop("label")


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_messages")


def split_by_id(id_col: str) -> Column:
    """Assign a split by row id for tables without a split column: 70% train, 10% val and 20% test."""
    bucket = F.pmod(id_col, F.lit(10))
    return F.when(bucket <= 6, "train").when(bucket == 7, "val").otherwise("test")


def read_labelled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read documents that have text and labels as examples labelled with :data:`DOCUMENT_CLASSES`."""
    documents_df = read_table(spark, data_dir, "documents").filter(
        F.col("text").isNotNull()
    )
    label_id = (
        F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).otherwise(2)
    )
    return documents_df.join(read_table(spark, data_dir, "labels"), "doc_id").select(
        "doc_id",
        split_by_id("doc_id").alias("split"),
        F.col("text").alias("sentence"),
        F.get(F.lit(list(DOCUMENT_CLASSES)), label_id).alias("label"),
        label_id.alias("label_id"),
    )
