"""Tokenization, truncation and padding jobs, with reports on the impact of their settings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodmill.models.pretrained import read_tokenizer
from moodmill.models.tokenizer import MAX_LENGTH, Encoder
from moodmill.operators import encoding
from moodmill.operators.batching import filter_with_sentence
from moodmill.operators.messages import (
    MESSAGE_KEY,
    deduplicate_messages,
    parse_messages,
)
from moodmill.plans.inputs import read_deliveries, read_feedback_examples


def tokenize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each sentence into subword ids using the model's tokenizer."""
    tokenized_df = encoding.tokenize_corpus(
        read_feedback_examples(spark, data_dir), read_tokenizer(spark, data_dir)
    )
    return tokenized_df.select("record_id", "token_ids", "n_tokens", "n_unknown")


def truncate_tokens(
    spark: SparkSession, data_dir: str, *, max_length: int = MAX_LENGTH
) -> DataFrame:
    """Truncate each tokenized sentence to the model's maximum length and add the start and end tokens."""
    tokenizer = read_tokenizer(spark, data_dir)
    tokenized_df = encoding.tokenize_corpus(
        filter_with_sentence(read_feedback_examples(spark, data_dir)), tokenizer
    )
    encoded_df = encoding.truncate_tokens(tokenized_df, Encoder(tokenizer, max_length))
    return encoded_df.select("record_id", "input_ids", "n_dropped")


def pad_batches(
    spark: SparkSession, data_dir: str, *, max_length: int = MAX_LENGTH
) -> DataFrame:
    """Encode each mini-batch, pad it to its longest sequence and add attention masks."""
    batches_df = parse_messages(deduplicate_messages(read_deliveries(spark, data_dir)))
    encoder = Encoder(read_tokenizer(spark, data_dir), max_length)
    return encoding.pad_batches(batches_df, MESSAGE_KEY, encoder).drop("label_id")


def encoding_report(
    spark: SparkSession, data_dir: str, *, max_length: int = MAX_LENGTH
) -> DataFrame:
    """Report truncation, unknown token and padding counts per topic for the given tokenizer settings."""
    encoder = Encoder(read_tokenizer(spark, data_dir), max_length)
    counts_df = encoding.tokenize_batches(
        parse_messages(read_deliveries(spark, data_dir)),
        encoder.tokenizer,
        with_ids=False,
    )
    truncated_length = F.least("n_tokens", F.lit(encoder.max_tokens))
    agg_exprs = {
        "n_examples": F.count("*"),
        "n_tokens": F.sum("n_tokens"),
        "n_unknown": F.sum("n_unknown"),
        "n_truncated": F.count_if(F.col("n_tokens") > encoder.max_tokens),
        "n_dropped": F.sum(F.col("n_tokens") - truncated_length),
        "n_pad_longest": F.count("*") * F.max(truncated_length)
        - F.sum(truncated_length),
        "n_pad_fixed": F.sum(encoder.max_tokens - truncated_length),
    }
    return (
        deduplicate_messages(counts_df.select(*MESSAGE_KEY, "tokenized"))
        .select(*MESSAGE_KEY, F.inline("tokenized"))
        .filter(F.col("n_tokens").isNotNull())
        .groupBy(*MESSAGE_KEY)
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .groupBy("topic")
        .agg(*(F.sum(name).alias(name) for name in agg_exprs))
    )


def token_length_quantiles(
    spark: SparkSession, data_dir: str, *, percents: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Compute token length percentiles per dataset, including special tokens, to help choose ``max_length``.

    Lengths have low cardinality, so an exact histogram is as compact as an approximate quantile sketch.
    """
    records_df = filter_with_sentence(read_feedback_examples(spark, data_dir))
    counts_df = encoding.tokenize_corpus(
        records_df, read_tokenizer(spark, data_dir), with_ids=False
    )
    histogram_df = counts_df.groupBy(
        "dataset", (F.col("n_tokens") + 2).alias("length")
    ).count()
    dataset_window = Window.partitionBy("dataset")
    return (
        histogram_df.withColumn("n_records", F.sum("count").over(dataset_window))
        .withColumn(
            "n_no_longer", F.sum("count").over(dataset_window.orderBy("length"))
        )
        .withColumn("pct", F.explode(F.lit(list(percents))))
        .filter(F.col("n_no_longer") * 100 >= F.col("pct") * F.col("n_records"))
        .groupBy("dataset", "pct", "n_records")
        .agg(F.min("length").alias("token_length"))
    )
