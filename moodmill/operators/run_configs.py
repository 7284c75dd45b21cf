"""Validate run configurations and select the mini-batches for each run."""

from __future__ import annotations

import math
from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.functions.examples import NUM_LABELS, is_usable, topic_name
from moodmill.models.classifier import Classifier
from moodmill.models.sequences import nest_like
from moodmill.models.tokenizer import Encoder, Tokenizer
from moodmill.operators.batching import unbatch
from moodmill.operators.joins import join_lookup
from moodmill.operators.messages import (
    MESSAGE_KEY,
    count_usable,
    deduplicate_messages,
    parse_messages,
)
from moodmill.operators.offsets import take_batches
from moodmill.operators.ordering import MAX_PRUNED_RANK, explode_range
from moodmill.operators.scoring import score_encodings
from moodmill.sharing import share
from moodmill.sources.storage import materialize

RUN_MODES = ("train", "test")


def is_valid_config(model_names: Collection[str]) -> Column:
    """Check that a configuration is complete, uses a known mode and model, and has all settings in range."""
    return (
        F.col("dataset").isNotNull()
        & F.col("run_mode").isin(*RUN_MODES)
        & F.col("model_name").isin(list(model_names))
        & (F.col("epochs") >= 1)
        & (F.col("batches_per_epoch") >= 1)
        & (F.col("num_warmup_steps") >= 0)
        & (F.col("lr") > 0)
        & (F.col("lr") < math.inf)
        & (F.col("max_length") >= 2)
        & F.col("add_special_tokens").isNotNull()
    ).eqNullSafe(True)


def filter_valid_runs(
    configs: DataFrame, run_mode: str, model_names: Collection[str]
) -> DataFrame:
    """Return the valid configurations for ``run_mode``, with a ``topic`` column added."""
    valid_df = configs.filter(
        (F.col("run_mode") == run_mode) & is_valid_config(model_names)
    )
    return valid_df.withColumn("topic", topic_name("run_mode"))


def filter_invalid_configs(
    configs: DataFrame, model_names: Collection[str]
) -> DataFrame:
    return configs.filter(~is_valid_config(model_names))


def check_run_configs(
    configs: DataFrame, deliveries: DataFrame, model_names: Collection[str]
) -> DataFrame:
    """Mark each configuration ``refused`` if invalid, else ``empty``, ``short`` or ``ready`` by its topic's size."""
    usable_df = (
        parse_messages(deliveries).filter(count_usable() > 0).select(*MESSAGE_KEY)
    )
    batch_counts_df = materialize(
        deduplicate_messages(usable_df).groupBy("topic").count(), "available"
    )
    with_topic_df = configs.withColumn(
        "topic", F.when(is_valid_config(model_names), topic_name("run_mode"))
    )
    n_available = F.when(F.col("topic").isNotNull(), F.coalesce("count", F.lit(0)))
    status = (
        F.when(n_available.isNull(), "refused")
        .when(n_available == 0, "empty")
        .when(n_available < F.col("batches_per_epoch"), "short")
        .otherwise("ready")
    )
    joined_df = join_lookup(
        with_topic_df, batch_counts_df, ["topic"], "left", salt_by="config_id"
    )
    return joined_df.select(
        "config_id", status.alias("status"), "topic", n_available.alias("n_available")
    )


def run_batches(
    runs: DataFrame, deliveries: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Return one row per run and mini-batch, for the topic's first ``batches_per_epoch`` with a usable example.

    Adds ``batch_no``, the run's ``n_batches``, and the columns of :func:`tokenize_usable`. Only topics used by a run
    are parsed, and each is tokenized up to its runs' largest batch limit. Both steps happen once per topic. Runs are
    joined to messages on topic and batch number, so a topic shared by many runs is spread across many tasks.
    """
    bound = F.col("bound")
    is_prunable = F.col("bound") <= MAX_PRUNED_RANK
    topics_df = runs.groupBy("topic").agg(
        F.max("batches_per_epoch").alias("bound"), F.max("max_length").alias("length")
    )
    max_prunable, max_bound, max_length = topics_df.agg(
        F.max(F.when(is_prunable, bound)), F.max(bound), F.max("length")
    ).first()

    def select_batches(topic_filter: Column, limit: int) -> DataFrame:
        matched_df = join_lookup(
            deliveries, topics_df.filter(topic_filter), ["topic"], salt_by="msg_offset"
        )
        usable_df = (
            parse_messages(matched_df)
            .filter(count_usable() > 0)
            .select(*MESSAGE_KEY, "bound", "sentences", "label_ids")
        )
        return take_batches(usable_df, limit).filter(F.col("batch_no") < bound)

    # Small limits are applied before the shuffle. The few topics with a larger limit are numbered separately.
    selected_df = select_batches(is_prunable, max_prunable or 1)
    if max_bound != max_prunable:
        selected_df = selected_df.unionByName(select_batches(~is_prunable, max_bound))
    tokenized_df = tokenize_usable(selected_df, tokenizer, max_length or 2)
    batches_df = materialize(
        tokenized_df.select("topic", "batch_no", "tokens", "gts"), "run-batches"
    )
    batch_counts_df = batches_df.groupBy("topic").agg(F.count("*").alias("n_batches"))
    with_counts_df = join_lookup(runs, batch_counts_df, ["topic"], salt_by="config_id")
    capped_df = with_counts_df.withColumn(
        "n_batches", F.least("n_batches", "batches_per_epoch")
    )
    exploded_df = explode_range(
        capped_df, "batch_no", F.lit(0), F.col("n_batches") - 1, ["config_id"]
    )
    # Force a sort-merge join: Spark would estimate `exploded_df` at its size before the explode and broadcast it.
    return exploded_df.join(batches_df.hint("merge"), ["topic", "batch_no"])


def tokenize_usable(
    batches: DataFrame,
    tokenizer: Tokenizer,
    max_tokens: int,
    num_labels: int = NUM_LABELS,
) -> DataFrame:
    """Add ``tokens`` (truncated to ``max_tokens``) and labels ``gts`` for each mini-batch's usable examples."""
    shared_encoder = share(
        batches.sparkSession, Encoder(tokenizer, max_tokens, add_special_tokens=False)
    )

    @F.arrow_udf("array<array<int>>")
    def tokenize(sentences: pa.Array) -> pa.Array:
        return nest_like(
            sentences, shared_encoder.value.encode(sentences.flatten()).to_arrow()
        )

    pairs = F.arrays_zip("sentences", "label_ids")
    usable_pairs = F.filter(
        pairs, lambda pair: is_usable(pair["sentences"], pair["label_ids"], num_labels)
    )
    return batches.withColumns(
        {
            "tokens": tokenize(usable_pairs["sentences"]),
            "gts": usable_pairs["label_ids"],
        }
    )


def predict_test_runs(batches: DataFrame, models: dict[str, Classifier]) -> DataFrame:
    """Return ``gt`` and ``pred`` per example from :func:`run_batches`, using its run's model and encoder settings."""
    tokenizer = next(iter(models.values())).encoder.tokenizer
    key_cols = ["config_id", "n_batches", "batch_no"]
    setting_cols = ["model_name", "max_length", "add_special_tokens"]
    examples_df = unbatch(
        batches, key_cols + setting_cols, {"own": "tokens", "gt": "gts"}
    )
    start_token, end_token = (
        F.array(F.lit(token_id)) for token_id in (tokenizer.start, tokenizer.end)
    )
    with_special_tokens = F.concat(
        start_token, F.slice("own", 1, F.col("max_length") - 2), end_token
    )
    encoding = F.when(F.col("add_special_tokens"), with_special_tokens).otherwise(
        F.slice("own", 1, F.col("max_length"))
    )
    model_index = F.array_position(F.lit(list(models)), F.col("model_name")) - 1
    scored_df = score_encodings(
        examples_df.withColumn("encoding", encoding), list(models.values()), model_index
    )
    return scored_df.select(*key_cols, "pos", "gt", "pred")
