"""Run classifier inference on a batch or streaming DataFrame of sentences.

Tokenization and scoring run in the same Arrow UDF call, so only text is sent to Python and only logits are
returned. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.functions.examples import is_valid_label
from moodmill.functions.once import pushdown_barrier
from moodmill.models.classifier import Scorer
from moodmill.models.sequences import RaggedArray, rows_to_arrow
from moodmill.operators.batching import filter_with_sentence
from moodmill.operators.messages import EXAMPLE_KEY, message_examples
from moodmill.operators.metrics import predict_labels
from moodmill.sharing import share


def score_texts(examples: DataFrame, model: Scorer) -> DataFrame:
    """Add ``logits`` and ``pred`` for each ``sentence``. Both are null if the sentence is null."""
    shared_model = share(examples.sparkSession, model)

    @F.arrow_udf("array<double>")
    def compute_logits(sentences: pa.Array) -> pa.Array:
        local_model = shared_model.value
        return rows_to_arrow(
            local_model.logits(local_model.encoder.encode(sentences)),
            sentences.is_null(),
        )

    return predict_labels(
        examples.withColumn("logits", pushdown_barrier(compute_logits("sentence")))
    )


def score_deliveries(
    deliveries: DataFrame, model: Scorer, **extra_cols: Column
) -> DataFrame:
    """Score each example that has a sentence; return its key, ``gt``, ``pred`` and logit-derived ``extra_cols``.

    ``gt`` is null for invalid label ids. Redeliveries are deduplicated last, once the rows are narrow.
    """
    examples_df = filter_with_sentence(message_examples(deliveries))
    gt = F.when(is_valid_label(F.col("label_id")), F.col("label_id"))
    scored_df = score_texts(examples_df.withColumn("gt", gt), model).withColumns(
        extra_cols
    )
    return scored_df.select(*EXAMPLE_KEY, "gt", "pred", *extra_cols).dropDuplicates(
        list(EXAMPLE_KEY)
    )


def score_with_models(examples: DataFrame, models: Sequence[Scorer]) -> DataFrame:
    """Add ``scores``, an array with one struct per model holding its ``logits`` and a ``truncated`` flag.

    Sentences must not be null. Tokenization runs once per distinct tokenizer.
    """
    shared_models = share(examples.sparkSession, list(models))
    field_names = [f"model_{index}" for index in range(len(models))]

    @F.arrow_udf(
        ", ".join(
            f"{name} struct<logits: array<double>, truncated: boolean>"
            for name in field_names
        )
    )
    def compute_scores(sentences: pa.Array) -> pa.Array:
        tokenizers = {model.encoder.tokenizer for model in shared_models.value}
        tokens_by_tokenizer = {
            tokenizer: tokenizer.tokenize(sentences) for tokenizer in tokenizers
        }
        results = []
        for model in shared_models.value:
            tokens = tokens_by_tokenizer[model.encoder.tokenizer]
            logits = rows_to_arrow(model.logits(model.encoder.encode_tokens(tokens)))
            truncated = np.greater(tokens.lengths, model.encoder.max_tokens)
            results.append(
                pa.StructArray.from_arrays([logits, truncated], ["logits", "truncated"])
            )
        return pa.StructArray.from_arrays(results, field_names)

    scored_df = examples.withColumn(
        "scores", pushdown_barrier(compute_scores("sentence"))
    )
    return scored_df.withColumn(
        "scores", F.array(*(f"scores.{name}" for name in field_names))
    )


def score_per_model(
    examples: DataFrame, models: Mapping[str | int, Scorer], key_col: str
) -> DataFrame:
    """Like :func:`score_with_models`, but return one row per example and model, with the model key in ``key_col``."""
    scored_df = score_with_models(examples, list(models.values()))
    exploded_df = scored_df.select(
        *examples.columns, F.posexplode("scores").alias("model_no", "score")
    )
    model_key = F.get(F.lit(list(models)), "model_no").alias(key_col)
    return predict_labels(exploded_df.select(*examples.columns, model_key, "score.*"))


def score_encodings(
    df: DataFrame, models: Sequence[Scorer], model_index: Column
) -> DataFrame:
    """Add ``logits`` and ``pred`` for each ``encoding``, using the model selected by the row's ``model_index``."""
    shared_models = share(df.sparkSession, list(models))

    @F.arrow_udf("array<double>")
    def compute_logits(token_ids: pa.Array, model_indices: pa.Array) -> pa.Array:
        encodings = RaggedArray.from_arrow(token_ids)
        indices = model_indices.to_numpy()
        rows_by_model = [
            np.flatnonzero(indices == index) for index in np.unique(indices)
        ]
        logits_by_model = [
            shared_models.value[indices[rows[0]]].logits(encodings.take(rows))
            for rows in rows_by_model
        ]
        return rows_to_arrow(
            np.concatenate(logits_by_model)[np.argsort(np.concatenate(rows_by_model))]
        )

    return predict_labels(
        df.withColumn("logits", compute_logits("encoding", model_index))
    )
