"""Readers for pretrained models stored as tables in a data folder."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.execution import run_concurrently
from moodmill.models.bag_of_tokens import LinearClassifier, NetworkClassifier
from moodmill.models.tokenizer import BytePairTokenizer, Encoder, Tokenizer
from moodmill.sources.tables import MAX_MODEL_ROWS, collect_model_table, read_table

_WEIGHT_COLUMNS = ("w0", "w1", "w2")


def read_tokenizer(spark: SparkSession, data_dir: str) -> Tokenizer:
    """Load the tokenizer from the ``vocab_pieces`` and ``bpe_merges`` tables."""
    return _collect_tokenizer_and_weights(spark, data_dir)[0]


def read_model_names(spark: SparkSession, data_dir: str) -> list[str]:
    names_df = (
        read_table(spark, data_dir, "model_weights").select("model_name").distinct()
    )
    return sorted(
        collect_model_table(names_df, "the list of models")["model_name"].to_pylist()
    )


def read_linear_model(
    spark: SparkSession, data_dir: str, name: str
) -> LinearClassifier:
    return read_linear_models(spark, data_dir, name)[name]


def read_linear_models(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, LinearClassifier]:
    """Load the named models from ``model_weights``, or all of them sorted by name. Missing weights default to 0."""
    weights_df = read_table(spark, data_dir, "model_weights")
    if names:
        weights_df = weights_df.filter(F.col("model_name").isin(*names))
    tokenizer, weights = _collect_tokenizer_and_weights(
        spark, data_dir, model_weights=weights_df
    )
    names = names or sorted(weights["model_name"].unique().to_pylist())
    if len(names) * len(tokenizer) > MAX_MODEL_ROWS:
        raise ValueError(
            f"{len(names):,} models are too many to hand to every task; name those that are needed"
        )
    models = {}
    for name in names:
        model_rows = weights.filter(pc.field("model_name") == name)
        if not model_rows.num_rows:
            raise LookupError(f"model_weights holds no model named {name!r}")
        values = np.column_stack(
            [model_rows[column].to_numpy() for column in _WEIGHT_COLUMNS]
        )
        models[name] = LinearClassifier(
            Encoder(tokenizer),
            {"weights": _align_to_token_rows(tokenizer, model_rows, values)},
        )
    return models


def read_network(spark: SparkSession, data_dir: str) -> NetworkClassifier:
    """Load the network from the ``token_vectors`` and ``head_weights`` tables. Missing embeddings default to 0."""
    tables = {
        name: read_table(spark, data_dir, name)
        for name in ("token_vectors", "head_weights")
    }
    tokenizer, vectors, head_weights = _collect_tokenizer_and_weights(
        spark, data_dir, **tables
    )
    tensors = {
        "embeddings": _align_to_token_rows(
            tokenizer, vectors, _lists_to_matrix(vectors["embedding"])
        )
    }
    for layer_no, layer in ((1, "hidden"), (2, "output")):
        layer_rows = head_weights.filter(pc.field("layer_no") == layer_no).sort_by(
            "unit_no"
        )
        tensors[f"{layer}_weights"] = _lists_to_matrix(layer_rows["weights"])
        tensors[f"{layer}_bias"] = layer_rows["bias"].to_numpy()
    return NetworkClassifier(Encoder(tokenizer), tensors)


def to_weights_table(spark: SparkSession, model: LinearClassifier) -> DataFrame:
    """Convert a linear model to a DataFrame with one row per token, using the ``model_weights`` column names."""
    columns = dict(zip(_WEIGHT_COLUMNS, model.tensors["weights"].T, strict=True))
    return spark.createDataFrame(
        pa.table({"token_id": model.encoder.tokenizer.token_ids, **columns})
    )


def _collect_tokenizer_and_weights(
    spark: SparkSession, data_dir: str, **weights: DataFrame
) -> tuple:
    tables = {
        name: read_table(spark, data_dir, name)
        for name in ("vocab_pieces", "bpe_merges")
    } | weights
    collect_jobs = (
        partial(collect_model_table, table, name) for name, table in tables.items()
    )
    vocabulary, merges, *weight_tables = run_concurrently(spark, *collect_jobs)
    return BytePairTokenizer(vocabulary, merges), *weight_tables


def _align_to_token_rows(
    tokenizer: Tokenizer, table: pa.Table, values: np.ndarray
) -> np.ndarray:
    """Reindex ``values`` from the table's ``token_id`` order to the tokenizer's row order."""
    token_ids = table["token_id"].to_numpy()
    in_vocab = np.isin(token_ids, tokenizer.token_ids)
    matrix = np.zeros((len(tokenizer), values.shape[1]))
    matrix[np.searchsorted(tokenizer.token_ids, token_ids[in_vocab])] = values[in_vocab]
    return matrix


def _lists_to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)
