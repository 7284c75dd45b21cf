"""Encode sentences as padded arrays of token ids."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.functions.once import pushdown_barrier
from moodmill.functions.tokens import attention_mask, padded, truncated
from moodmill.models.sequences import RaggedArray, nest_like
from moodmill.models.tokenizer import Encoder, Tokenizer
from moodmill.operators.batching import unbatch
from moodmill.sharing import share


def tokenize_corpus(
    examples: DataFrame, tokenizer: Tokenizer, *, with_ids: bool = True
) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``n_unknown`` for each untruncated ``sentence``, or nulls if it is null.

    Set ``with_ids=False`` when only the counts are needed, to avoid transferring the ids from the Python worker.
    """
    shared_tokenizer = share(examples.sparkSession, tokenizer)

    @F.arrow_udf(_tokens_type(with_ids))
    def tokenize(sentences: pa.Array) -> pa.Array:
        return _tokens(shared_tokenizer.value, sentences, with_ids)

    return (
        examples.withColumn("_tokens", tokenize("sentence"))
        .select("*", "_tokens.*")
        .drop("_tokens")
    )


def tokenize_batches(
    batches: DataFrame, tokenizer: Tokenizer, *, with_ids: bool = True
) -> DataFrame:
    """Add ``tokenized``, an array with one struct of :func:`tokenize_corpus` columns per element of ``sentences``.

    Each mini-batch stays in a single row, so batch-level aggregates need no shuffle.
    """
    shared_tokenizer = share(batches.sparkSession, tokenizer)

    @F.arrow_udf(f"array<{_tokens_type(with_ids)}>")
    def tokenize(sentence_lists: pa.Array) -> pa.Array:
        return nest_like(
            sentence_lists,
            _tokens(shared_tokenizer.value, sentence_lists.flatten(), with_ids),
        )

    return batches.withColumn("tokenized", pushdown_barrier(tokenize("sentences")))


def _tokens_type(with_ids: bool) -> str:
    return f"struct<{'token_ids: array<bigint>, ' if with_ids else ''}n_tokens: int, n_unknown: int>"


def _tokens(
    tokenizer: Tokenizer, sentences: pa.Array, with_ids: bool
) -> pa.StructArray:
    tokens = tokenizer.tokenize(sentences)
    fields = {}
    if with_ids:
        fields["token_ids"] = RaggedArray(
            tokenizer.token_ids[tokens.values], tokens.lengths
        ).to_arrow()
    fields["n_tokens"] = pa.array(tokens.lengths, pa.int32())
    fields["n_unknown"] = pa.array(tokens.count(tokenizer.unknown), pa.int32())
    return pa.StructArray.from_arrays(
        list(fields.values()), list(fields), mask=sentences.is_null()
    )


def truncate_tokens(tokenized: DataFrame, encoder: Encoder) -> DataFrame:
    """Add ``input_ids`` (truncated ``token_ids``, with special tokens if the encoder adds them) and ``n_dropped``."""
    tokenizer = encoder.tokenizer
    special_ids = tokenizer.token_id(tokenizer.start), tokenizer.token_id(tokenizer.end)
    length = F.array_size("token_ids")
    return tokenized.withColumns(
        {
            "input_ids": truncated(
                F.col("token_ids"),
                encoder.max_tokens,
                special_ids if encoder.add_special_tokens else None,
            ),
            "n_dropped": length - F.least(length, F.lit(encoder.max_tokens)),
        }
    )


def pad_batches(
    batches: DataFrame,
    keys: Sequence[str],
    encoder: Encoder,
    *,
    fixed_width: bool = False,
) -> DataFrame:
    """Return one row per sentence with ``keys``, ``pos``, ``label_id``, ``input_ids`` and ``attention_mask``.

    Pads to the longest sequence in each mini-batch, or to the encoder's ``max_length`` if ``fixed_width`` is set.
    """
    tokenizer = encoder.tokenizer
    n_special_tokens = encoder.max_length - encoder.max_tokens
    max_seq_length = (
        F.least(F.array_max("tokenized.n_tokens"), F.lit(encoder.max_tokens))
        + n_special_tokens
    )
    batch_width = F.lit(encoder.max_length) if fixed_width else max_seq_length
    tokenized = tokenize_batches(batches, tokenizer).withColumn("width", batch_width)
    examples = unbatch(
        tokenized, [*keys, "width"], {"tokens": "tokenized", "label_id": "label_ids"}
    )
    encoded = truncate_tokens(
        examples.filter(F.col("tokens").isNotNull()).select("*", "tokens.token_ids"),
        encoder,
    )
    ids, width = F.col("input_ids"), F.col("width")
    return encoded.select(
        *keys,
        "pos",
        "label_id",
        padded(ids, width, tokenizer.token_id(tokenizer.pad)).alias("input_ids"),
        attention_mask(ids, width).alias("attention_mask"),
    )


def encode_examples(examples: DataFrame, encoder: Encoder) -> DataFrame:
    """Replace ``sentence`` with ``encoding``, the compact representation used to store training examples."""
    shared_encoder = share(examples.sparkSession, encoder)

    @F.arrow_udf("array<int>")
    def encode(sentences: pa.Array) -> pa.Array:
        return shared_encoder.value.encode(sentences).to_arrow()

    return examples.withColumn("encoding", encode("sentence")).drop("sentence")
