"""Truncation and padding for arrays of token ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncated(
    token_ids: Column, max_tokens: int, special_token_ids: tuple[int, int] | None = None
) -> Column:
    """Truncate to the first ``max_tokens`` ids, then add the start and end special tokens if given."""
    truncated_ids = F.slice(token_ids, 1, max_tokens)
    if special_token_ids is None:
        return truncated_ids
    start, end = (
        F.array(F.lit(token_id).cast("bigint")) for token_id in special_token_ids
    )
    return F.concat(start, truncated_ids, end)


def padded(input_ids: Column, width: Column, pad_id: int) -> Column:
    """Right-pad ``input_ids`` to ``width`` with ``pad_id``."""
    return F.concat(
        input_ids,
        F.array_repeat(F.lit(pad_id).cast("bigint"), width - F.array_size(input_ids)),
    )


def attention_mask(input_ids: Column, width: Column) -> Column:
    """Build a mask with 1 for each token and 0 for each padding position up to ``width``."""
    length = F.array_size(input_ids)
    return F.concat(
        F.array_repeat(F.lit(1), length), F.array_repeat(F.lit(0), width - length)
    )
