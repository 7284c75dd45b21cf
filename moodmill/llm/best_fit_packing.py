"""Best-fit packing of documents into training sequences, written as binary matrices.

A document is split only if it exceeds the sequence length. Segments are placed longest first, each into the sequence
with the least remaining capacity that fits it (Ding et al., "Fewer Truncations Improve Language Modeling", 2024).
Each task packs its own partition, one pool of documents at a time, so no shuffle is needed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.llm.batches import (
    limit_arrow_batch_size,
    unflatten_bytes,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    slice_by_bytes,
    sanitized_text,
)
from moodmill.llm.token_ids import DocumentEncoder
from moodmill.sharing import share
from moodmill.sources.commits import commit_and_read

SEQUENCE_SCHEMA = (
    "sequence_id bigint, n_tokens int, input_ids binary, position_ids binary, cu_seqlens array<int>, "
    "doc_ids array<bigint>, doc_starts array<bigint>"
)

_TOKENS_PER_BATCH = 1 << 19


class CapacityTree:
    """Max segment tree of open sequences. Leaf ``r`` holds ``r`` if some sequence has that remaining capacity."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most = [0] * (2 * self._leaves)
        self._sequences = defaultdict(list)

    def add(self, sequence: int, remaining: int) -> None:
        self._sequences[remaining].append(sequence)
        self._set(remaining, remaining)

    def take_tightest(self, required: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence for ``required`` tokens and return it with its remaining capacity."""
        if self._most[1] < required:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most[2 * node] < required)
        remaining = node - self._leaves
        if len(self._sequences[remaining]) == 1:
            self._set(remaining, 0)
        return self._sequences[remaining].pop(), remaining

    def _set(self, remaining: int, value: int) -> None:
        node = self._leaves + remaining
        while node and self._most[node] != value:
            self._most[node] = value
            node, value = node // 2, max(value, self._most[node ^ 1])


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each segment's zero-based sequence index. Lengths must be 1 to ``capacity``; ties keep input order."""
    tree = CapacityTree(capacity)
    assignments = np.empty(len(lengths), np.int64)
    n_sequences = 0
    order = np.argsort(-lengths, kind="stable")
    for segment, length in zip(order.tolist(), lengths[order].tolist()):
        sequence, remaining = tree.take_tightest(length) or (n_sequences, capacity)
        assignments[segment], n_sequences = sequence, max(n_sequences, sequence + 1)
        tree.add(sequence, remaining - length)
    return assignments


def pack_best_fit(
    docs: DataFrame,
    encoder: DocumentEncoder,
    length: int = 2048,
    pad_id: int = 0,
    pool_tokens: int = 1 << 23,
) -> DataFrame:
    """Pack documents into rows of ``length`` tokens. Tasks flush after buffering ``pool_tokens`` and at end of input.

    - ``sequence_id`` is unique, and ``n_tokens`` is the token count excluding padding;
    - ``input_ids`` and ``position_ids`` are matrix rows of little-endian unsigned integers: see :func:`as_matrix`.
      Positions restart at 0 with each segment, and are 0 in the padding;
    - ``cu_seqlens`` holds 0 followed by each segment's end offset, as attention kernels for packed input expect;
    - ``doc_ids`` and ``doc_starts`` give each segment's source document and its token offset in that document.

    Every input token ends up in exactly one segment, including those of duplicate rows and rows with a null id.
    A null or empty text is encoded as just the end token. Which documents share a sequence depends on partitioning.
    """
    if length < 1:
        raise ValueError(f"a sequence needs room for at least one id, not {length}")
    limit_arrow_batch_size(docs.sparkSession)
    shared = share(docs.sparkSession, encoder)
    pack = partial(
        _pack_partition,
        shared=shared,
        length=length,
        pad_id=pad_id,
        pool_tokens=pool_tokens,
    )
    return docs.select(
        F.col("doc_id").cast("bigint"), sanitized_text().alias("text")
    ).mapInArrow(pack, SEQUENCE_SCHEMA)


def write_packed(sequences_df: DataFrame, output_dir: str) -> DataFrame:
    """Write packed sequences as the next commit in ``output_dir``, one Parquet file per matrix, and read them back."""
    return commit_and_read(sequences_df, output_dir)


def as_matrix(rows: pa.ChunkedArray, length: int) -> np.ndarray:
    """Decode stored ``input_ids`` or ``position_ids`` into an ``(n_sequences, length)`` matrix for a data loader."""
    data, offsets = flatten_bytes(rows.cast(pa.large_binary()).combine_chunks())
    return data.view(f"<u{offsets[1] // length if len(rows) else 1}").reshape(
        -1, length
    )


def _pack_partition(
    batches: Iterator[pa.RecordBatch],
    shared: Broadcast,
    length: int,
    pad_id: int,
    pool_tokens: int,
) -> Iterator[pa.RecordBatch]:
    next_id = TaskContext.get().partitionId() << 32
    for pool in _iter_token_pools(batches, shared.value, pool_tokens):
        doc_ids, ids, sizes = zip(*pool)
        for batch in _pack_pool(
            pa.concat_arrays(doc_ids),
            np.concatenate(ids),
            np.concatenate(sizes),
            length,
            pad_id,
        ):
            yield batch.add_column(
                0, "sequence_id", pa.array(next_id + np.arange(batch.num_rows))
            )
            next_id += batch.num_rows


def _iter_token_pools(
    batches: Iterator[pa.RecordBatch], encoder: DocumentEncoder, pool_tokens: int
) -> Iterator[list[tuple]]:
    pool, n_tokens = [], 0
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            token_ids, offsets = encoder.encode(batch["text"][row_slice])
            pool.append((batch["doc_id"][row_slice], token_ids, np.diff(offsets)))
            n_tokens += len(token_ids)
            if n_tokens >= pool_tokens:
                yield pool
                pool, n_tokens = [], 0
    if pool:
        yield pool


def _pack_pool(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    doc_lengths: np.ndarray,
    length: int,
    pad_id: int,
) -> Iterator[pa.RecordBatch]:
    segment_offsets = lengths_to_offsets(-(-doc_lengths // length))
    doc_idx = np.repeat(np.arange(len(doc_lengths)), np.diff(segment_offsets))
    starts = (np.arange(len(doc_idx)) - segment_offsets[doc_idx]) * length
    segment_lengths = np.minimum(doc_lengths[doc_idx] - starts, length)
    segments = pa.record_batch(
        {
            "sequence": best_fit_decreasing(segment_lengths, length),
            "source": lengths_to_offsets(doc_lengths)[doc_idx] + starts,
            "length": segment_lengths,
            "doc_id": doc_ids.take(doc_idx),
            "start": starts,
        }
    ).sort_by("sequence")
    bounds = lengths_to_offsets(np.bincount(segments["sequence"]))
    batch_size = max(1, _TOKENS_PER_BATCH // length)
    for batch_start in range(0, len(bounds) - 1, batch_size):
        offsets = bounds[batch_start : batch_start + batch_size + 1]
        yield _fill_matrices(
            segments[offsets[0] : offsets[-1]],
            offsets - offsets[0],
            token_ids,
            length,
            pad_id,
        )


def _fill_matrices(
    segments: pa.RecordBatch,
    bounds: np.ndarray,
    token_ids: np.ndarray,
    length: int,
    pad_id: int,
) -> pa.RecordBatch:
    """Build a batch of padded sequences, each from the segments between consecutive ``bounds``."""
    n_rows = len(bounds) - 1
    sizes = segments["length"].to_numpy()
    rows = np.repeat(np.arange(n_rows), np.diff(bounds))
    token_offsets = lengths_to_offsets(sizes)
    ends = token_offsets[1:] - token_offsets[bounds[rows]]
    indices = np.arange(length, dtype="<u2" if length <= 1 << 16 else "<u4")
    input_ids = np.full((n_rows, length), pad_id, token_ids.dtype)
    positions = np.zeros((n_rows, length), indices.dtype)
    for row, end, size, source in zip(
        rows.tolist(), ends.tolist(), sizes.tolist(), segments["source"].to_pylist()
    ):
        input_ids[row, end - size : end] = token_ids[source : source + size]
        positions[row, end - size : end] = indices[:size]
    row_offsets = np.arange(n_rows + 1) * length
    return pa.record_batch(
        {
            "n_tokens": np.diff(token_offsets[bounds]).astype(np.int32),
            "input_ids": unflatten_bytes(input_ids.ravel(), row_offsets).cast(
                pa.binary()
            ),
            "position_ids": unflatten_bytes(positions.ravel(), row_offsets).cast(
                pa.binary()
            ),
            "cu_seqlens": to_list_array(
                np.insert(ends, bounds[:-1], 0).astype(np.int32),
                bounds + np.arange(n_rows + 1),
            ),
            "doc_ids": to_list_array(segments["doc_id"], bounds),
            "doc_starts": to_list_array(segments["start"], bounds),
        }
    )
