"""Pack similar documents into the same training sequences using Hilbert curve ordering.

Each document's hashed token bigrams are projected to a point in four dimensions. The Hilbert curve preserves
locality, so sorting by Hilbert distance clusters similar documents. Their token ids are concatenated and split into
sequences: only the last sequence needs padding, and the result does not depend on the partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.llm.batches import (
    limit_arrow_batch_size,
    unflatten_bytes,
    flatten_bytes,
    lengths_to_offsets,
    slice_by_bytes,
    segment_sums,
    sanitized_text,
)
from moodmill.llm.documents import with_global_index, monotonic_id_order
from moodmill.llm.token_ids import DocumentEncoder
from moodmill.operators.joins import join_lookup
from moodmill.operators.ordering import with_ordinal
from moodmill.sharing import share
from moodmill.sources.storage import materialize

PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
    "curve_key bigint, ids binary"
)

# A feature's 64-bit hash, read as four 16-bit integers, is its row of the projection matrix.
DIMENSIONS = 4
_BITS_PER_DIMENSION = 15

_ENCODED_SCHEMA = "doc_id bigint, curve_key bigint, doc_tokens bigint, ids binary"


def pack_along_curve(
    docs: DataFrame, encoder: DocumentEncoder, length: int = 2048, laps: bool = False
) -> DataFrame:
    """Pack documents into sequences of ``length`` tokens and return one row per piece.

    A piece is the part of a document that falls in one sequence. It has a ``doc_id``, a ``start`` and ``length``
    within the document's ``doc_tokens`` tokens, a ``sequence_id`` (consecutive from 0), an ``offset`` in that
    sequence, the ``curve_key``, and its token ``ids`` as little-endian unsigned 32-bit integers. Texts are tokenized
    map-side; only keys and sizes are sorted.

    Every row is packed, including duplicates and rows with a null id. A null or empty text is encoded as just the end
    token and projects to the origin. Documents with the same key are ordered by id.

    A mix repeats documents on purpose, but a model would simply copy a duplicate placed next to its original. With
    ``laps``, the curve is traversed in multiple passes, and the n-th row with the same id and text goes in pass n.
    """
    if length < 1:
        raise ValueError(f"a sequence needs room for at least one id, not {length}")
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("bigint"), sanitized_text().alias("text"))
    keyed = texts.mapInArrow(
        partial(_encode_partition, shared=share(docs.sparkSession, encoder)),
        _ENCODED_SCHEMA,
    )
    # Tiebreakers also let range partitioning split any number of duplicates across partitions.
    tiebreakers = {
        "ids_hash": F.xxhash64("ids"),
        "row_no": F.monotonically_increasing_id(),
    }
    encoded = materialize(keyed.withColumns(tiebreakers), "ids")

    keys = encoded.drop("ids")
    sort_cols = ["curve_key", "doc_id", *tiebreakers]
    if laps:
        keys = with_ordinal(
            keys, ["doc_id", "ids_hash"], monotonic_id_order("row_no"), "lap"
        )
        sort_cols = ["lap", *sort_cols]
    doc_offsets = with_global_index(
        keys, sort_cols, "ids_before", F.col("doc_tokens")
    ).select("row_no", "ids_before")
    joined = join_lookup(
        encoded,
        doc_offsets,
        ["row_no"],
        salt_by="row_no",
        n_lookup_rows=encoded.count(),
    )
    return joined.drop(*tiebreakers).mapInArrow(
        partial(_split_into_pieces, dtype=encoder.dtype, length=length), PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces per ``sequence_id`` into padded 32-bit ``input_ids``, with ``doc_ids`` and ``offsets``."""
    grouped = pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
            "pieces"
        )
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    return grouped.select(
        "sequence_id",
        F.rpad(token_ids, 4 * length, F.lit(pad_id.to_bytes(4, "little"))).alias(
            "input_ids"
        ),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def curve_keys(token_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each document's Hilbert distance. ``offsets`` marks the document boundaries in ``token_ids``."""
    cells = (
        (
            (project_bigram_counts(token_ids, offsets) + 1)
            * (1 << _BITS_PER_DIMENSION - 1)
        )
        .astype(np.int64)
        .clip(0, (1 << _BITS_PER_DIMENSION) - 1)
    )
    return hilbert_distance(cells, _BITS_PER_DIMENSION)


def project_bigram_counts(token_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Randomly project each document's bigram counts to a unit vector. Single-token documents map to the origin."""
    bigrams = token_ids.astype(np.uint64) << np.uint64(32)
    bigrams[:-1] |= token_ids[1:]
    hashes = _mix_bits(bigrams)
    hashes[offsets[1:] - 1] = 0
    points = np.column_stack(
        [
            segment_sums(axis, offsets)
            for axis in hashes.view("<i2").reshape(-1, DIMENSIONS).T
        ]
    )
    return points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1)


def hilbert_distance(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert distance of each row of coordinates (Skilling, "Programming the Hilbert curve", 2004)."""
    axes = cells.T.copy()
    bit_masks = [1 << bit for bit in reversed(range(bits))]
    for mask in bit_masks:
        for axis in axes:
            swap_bits = np.where(axis & mask, 0, (axes[0] ^ axis) & (mask - 1))
            axes[0] ^= np.where(axis & mask, mask - 1, swap_bits)
            axis ^= swap_bits
    # Interleaving the bits of the axes now gives the Gray code of the distance.
    distance = np.zeros(len(cells), np.int64)
    for mask in bit_masks:
        for axis in axes:
            distance = distance << 1 | ((distance & 1) ^ ((axis & mask) > 0))
    return distance


def _mix_bits(values: np.ndarray) -> np.ndarray:
    for _ in range(2):
        values = (values ^ (values >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return values


def _encode_partition(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            token_ids, offsets = shared.value.encode(batch["text"][row_slice])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice],
                    "curve_key": curve_keys(token_ids, offsets),
                    "doc_tokens": np.diff(offsets),
                    "ids": unflatten_bytes(token_ids, offsets).cast(pa.binary()),
                }
            )


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch], dtype: np.dtype, length: int
) -> Iterator[pa.RecordBatch]:
    for input_batch in batches:
        for batch in (
            input_batch[row_slice] for row_slice in slice_by_bytes(input_batch["ids"])
        ):
            doc_sizes = batch["doc_tokens"].to_numpy()
            doc_starts = batch["ids_before"].to_numpy()
            piece_offsets = lengths_to_offsets(
                (doc_starts + doc_sizes - 1) // length - doc_starts // length + 1
            )
            doc_idx = np.repeat(np.arange(len(doc_sizes)), np.diff(piece_offsets))
            sequence_ids = (
                doc_starts[doc_idx] // length
                + np.arange(len(doc_idx))
                - piece_offsets[doc_idx]
            )
            piece_starts = np.maximum(sequence_ids * length, doc_starts[doc_idx])
            piece_lengths = (
                np.minimum(
                    (sequence_ids + 1) * length, (doc_starts + doc_sizes)[doc_idx]
                )
                - piece_starts
            )
            token_ids = flatten_bytes(batch["ids"])[0].view(dtype).astype("<u4")
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "start": piece_starts - doc_starts[doc_idx],
                    "length": piece_lengths,
                    "doc_tokens": doc_sizes[doc_idx],
                    "sequence_id": sequence_ids,
                    "offset": piece_starts % length,
                    "curve_key": batch["curve_key"].take(doc_idx),
                    "ids": unflatten_bytes(
                        token_ids, lengths_to_offsets(piece_lengths)
                    ).cast(pa.binary()),
                }
            )
