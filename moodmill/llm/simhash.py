"""Near-duplicate detection using SimHash fingerprints and exact, tiled Hamming distance comparison.

Fingerprints are sorted by popcount and split into tiles. Each pair of tiles is compared with XOR and popcount,
unless their popcount ranges are too far apart to contain a match.

Comparing all tile pairs would be quadratic, so distinct fingerprints are first hashed into buckets (cells) of
bounded size. Their bits are split into ``radius + 2`` bands. Fingerprints within the radius agree on at least two
bands, and there is one hash table per pair of bands, so every matching pair shares a bucket and none is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from moodmill.execution import task_count
from moodmill.llm.batches import map_texts
from moodmill.llm.components import connected_components, union_edges
from moodmill.llm.documents import filter_documents, text_hash, with_group_aggregates
from moodmill.operators.joins import join_lookup
from moodmill.sharing import ship_package
from moodmill.sources.storage import materialize

TILE_ROWS = 256
MAX_CELL_ROWS = 4096

# Buckets skewed by near-duplicates are split into blocks (slabs) of this size. Each block pair is a separate work item.
SLAB_ROWS = 8192

_TREE_FANOUT = 16
_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Group rows into connected components, linking fingerprints with a Hamming distance of at most ``radius``.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (a signed 64-bit integer), ``component_id`` (the
    component's smallest id), ``component_size``, ``kept`` (true for one row with that id) and ``text_hash``.
    Null and blank texts have fingerprint 0, which is matched like any other. Duplicate rows are counted separately.
    Null ids sort last.
    """
    fingerprint = map_texts(
        docs.sparkSession, partial(fingerprints, shingle_words=shingle_words), "bigint"
    )
    fingerprinted = docs.select("doc_id", fingerprint.alias("fingerprint"), text_hash())
    rows = materialize(
        fingerprinted.withColumn("row_no", F.monotonically_increasing_id()),
        "fingerprints",
    )
    roots = connected_components(
        find_near_duplicate_edges(rows, radius)
    ).withColumnRenamed("node", "fingerprint")
    with_roots = join_lookup(rows, roots, ["fingerprint"], "left", salt_by="row_no")
    grouped = with_group_aggregates(
        with_roots.withColumn("root", F.coalesce("root", "fingerprint")),
        "root",
        salt_by="row_no",
        keeper=(F.min, F.struct(F.isnull("doc_id"), "doc_id", "text_hash", "row_no")),
        component_size=(F.sum, F.lit(1)),
    )
    return grouped.select(
        "doc_id",
        "fingerprint",
        F.col("keeper.doc_id").alias("component_id"),
        "component_size",
        (F.col("row_no") == F.col("keeper.row_no")).alias("kept"),
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep one row, with all its columns, per component found by :func:`find_near_duplicates`."""
    return filter_documents(docs, find_near_duplicates(docs, shingle_words, radius))


def fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Compute the 64-bit SimHash of each text.

    A bit is set if it is set in the XXH64 hash of more than half of the text's shingles, including duplicates.
    Shingles are space-joined word n-grams with ASCII letters lowercased. A text with fewer than ``shingle_words``
    words forms a single shingle.
    """
    bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        words = text.lower().split()
        shingles = zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words))))
        )
        hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
        votes = np.zeros(64, np.int64)
        while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)):
            bit_counts = (
                np.unpackbits(batch.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint16)
            )
            votes += 2 * bit_counts.astype(np.int64) - len(batch)
        bits[row] = votes > 0
    return pa.array(np.packbits(bits).view(np.int64))


def find_near_duplicate_edges(rows: DataFrame, radius: int) -> DataFrame:
    """Return edges (``node``, ``other``) between ``fingerprint`` values.

    The edges produce the same connected components as the full set of pairs within ``radius``.
    """
    if not 0 <= radius <= 62:
        raise ValueError(f"the radius must lie between 0 and 62, not {radius}")
    spark = rows.sparkSession
    ship_package(spark)
    distinct = materialize(rows.select("fingerprint").distinct(), "distinct")
    n_buckets = max(task_count(spark), math.ceil(distinct.count() / MAX_CELL_ROWS))
    bands = [
        sum(1 << bit for bit in range(first_bit, 64, radius + 2))
        for first_bit in range(radius + 2)
    ]
    masks = np.array(
        [band_a | band_b for band_a, band_b in combinations(bands, 2)], np.uint64
    ).view(np.int64)
    bucket_ids = [
        F.pmod(F.xxhash64(F.col("fingerprint").bitwiseAND(mask)), F.lit(n_buckets))
        + table_idx * n_buckets
        for table_idx, mask in enumerate(masks.tolist())
    ]
    bucketed = distinct.withColumn("cell", F.explode(F.array(*bucket_ids)))
    return (
        _build_block_pairs(bucketed)
        .mapInArrow(
            partial(_link_block_pairs, radius=radius), "node bigint, other bigint"
        )
        .distinct()
    )


def _build_block_pairs(bucketed: DataFrame) -> DataFrame:
    """Build ``left`` and ``right`` arrays for each block pair in a bucket. Self-pairs have an empty ``right``."""
    block_counts = bucketed.groupBy("cell").agg(
        F.ceil(F.count("*") / SLAB_ROWS).alias("n_slabs")
    )
    skewed_buckets = materialize(block_counts.filter(F.col("n_slabs") > 1), "crowded")
    paired = (
        join_lookup(bucketed, skewed_buckets, ["cell"], "left", salt_by="fingerprint")
        .fillna({"n_slabs": 1})
        .withColumn("slab", F.pmod(F.hash("fingerprint"), "n_slabs"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("n_slabs") - 1)))
        .withColumn(
            "pair",
            F.least("slab", "partner") * F.col("n_slabs")
            + F.greatest("slab", "partner"),
        )
    )
    is_left = F.col("slab") <= F.col("partner")
    block_pairs = paired.groupBy("cell", "pair").agg(
        F.collect_list(F.when(is_left, F.col("fingerprint"))).alias("left"),
        F.collect_list(F.when(~is_left, F.col("fingerprint"))).alias("right"),
    )
    return block_pairs.select("left", "right")


def _link_block_pairs(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Reduce each block pair's matches to a spanning forest, so it emits fewer edges than it has fingerprints."""
    for batch in batches:
        for block_pair in zip(batch["left"], batch["right"]):
            left, right = (
                _sort_by_popcount(block.values.to_numpy().view(np.uint64))
                for block in block_pair
            )
            nodes = np.concatenate([left, right]).view(np.int64)
            roots, right_offset = np.arange(len(nodes)), len(left) if len(right) else 0
            for left_indices, right_indices in find_pairs_within_radius(
                left, right if len(right) else left, radius
            ):
                roots = union_edges(roots, left_indices, right_indices + right_offset)
            children, parents = (nodes[indices] for indices in _build_tree_edges(roots))
            yield pa.record_batch({"node": children, "other": parents})


def _build_tree_edges(roots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Link the members of each component as a shallow tree. The centre of a star graph would be a hot key."""
    members = np.argsort(roots, kind="stable")
    component_starts = np.searchsorted(roots[members], roots[members])
    ranks = np.arange(len(roots)) - component_starts
    return (
        members[ranks > 0],
        members[component_starts + (ranks - 1) // _TREE_FANOUT][ranks > 0],
    )


def _sort_by_popcount(values: np.ndarray) -> np.ndarray:
    return values[np.lexsort((values, np.bitwise_count(values)))]


def find_pairs_within_radius(
    left: np.ndarray, right: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each compared tile pair, yield the indices of values with a Hamming distance of at most ``radius``.

    Both arrays must be sorted by popcount. If they are the same array, each tile pair is compared only once.
    """
    right_tiles = _split_into_tiles(right)
    for left_start, left_tile, left_min_bits, left_max_bits in _split_into_tiles(left):
        for right_start, right_tile, right_min_bits, right_max_bits in right_tiles:
            is_duplicate_pair = right is left and right_start < left_start
            if (
                is_duplicate_pair
                or right_min_bits - left_max_bits > radius
                or left_min_bits - right_max_bits > radius
            ):
                continue
            matches = np.flatnonzero(
                np.bitwise_count(left_tile[:, None] ^ right_tile) <= radius
            )
            yield left_start + matches // len(right_tile), right_start + matches % len(
                right_tile
            )


def _split_into_tiles(values: np.ndarray) -> list[tuple[int, np.ndarray, int, int]]:
    tiles = (
        (start, values[start : start + TILE_ROWS])
        for start in range(0, len(values), TILE_ROWS)
    )
    return [
        (start, tile, int(tile[0]).bit_count(), int(tile[-1]).bit_count())
        for start, tile in tiles
    ]
