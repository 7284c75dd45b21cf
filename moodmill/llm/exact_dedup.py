"""Exact deduplication by chunk recipes, in built-in functions only.

A text is cut into chunks at places that its own content chooses, and stands as its *recipe*, the ordered list of
its chunks' identifiers. Where recipes agree, their chunks are deduplicated, first within each task, to verify that
each identifier stands for a single content. That is the only text that moves. Equal recipes then mean equal texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.llm.documents import (
    filter_documents,
    let,
    text_hash,
    text_or_empty,
    with_group_aggregates,
)
from moodmill.sources.storage import materialize

# The texts to verify are marked in a bitmap of this many 64-bit words. A full one only lets more be verified.
_BITMAP_WORDS = 1 << 20

# Identifiers are distrusted by class, so that the list of suspects is bounded however many of them collide.
_NUM_ID_BUCKETS = 1 << 16


def find_exact_duplicates(docs: DataFrame, segments_per_chunk: int = 32) -> DataFrame:
    """Group the rows whose texts are identical. Of each group, the row with the largest ``doc_id`` stays.

    Gives one row per input row: ``doc_id``, ``keep_id`` (the id of the row that stays), ``group_size``, ``kept``,
    ``text_sha256``, ``n_chunks`` and ``text_hash``. A null text is empty. Repeated rows each count, and only one
    of them is kept. A null id is the smallest.
    """
    chunks = content_defined_chunks(text_or_empty(), segments_per_chunk)
    grouped = _group_by_chunk_signature(docs, chunks, suspects=[])
    alike = _prefilter_texts_by_hash(docs, grouped.filter(F.col("group_size") > 1))
    if suspects := _find_colliding_buckets(
        alike.select(F.explode(chunks).alias("chunk"))
    ):
        grouped = _group_by_chunk_signature(docs, chunks, suspects)
    return grouped


def drop_exact_duplicates(docs: DataFrame, segments_per_chunk: int = 32) -> DataFrame:
    """One row, with all its columns, of each group that :func:`find_exact_copies` finds."""
    return filter_documents(docs, find_exact_duplicates(docs, segments_per_chunk))


def content_defined_chunks(text: Column, segments_per_chunk: int) -> Column:
    """Cut after each sentence whose hash ``segments_per_chunk`` divides, so that an edit changes only its chunk."""

    def chunks_of(segments: Column) -> Column:
        def end_after(segment: Column, at: Column) -> Column:
            return F.when(
                (F.xxhash64(segment) % segments_per_chunk == 0)
                | (at + 1 == F.size(segments)),
                at + 1,
            )

        def join_up_to(ends: Column) -> Column:
            def chunk(end: Column, at: Column) -> Column:
                places = F.sequence(F.coalesce(F.get(ends, at - 1), F.lit(0)), end - 1)
                after_last_stop = F.when(end < F.size(segments), "")
                return F.concat_ws(
                    ".",
                    F.transform(places, lambda place: segments[place]),
                    after_last_stop,
                )

            return F.transform(ends, chunk)

        return let(F.array_compact(F.transform(segments, end_after)), join_up_to)

    return let(F.split(text, r"\."), chunks_of)


def chunk_id(chunk: Column) -> Column:
    return F.xxhash64(chunk)


def _group_by_chunk_signature(
    docs: DataFrame, chunks: Column, suspects: list[int]
) -> DataFrame:
    def identify(chunk: Column) -> Column:
        spelled_out = F.when(_id_bucket(chunk_id(chunk)).isin(suspects), chunk)
        return F.struct(chunk_id(chunk).alias("id"), spelled_out.alias("content"))

    described = docs.select(
        "doc_id",
        F.monotonically_increasing_id().alias("row_no"),
        F.transform(chunks, identify).alias("recipe"),
        F.sha2(text_or_empty(), 256).alias("text_sha256"),
        text_hash(),
    )
    grouped = with_group_aggregates(
        materialize(described, "recipes"),
        "recipe",
        salt_by="row_no",
        keeper=(F.max, F.struct("doc_id", "row_no")),
        group_size=(F.sum, F.lit(1)),
    )
    verdicts = grouped.select(
        "doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row_no") == F.col("keeper.row_no")).alias("kept"),
        "text_sha256",
        F.size("recipe").alias("n_chunks"),
        "text_hash",
    )
    return materialize(verdicts, "copies")


def _prefilter_texts_by_hash(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Every ``text`` whose ``text_hash`` is wanted, and a few others, without shuffling any."""
    word = F.pmod(F.shiftright("text_hash", 6), F.lit(_BITMAP_WORDS)).alias("word")
    bit = F.expr("shiftleft(1L, int(text_hash & 63))")
    bitmap = wanted.groupBy(word).agg(F.bit_or(bit).alias("bits"))
    hashed = docs.select("text", text_hash()).select("text", word, bit.alias("bit"))
    return (
        hashed.join(F.broadcast(bitmap), "word")
        .filter("(bits & bit) != 0")
        .select("text")
    )


def _id_bucket(identifier: Column) -> Column:
    return F.pmod(identifier, F.lit(_NUM_ID_BUCKETS))


def _find_colliding_buckets(chunks: DataFrame) -> list[int]:
    """The classes of the identifiers that stand for several contents. Recipes spell out the chunks of these."""
    contents = chunks.distinct().groupBy(chunk_id(F.col("chunk")).alias("id")).count()
    classes = (
        contents.filter(F.col("count") > 1).select(_id_bucket(F.col("id"))).distinct()
    )
    return [row[0] for row in classes.collect()]
