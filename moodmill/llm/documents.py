"""Shared helpers for corpus operators: word matching, document keys, labelled sampling and filtering."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodmill.execution import task_count
from moodmill.operators.joins import join_lookup
from moodmill.operators.ordering import OrderSpec, with_ordinal
from moodmill.sources.storage import materialize
from moodmill.sources.tables import table_path

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it for each element of an array."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def draw(*columns: str | Column) -> Column:
    """Hash ``columns`` to a pseudo-random number in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def text_hash() -> Column:
    """Hash the text to distinguish rows that share a ``doc_id``, so each gets its own filter decision."""
    return F.xxhash64(text_or_empty()).alias("text_hash")


def row_key(hash_col: Column | str, *extra_keys: str) -> Column:
    """Build a non-null join key from the document id, text hash and ``extra_keys``."""
    return F.concat_ws(" ", F.xxhash64(hash_col, *extra_keys), "doc_id").alias("key")


def to_keyed_rows(docs: DataFrame, *extra_keys: str) -> DataFrame:
    """Return each document's :func:`row_key`, with its columns nested in a ``row`` struct to avoid name collisions."""
    return docs.select(row_key(text_hash(), *extra_keys), F.struct("*").alias("row"))


def filter_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents flagged as ``kept`` in ``decisions``, with all their columns.

    Only the keys of rejected rows are looked up. If they are few enough to broadcast, no text is shuffled.
    If any row in a set of duplicates is rejected, at most one of them is retained.
    """
    kept_flags = F.bool_and("kept").alias("all_stay"), F.bool_or("kept").alias(
        "one_stays"
    )
    rejected = materialize(
        decisions.groupBy(row_key("text_hash")).agg(*kept_flags).filter("NOT all_stay"),
        "rejected",
    )
    keyed_docs = to_keyed_rows(docs).withColumn("origin", F.spark_partition_id())
    joined = join_lookup(keyed_docs, rejected, ["key"], "left", salt_by="origin")
    retained = joined.filter(F.isnull("one_stays"))
    if not rejected.filter("one_stays").isEmpty():
        retained = retained.unionByName(
            joined.filter("one_stays").dropDuplicates(["key"])
        )
    return retained.select("row.*")


def with_global_index(
    df: DataFrame,
    sort_cols: Sequence[Column | str],
    output_col: str,
    weight: Column | None = None,
) -> DataFrame:
    """Range-sort narrow rows and add a zero-based index. If given, each row advances the index by its ``weight``."""
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    indexed_df = materialize(
        sorted_df.withColumn("place", F.monotonically_increasing_id()), "places"
    )
    return with_ordinal(
        indexed_df, [], monotonic_id_order("place"), output_col, weight=weight
    ).drop("place")


def monotonic_id_order(column: str) -> OrderSpec:
    """Return the ordering for a materialized ``monotonically_increasing_id``, whose top 31 bits are the partition id.

    Each window covers one partition's rows, and only the per-partition totals are combined.
    """
    return OrderSpec(column, block_bits=33, totals_bits=31)


def with_group_aggregates(
    df: DataFrame,
    key: str,
    salt_by: str,
    **aggs: tuple[Callable[[Column | str], Column], Column],
) -> DataFrame:
    """Add per-``key`` aggregates to every row, using salting to handle heavily skewed keys.

    Each aggregate is a pair of ``F.sum``, ``F.min`` or ``F.max`` and its argument. A group is split into at most one
    salt bucket per task; only the partial aggregates are merged, and rows are joined back on the salted key.
    ``df`` is read twice.
    """
    salt = F.pmod(F.xxhash64(salt_by), F.lit(task_count(df.sparkSession)))
    salted = df.withColumn("cell", F.struct(key, salt.alias("salt")))
    partial_aggs = salted.groupBy("cell").agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggs.items())
    )
    window = Window.partitionBy(F.col("cell")[key])
    group_aggs = partial_aggs.withColumns(
        {name: agg_fn(name).over(window) for name, (agg_fn, _) in aggs.items()}
    )
    return salted.join(group_aggs, "cell").drop("cell")


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label: str, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for at most ``max_rows`` ids labelled 0 or 1 in ``labels``.

    Other labels are ignored, and conflicting labels resolve to 1. The ids are sampled by hash and broadcast, so no
    text is shuffled.
    """
    valid_labels = labels.select(
        "doc_id", F.col(label).cast("int").alias("label")
    ).filter(F.col("label").isin(0, 1))
    doc_labels = (
        valid_labels.filter(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    candidates = doc_labels.filter(draw("doc_id") * doc_labels.count() < 2 * max_rows)
    sampled_labels = materialize(
        candidates.orderBy(draw("doc_id"), "doc_id").limit(max_rows), "labels"
    )
    return docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
