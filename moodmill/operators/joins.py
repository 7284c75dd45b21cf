"""Lookup joins and upserts for tables with one row per key, such as per topic or dataset."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.sources.storage import materialize

# Lookup rows hold a key and a few numeric columns, so this limits a broadcast to tens of megabytes.
MAX_BROADCAST_ROWS = 500_000

# Target number of rows per salt bucket for each join key.
ROWS_PER_SALT = 250_000

_MAX_SALTED_KEYS = 100_000
_STREAM_SALT_BUCKETS = 16


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    salt_by: str,
    n_lookup_rows: int | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup``, handling skewed join keys in ``rows``.

    Uses a broadcast join if the lookup row count is small, and a salted sort-merge join otherwise. Rows with a
    skewed key are salted by hashing ``salt_by``, and the matching lookup row is replicated once per salt. If
    ``rows`` is streaming, skew cannot be measured, so every key gets a fixed number of salts. Either side may
    be scanned twice. Pass ``n_lookup_rows``, if cheaply available, to skip counting the lookup table.
    """
    keys = list(keys)
    if (
        lookup.count() if n_lookup_rows is None else n_lookup_rows
    ) <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup), keys, how)
    if rows.isStreaming:
        rows, lookup = (
            df.withColumn("_salts", F.lit(_STREAM_SALT_BUCKETS))
            for df in (rows, lookup)
        )
    else:
        skewed_keys = F.broadcast(_find_skewed_keys(rows, keys))
        rows, lookup = (
            df.join(skewed_keys, keys, "left").fillna({"_salts": 1})
            for df in (rows, lookup)
        )
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(salt_by), "_salts")).drop(
        "_salts"
    )
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    ).drop("_salts")
    return salted.join(replicated_lookup.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def _find_skewed_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    salts = rows.groupBy(*keys).agg(
        F.ceil(F.count("*") / ROWS_PER_SALT).alias("_salts")
    )
    return materialize(
        salts.filter(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"))
        .limit(_MAX_SALTED_KEYS),
        "heavy",
    )


def upsert(
    target: DataFrame | None, changed: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``target`` with the ``changed`` rows upserted, replacing existing rows that match on ``keys``."""
    return (
        changed
        if target is None
        else target.join(changed, list(keys), "left_anti").unionByName(changed)
    )
