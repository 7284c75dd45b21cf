"""Row numbering, running aggregates and top-k per group for heavily skewed data.

A window partitioned by the group key would process the largest group in a single task. Instead, the ordering
column is bucketed into blocks of consecutive values, and each window spans only one block. The aggregate of
all preceding blocks is computed recursively from the block totals and prepended to the block as an offset row.
Blocks depend only on the values, so no sampling, collect or join is needed, and results are deterministic
across task retries.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodmill.execution import task_count
from moodmill.sources.storage import materialize

# Largest rank limit for which Spark applies a rank filter before the shuffle (window group limit).
MAX_PRUNED_RANK = 1000

_TOP_K_SALT_BUCKETS = 256
_RANGE_CHUNK_SIZE = 1 << 16


@dataclass(frozen=True)
class OrderSpec:
    """A total ordering within a group: by the integer column ``position``, with ``ties`` as tie-breakers.

    A block spans ``2 ** block_bits`` positions; use fewer bits when many rows share a position.
    ``position_bits`` is the bit width of the positions; a smaller width needs fewer aggregation levels.
    A window over block totals spans ``2 ** totals_bits`` blocks.
    """

    position: str
    ties: tuple[str, ...] = ()
    block_bits: int = 14
    position_bits: int = 64
    totals_bits: int = 25


def with_ordinal(
    df: DataFrame,
    keys: Sequence[str],
    order: OrderSpec,
    output_col: str = "ordinal",
    *,
    weight: Column | None = None,
    total: str | None = None,
) -> DataFrame:
    """Add a consecutive, zero-based row number within each group.

    If ``weight`` is given, each row reserves that many ordinals and is assigned the first. ``total`` names an
    optional output column for the total number of ordinals in the group.
    """
    weighted_df = df.withColumn(
        output_col, (F.lit(1) if weight is None else weight).cast("bigint")
    )
    numbered_df = _running_aggregate(
        weighted_df, keys, order, [output_col], F.sum, inclusive=False, total=total
    )
    return numbered_df.withColumn(output_col, F.coalesce(output_col, F.lit(0)))


def with_running_sums(
    df: DataFrame, keys: Sequence[str], order: OrderSpec, columns: Sequence[str]
) -> DataFrame:
    """Replace each of ``columns`` with its cumulative sum within the group, including the current row."""
    return _running_aggregate(df, keys, order, columns, F.sum, inclusive=True)


def with_previous_max(
    df: DataFrame, keys: Sequence[str], order: OrderSpec, output_col: str, value: Column
) -> DataFrame:
    """Add the max ``value`` of the group's preceding rows, or null if none. Equals ``lag`` for increasing values."""
    return _running_aggregate(
        df.withColumn(output_col, value),
        keys,
        order,
        [output_col],
        F.max,
        inclusive=False,
    )


def _running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: OrderSpec,
    columns: Sequence[str],
    agg_func: Callable[[str], Column],
    *,
    inclusive: bool,
    total: str | None = None,
) -> DataFrame:
    """Replace ``columns`` with their running aggregates; ``total`` holds the first column's group aggregate."""
    frame = (Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    if order.position_bits <= order.block_bits:
        # Base case: only reached for the top-level block totals.
        group_window = Window.partitionBy(*keys).orderBy(order.position, *order.ties)
        agg_exprs = {
            name: agg_func(name).over(group_window.rowsBetween(*frame))
            for name in columns
        }
        if total:
            full_window = group_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
            agg_exprs[total] = agg_func(columns[0]).over(full_window)
        return df.withColumns(agg_exprs)

    block_col = f"_block_of_{order.position}"
    bucketed_df = df.withColumns(
        {block_col: F.shiftright(order.position, order.block_bits), "_own": F.lit(True)}
    )
    totals_df = bucketed_df.groupBy(*keys, block_col).agg(
        *(agg_func(name).alias(name) for name in columns)
    )
    block_order = OrderSpec(
        block_col,
        (),
        order.totals_bits,
        order.position_bits - order.block_bits,
        order.totals_bits,
    )
    offsets_df = _running_aggregate(
        totals_df, keys, block_order, columns, agg_func, inclusive=False, total=total
    )

    # Offset rows have a null `_own`, so they sort first within their block.
    window = (
        Window.partitionBy(*keys, block_col)
        .orderBy("_own", order.position, *order.ties)
        .rowsBetween(*frame)
    )
    agg_exprs = {name: agg_func(name).over(window) for name in columns}
    if total:
        agg_exprs[total] = F.max(total).over(window)
    combined_df = bucketed_df.unionByName(offsets_df, allowMissingColumns=True)
    return combined_df.withColumns(agg_exprs).filter("_own").drop(block_col, "_own")


def ntile_expr(df: DataFrame, order_by: Sequence[str], n_buckets: int) -> Column:
    """Return an expression that assigns row i (zero-based) of n to bucket ``n_buckets * i // n``.

    Only the ``order_by`` columns are sorted, to find the bucket boundaries. They may be of any type and must
    define a total ordering. The full rows are not shuffled, so each bucket stays spread across all partitions.
    """
    sorted_df = df.select(*order_by).orderBy(*order_by)
    id_exprs = {"_task": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
    keys_df = materialize(sorted_df.withColumns(id_exprs), "keys")

    # Ids are consecutive within each sorted partition, so its first id and row count are enough to locate a row.
    partition_stats = sorted(
        keys_df.groupBy("_task").agg(F.min("_id"), F.count("*")).collect()
    )
    offsets = list(accumulate((size for _, _, size in partition_stats), initial=0))
    n_rows, boundary_ids = offsets[-1], []
    for bucket in range(1, n_buckets):
        if (ordinal := (bucket * n_rows + n_buckets - 1) // n_buckets) < n_rows:
            partition_index = bisect_right(offsets, ordinal) - 1
            boundary_ids.append(
                partition_stats[partition_index][1] + ordinal - offsets[partition_index]
            )

    rows_by_id = {
        row["_id"]: row
        for row in keys_df.filter(F.col("_id").isin(boundary_ids)).collect()
    }
    bounds = (
        F.struct(*(F.lit(rows_by_id[row_id][name]).alias(name) for name in order_by))
        for row_id in boundary_ids
    )
    sort_key = F.struct(*order_by)
    return sum(((sort_key >= bound).cast("int") for bound in bounds), F.lit(0))


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    limit: int,
    *,
    identity: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``limit`` rows per group, ranked from 1 in ``place``. ``order_by`` must have no ties.

    Each task keeps only its local top rows, which are reduced further in salted groups before each group is
    ranked in a single task. Rows with equal ``identity`` columns are duplicates and count once. They are
    deduplicated after the salted pass to avoid shuffling the full table.
    """
    salted_window = Window.partitionBy(*keys, "_salt").orderBy(*order_by)
    candidates_df = (
        df.withColumn("_salt", F.spark_partition_id() % _TOP_K_SALT_BUCKETS)
        .withColumn("place", F.dense_rank().over(salted_window))
        .filter(F.col("place") <= limit)
    )
    if identity:
        deduped_df = candidates_df.dropDuplicates([*identity, "_salt"])
        candidates_df = deduped_df.repartition(*keys).dropDuplicates(list(identity))
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return (
        candidates_df.withColumn("place", F.row_number().over(window))
        .filter(F.col("place") <= limit)
        .drop("_salt")
    )


def explode_range(
    df: DataFrame, output_col: str, start: Column, end: Column, keys: Sequence[str]
) -> DataFrame:
    """Explode each row into one row per integer from ``start`` to ``end`` inclusive; empty ranges yield no rows.

    Long ranges are split into chunks and repartitioned by ``keys`` and chunk start to spread the work.
    """
    ranges_df = df.withColumns(
        {"_first": start.cast("bigint"), "_last": end.cast("bigint")}
    )
    chunks_df = (
        ranges_df.filter(F.col("_first") <= F.col("_last"))
        .withColumn(
            "_first", F.explode(F.sequence("_first", "_last", F.lit(_RANGE_CHUNK_SIZE)))
        )
        .repartition(task_count(df.sparkSession), *keys, "_first")
    )
    chunk_end = F.least("_last", F.col("_first") + (_RANGE_CHUNK_SIZE - 1))
    return chunks_df.withColumn(
        output_col, F.explode(F.sequence("_first", chunk_end))
    ).drop("_first", "_last")
