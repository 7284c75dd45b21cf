"""Mixing sources by weights that change as training goes on, in built-in functions only.

A source's *schedule* lists its weight at evenly spaced moments from the start of training (0) to its end (1), with
straight lines in between. The integral of the schedule decides how many words the source supplies. The integral up
to a moment is its demand so far; inverting that gives the *position* at which each of its documents falls due.
Sorting by position interleaves the sources as their schedules say.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.llm.documents import (
    WORD_PATTERN,
    to_keyed_rows,
    let,
    with_global_index,
    row_key,
    text_hash,
    text_or_empty,
)
from moodmill.operators.joins import join_lookup
from moodmill.operators.ordering import OrderSpec, with_ordinal
from moodmill.sources.storage import materialize

# A source's shuffled documents are summed up in 2 ** 16 blocks, and those in 256 groups, so no window holds a source.
_SHUFFLE_ORDER = OrderSpec(
    "draw", ("doc_id", "text_hash"), block_bits=48, totals_bits=8
)


def plan_mix(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Decide how often and when each document is trained on. Only narrow rows are shuffled.

    ``docs`` has a ``source``. ``schedules`` has one row per ``source`` with its ``schedule``, an array of weights
    of 0 or more. The sources share ``budget`` times all words by their integrated weights. None supplies more than
    ``max_epochs`` times its own words; what it cannot supply goes to the others. Documents are taken whole, in an
    order drawn from ``seed``, so a source misses its target by at most half a document.

    Gives one row per input row: ``doc_id``, ``size`` in words, ``source_size``, the source's ``target``, the words
    ``taken``, the ``positions`` of the copies, ``source`` and ``text_hash``. Null is a source like any other.
    Repeated rows each count. Nothing is taken of null and blank texts, nor of a source without a schedule.
    """
    if budget < 0 or max_epochs < 1:
        raise ValueError(
            "the budget must not be negative, and max_epochs must be at least 1"
        )
    words = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("bigint")
    sized = materialize(
        docs.select("doc_id", "source", words.alias("size"), text_hash()), "sizes"
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = with_source_targets(totals, schedules, budget, max_epochs)

    size = F.col("size")
    shuffled = sized.withColumn("draw", F.xxhash64("doc_id", "text_hash", F.lit(seed)))
    queued = with_ordinal(
        shuffled, ["source"], _SHUFFLE_ORDER, "words_before", weight=size
    )
    rows = join_lookup(
        _with_source_key(queued),
        _with_source_key(sources).drop("source"),
        ["key"],
        salt_by="draw",
    )

    # A copy falls due when its source's demand reaches the copy's middle.
    epochs = F.sequence(F.lit(0), F.lit(max_epochs - 1))
    middles = F.transform(
        epochs,
        lambda epoch: epoch * F.col("source_size") + F.col("words_before") + size / 2,
    )
    demanded = F.filter(middles, lambda middle: (middle < F.col("target")) & (size > 0))
    placed = rows.withColumn(
        "positions",
        F.transform(
            demanded, lambda middle: _schedule_quantile(middle / F.col("target"))
        ),
    )
    taken = (size * F.size("positions")).alias("taken")
    return placed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        taken,
        "positions",
        "source",
        "text_hash",
    )


def apply_mix_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """The documents with all their columns, each as often as the plan takes it, range-sorted by position."""
    due = materialize(
        plan.select(row_key("text_hash", "source"), "positions"), "positions"
    )
    rows = to_keyed_rows(docs, "source")
    if not due.groupBy("key").count().filter(F.col("count") > 1).isEmpty():
        rows = rows.dropDuplicates(["key"])
    placed = join_lookup(rows, due, ["key"], salt_by="key").withColumn(
        "position", F.explode("positions")
    )
    return placed.orderBy("position", "key").select("row.*")


def with_source_targets(
    sizes: DataFrame, schedules: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Add to each ``source`` and its ``source_size`` the ``schedule``, its running integral and the ``target``."""
    given = F.when(
        F.size("schedule") > 0, F.col("schedule").cast("array<double>")
    ).otherwise(F.array(F.lit(0.0)))
    refusal = F.raise_error("weights must be finite and not negative")
    checked = F.transform(
        given, lambda own: F.when((own >= 0) & (own < math.inf), own).otherwise(refusal)
    )
    scheduled = (
        _with_source_key(sizes)
        .join(
            _with_source_key(schedules.select("source", "schedule")).drop("source"),
            "key",
            "left",
        )
        .withColumn(
            "schedule",
            F.when(F.size(checked) > 1, checked).otherwise(F.concat(checked, checked)),
        )
        .withColumn("integral", _cumulative_integral(F.col("schedule")))
    )
    sources = materialize(scheduled.drop("key"), "sources")
    weight = F.element_at("integral", -1)
    supply = F.col("source_size") * float(max_epochs)

    # Raise the words per unit of weight until no further source runs out. It takes a few small aggregations.
    level, n_exhausted = 0.0, -1
    while True:
        exhausted = weight * level >= supply
        n_now, wanted, supplied, open_weight = sources.agg(
            F.count_if(exhausted),
            F.sum("source_size") * float(budget),
            F.sum(F.when(exhausted, supply).otherwise(0.0)),
            F.sum(F.when(~exhausted, weight)),
        ).first()
        if n_now <= n_exhausted or not open_weight:
            return sources.withColumn("target", F.least(weight * level, supply))
        level = (wanted - supplied) / open_weight
        n_exhausted = n_now


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Hand out ``schedules`` in turn to the sources, taken in the order of their names with null last."""
    turn = with_global_index(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "ordinal"
    )
    choices = F.array(
        *(F.lit([float(weight) for weight in schedule]) for schedule in schedules)
    )
    return turn.select(
        "source",
        choices[(F.col("ordinal") % len(schedules)).cast("int")].alias("schedule"),
    )


def _with_source_key(rows: DataFrame) -> DataFrame:
    """A join key under which the null source equals itself."""
    return rows.withColumn("key", F.struct("source"))


def _cumulative_integral(schedule: Column) -> Column:
    """The area under a schedule from the start to each of its moments."""
    n_spans = F.size(schedule) - 1

    def extend(areas: Column, at: Column) -> Column:
        return F.array_append(
            areas,
            F.element_at(areas, -1) + (schedule[at - 1] + schedule[at]) / (2 * n_spans),
        )

    return F.aggregate(
        F.sequence(F.lit(1), n_spans), F.lit([0.0]).cast("array<double>"), extend
    )


def _schedule_quantile(share: Column) -> Column:
    """When a source's demand reaches ``share`` of its target, for a share above 0 and below 1.

    The weight is linear within a span, so the demand is quadratic. This form of the root also holds for a flat span.
    """
    schedule = F.col("schedule")
    integral = F.col("integral")
    n_spans = F.size("schedule") - 1
    area = share * F.element_at(integral, -1)

    def within(span: Column) -> Column:
        first = schedule[span]
        rise = schedule[span + 1] - schedule[span]
        rest = (area - integral[span]) * n_spans
        return (
            span
            + 2
            * rest
            / (first + F.sqrt(F.greatest(first * first + 2 * rise * rest, F.lit(0.0))))
        ) / n_spans

    return let(F.size(F.filter(integral, lambda reached: reached < area)) - 1, within)
