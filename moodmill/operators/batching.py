"""From labelled records to mini-batches, and back."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.functions.examples import (
    NUM_LABELS,
    is_known_split,
    is_usable,
    topic_name,
)
from moodmill.operators.ordering import OrderSpec, with_ordinal

BATCH_SIZE = 4
SEED = 42

# Train keeps the order in which it was loaded.
SHUFFLED_SPLITS = ("val", "test")

# A group in random order is spread over 2 ** 14 blocks, by the leading bits of its rows' draws.
_SHUFFLE_BITS = 14

RECORD_ORDER = OrderSpec("record_id")

# Each field of an example, and the array of a mini-batch that holds it.
BATCH_ARRAYS = {"sentence": "sentences", "label": "labels", "label_id": "label_ids"}

# Label names decide nothing, so training and evaluation leave them behind.
TRAINING_ARRAYS = {"sentence": "sentences", "label_id": "label_ids"}


def project_examples(feedback: DataFrame) -> DataFrame:
    """Name the label columns of loaded feedback as every other step expects them."""
    return feedback.withColumnsRenamed(
        {"sentiment": "label", "encoded_sentiment": "label_id"}
    )


def filter_with_sentence(examples: DataFrame) -> DataFrame:
    """The examples that can be scored, whatever their labels."""
    return examples.filter(F.col("sentence").isNotNull())


def filter_usable_examples(
    examples: DataFrame, num_labels: int = NUM_LABELS
) -> DataFrame:
    """The examples that a model can learn from or be judged on, with their true class as ``gt``."""
    usable = is_usable(F.col("sentence"), F.col("label_id"), num_labels)
    return examples.filter(usable).withColumnRenamed("label_id", "gt")


def route_splits(records: DataFrame) -> DataFrame:
    """Add ``accepted``, whether the split is known, and the ``topic`` of the accepted records."""
    accepted = is_known_split().eqNullSafe(True)
    return records.withColumns(
        {"accepted": accepted, "topic": F.when(accepted, topic_name())}
    )


def route_accepted_records(records: DataFrame) -> DataFrame:
    """Only the records of known splits, with their ``topic``."""
    return records.filter(is_known_split()).withColumn("topic", topic_name())


def deterministic_random(identity: Sequence[str], seed: int = SEED) -> Column:
    """A pseudo-random 64-bit number per row. Unlike ``rand`` it depends on no partitioning or retry."""
    return F.xxhash64(F.lit(seed), *identity)


def shuffle_examples(
    examples: DataFrame,
    keys: Sequence[str],
    load_order: OrderSpec = RECORD_ORDER,
    *,
    seed: int = SEED,
    splits: Sequence[str] = SHUFFLED_SPLITS,
) -> DataFrame:
    """Add each example's ``ordinal`` in its group: random in ``splits``, by ``load_order`` in the others."""
    identity = (load_order.position, *load_order.ties)
    drawn = examples.withColumn(
        "_draw",
        F.when(F.col("split").isin(*splits), deterministic_random(identity, seed)),
    )
    leading_bits = F.shiftright("_draw", 64 - _SHUFFLE_BITS - load_order.block_bits)
    placed = drawn.withColumn(
        "_position", F.coalesce(leading_bits, load_order.position)
    )
    order = OrderSpec("_position", ("_draw", *identity), load_order.block_bits)
    return with_ordinal(placed, keys, order).drop("_position", "_draw")


def with_random_ordinal(
    examples: DataFrame, keys: Sequence[str], identity: Sequence[str], seed: int = SEED
) -> DataFrame:
    """The ``ordinal`` that :func:`shuffle_examples` gives a shuffled split, at the cost of one shuffle less."""
    drawn = examples.withColumn("_draw", deterministic_random(identity, seed))
    return with_ordinal(
        drawn, keys, OrderSpec("_draw", tuple(identity), block_bits=64 - _SHUFFLE_BITS)
    ).drop("_draw")


def assign_batches(numbered: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Turn each example's ``ordinal`` into a ``batch_id`` and a ``pos``. Only a last batch can be short."""
    if batch_size < 1:
        raise ValueError(f"batch_size must be at least 1, not {batch_size}")
    batch_id = F.expr(f"ordinal div {batch_size:d}")
    return numbered.withColumns(
        {"batch_id": batch_id, "pos": (F.col("ordinal") % batch_size).cast("int")}
    )


def collate_batches(
    assigned: DataFrame, keys: Sequence[str], arrays: Mapping[str, str] = BATCH_ARRAYS
) -> DataFrame:
    """One row per group and ``batch_id``, with an array per field of its examples, in ``pos`` order.

    The examples are gathered as structs. Gathering each field alone would drop its nulls and misalign it.
    """
    members = F.sort_array(F.collect_list(F.struct("pos", *arrays))).alias("members")
    fields = (F.col(f"members.{field}").alias(array) for field, array in arrays.items())
    return (
        assigned.groupBy(*keys, "batch_id")
        .agg(members)
        .select(*keys, "batch_id", *fields)
    )


def unbatch(
    batches: DataFrame, keys: Sequence[str], arrays: Mapping[str, str] = BATCH_ARRAYS
) -> DataFrame:
    """One row per example: the batch's ``keys``, ``pos`` and the fields. Null arrays give no row."""
    zipped = F.arrays_zip(*arrays.values())
    fields = (F.col(f"example.{array}").alias(field) for field, array in arrays.items())
    return batches.select(*keys, F.posexplode(zipped).alias("pos", "example")).select(
        *keys, "pos", *fields
    )


def repeat_for_epochs(batches: DataFrame, epochs: Column) -> DataFrame:
    """Repeat a run's batches once per epoch, adding ``epoch_no`` and a ``step_no`` that runs through them all.

    ``batches`` has each batch's ``batch_no`` from 0 and its run's ``n_batches``.
    """
    replayed = batches.filter(epochs > 0).withColumn(
        "epoch_no", F.explode(F.sequence(F.lit(0), epochs - 1))
    )
    return replayed.withColumn(
        "step_no", F.col("epoch_no") * F.col("n_batches") + F.col("batch_no")
    )
