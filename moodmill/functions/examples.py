"""Dataset splits, topic naming and validity checks for training and evaluation examples."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

SPLITS = ("train", "val", "test")

# Label ids: 0 = negative, 1 = neutral, 2 = positive.
NUM_LABELS = 3


def require_split(split: str) -> str:
    if split not in SPLITS:
        raise ValueError(
            f"unknown split {split!r}; expected one of {', '.join(SPLITS)}"
        )
    return split


def is_known_split() -> Column:
    """Check whether ``split`` exactly matches one of :data:`SPLITS`. A null split yields null."""
    return F.col("split").isin(*SPLITS)


def topic_name(split: str = "split") -> Column:
    """Build the topic name for a dataset split: ``<dataset>_<split>``."""
    return F.concat("dataset", F.lit("_"), split)


def is_topic_in_splits(*splits: str) -> Column:
    """Check whether ``topic`` belongs to one of the given splits."""
    return reduce(
        or_, (F.col("topic").endswith(f"_{require_split(split)}") for split in splits)
    )


def topic_dataset(split: str) -> Column:
    """Extract the dataset name from a ``topic`` that ends in ``_<split>``."""
    return F.left("topic", F.length("topic") - (len(split) + 1))


def is_valid_label(label_id: Column, num_labels: int = NUM_LABELS) -> Column:
    return label_id.between(0, num_labels - 1)


def is_usable(
    sentence: Column, label_id: Column, num_labels: int = NUM_LABELS
) -> Column:
    """Check whether an example is usable for training: it has a non-null (possibly empty) sentence and valid label."""
    return sentence.isNotNull() & is_valid_label(label_id, num_labels)
