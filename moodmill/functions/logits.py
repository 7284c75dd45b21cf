"""Probabilities, predictions and loss from an ``array<double>`` of logits.

Expressions are unrolled per class because Spark generates code for plain arithmetic but interprets
higher-order array functions. The maximum logit is subtracted before exponentiation to prevent overflow.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add, and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodmill.functions.examples import NUM_LABELS


def has_valid_logits(logits: Column, num_labels: int = NUM_LABELS) -> Column:
    """Check for exactly one finite logit per class. Spark orders NaN above infinity, so NaN is also rejected."""
    finite_checks = (F.abs(F.get(logits, k)) < math.inf for k in range(num_labels))
    return reduce(and_, finite_checks, F.array_size(logits) == num_labels)


def argmax(scores: Column) -> Column:
    """Return the index of the highest score, breaking ties by lowest index."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def softmax(logits: Column, num_labels: int = NUM_LABELS) -> list[Column]:
    """Return the probability of each class."""
    exp_logits = _shifted_exp(logits, num_labels)
    total = reduce(add, exp_logits)
    return [exp_logit / total for exp_logit in exp_logits]


def confidence(logits: Column, num_labels: int = NUM_LABELS) -> Column:
    """Return the probability of the predicted class."""
    return 1 / reduce(add, _shifted_exp(logits, num_labels))


def margin(logits: Column, true_label: Column) -> Column:
    """Return the predicted class's logit minus the true class's logit."""
    return F.array_max(logits) - F.get(logits, true_label)


def cross_entropy(
    logits: Column, true_label: Column, num_labels: int = NUM_LABELS
) -> Column:
    """Return the negative natural log of the true class's probability."""
    return F.log(reduce(add, _shifted_exp(logits, num_labels))) + margin(
        logits, true_label
    )


def per_class_columns(
    prefix: str, values: Column | list[Column], num_labels: int = NUM_LABELS
) -> list[Column]:
    """Return one column per class, named ``<prefix>_0`` and so on."""
    return [values[k].alias(f"{prefix}_{k}") for k in range(num_labels)]


def _shifted_exp(logits: Column, num_labels: int) -> list[Column]:
    size_error = F.raise_error(
        f"the logits are not those of {num_labels} classes; pass the model's num_labels"
    )
    max_logit = F.when(F.array_size(logits) != num_labels, size_error).otherwise(
        F.array_max(logits)
    )
    return [F.exp(F.get(logits, k) - max_logit) for k in range(num_labels)]
