"""Classification metrics as expressions over per-class counts."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property, reduce
from operator import add
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodmill.functions.examples import NUM_LABELS

METRICS = ("precision", "recall", "f1")
AVERAGES = ("macro", "weighted", "micro")


class ClassCounts(NamedTuple):
    """Support, prediction and true positive counts for one class. Its metrics treat 0/0 as 0."""

    support: Column
    n_predicted: Column
    n_correct: Column

    @property
    def occurs(self) -> Column:
        return self.support + self.n_predicted > 0

    def ratio(self, metric: str) -> Column:
        if metric == "precision":
            return _safe_divide(self.n_correct, self.n_predicted)
        if metric == "recall":
            return _safe_divide(self.n_correct, self.support)
        if metric == "f1":
            return _safe_divide(2 * self.n_correct, self.support + self.n_predicted)
        raise ValueError(
            f"unknown metric {metric!r}; expected one of {', '.join(METRICS)}"
        )


class MulticlassCounts:
    """The :class:`ClassCounts` of all classes as columns of one row: ``support_0``, ``n_predicted_0`` and so on.

    The counts come from a single aggregation and are additive across batches and triggers. Every metric can be
    derived from them without another shuffle.
    """

    def __init__(self, num_labels: int = NUM_LABELS):
        self._names = [
            [f"{field}_{k}" for field in ClassCounts._fields] for k in range(num_labels)
        ]
        self.names = [name for names in self._names for name in names]

    def aggregates(self) -> list[Column]:
        """Build per-class counts from ``gt`` and ``pred``. Nulls are ignored; an out-of-range label fails the job."""
        max_label = len(self._names) - 1
        error_message = f"a class lies outside 0 to {max_label}; pass num_labels"
        gt = F.expr(
            f"IF(least(gt, pred) < 0 OR greatest(gt, pred) > {max_label}, raise_error('{error_message}'), gt)"
        )
        counts = []
        for k, names in enumerate(self._names):
            is_actual = gt == k
            is_predicted = F.col("pred") == k
            conditions = (is_actual, is_predicted, is_actual & is_predicted)
            counts += [
                F.count_if(condition).alias(name)
                for condition, name in zip(conditions, names)
            ]
        return counts

    @cached_property
    def classes(self) -> list[ClassCounts]:
        return [ClassCounts(*map(F.col, names)) for names in self._names]

    @cached_property
    def pooled(self) -> ClassCounts:
        """The counts summed over all classes."""
        return ClassCounts(*map(_sum_columns, zip(*self.classes)))

    @property
    def size(self) -> Column:
        return self.pooled.support

    @property
    def accuracy(self) -> Column:
        """The fraction of correct predictions, or null if no rows were counted."""
        return F.try_divide(self.pooled.n_correct, self.size)

    @property
    def majority_share(self) -> Column:
        """The baseline accuracy of always predicting the majority class."""
        return F.try_divide(
            F.greatest(*(counts.support for counts in self.classes)), self.size
        )

    @cached_property
    def n_classes(self) -> Column:
        """The number of classes present in the ground truth or the predictions."""
        return _sum_columns(counts.occurs.cast("int") for counts in self.classes)

    def average(
        self, metric: str, average: str = "macro", pos_label: int = 1
    ) -> Column:
        """Average one of :data:`METRICS` across classes.

        ``macro`` is the unweighted mean over the classes present, ``weighted`` is the support-weighted mean, and
        ``micro`` is computed from the pooled counts. ``binary`` is the metric for class ``pos_label``, or null
        if more than two classes are present.
        """
        if average == "macro":
            return F.try_divide(
                _sum_columns(counts.ratio(metric) for counts in self.classes),
                self.n_classes,
            )
        if average == "weighted":
            weighted = (
                counts.ratio(metric) * counts.support for counts in self.classes
            )
            return F.try_divide(_sum_columns(weighted), self.size)
        if average == "micro":
            return self.pooled.ratio(metric)
        if average == "binary":
            return F.when(self.n_classes <= 2, self.classes[pos_label].ratio(metric))
        raise ValueError(
            f"unknown average {average!r}; expected binary or one of {', '.join(AVERAGES)}"
        )


def _sum_columns(columns: Iterable[Column]) -> Column:
    return reduce(add, columns)


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
