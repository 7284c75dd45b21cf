"""Convert logits to predictions and compute classification metrics.

Metric functions expect one row per example with ground truth ``gt`` and prediction ``pred``, and group by ``keys``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.functions.examples import NUM_LABELS
from moodmill.functions.logits import argmax, cross_entropy, per_class_columns, softmax
from moodmill.functions.tally import AVERAGES, METRICS, ClassCounts, MulticlassCounts
from moodmill.operators.ordering import OrderSpec, with_running_sums

SUMMARY_METRICS = ("accuracy", *(f"macro_{metric}" for metric in METRICS))


def class_probabilities(scored: DataFrame, num_labels: int = NUM_LABELS) -> DataFrame:
    """Add the softmax of ``logits`` as one column per class: ``prob_0``, ``prob_1``, etc."""
    return scored.select(
        "*",
        *per_class_columns("prob", softmax(F.col("logits"), num_labels), num_labels),
    )


def predict_labels(scored: DataFrame) -> DataFrame:
    """Add ``pred``, the argmax of ``logits``. Ties resolve to the lowest class id."""
    return scored.withColumn("pred", argmax(F.col("logits")))


def with_loss(scored: DataFrame, num_labels: int = NUM_LABELS) -> DataFrame:
    """Add ``loss``, the cross-entropy of ``logits`` against ``gt``."""
    return scored.withColumn(
        "loss", cross_entropy(F.col("logits"), F.col("gt"), num_labels)
    )


def batch_loss(losses: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate the output of :func:`with_loss` into ``n_usable`` and ``mean_loss`` per group."""
    return losses.groupBy(*keys).agg(
        F.count("loss").alias("n_usable"), F.avg("loss").alias("mean_loss")
    )


def confusion_counts(
    predictions: DataFrame, keys: Sequence[str], num_labels: int = NUM_LABELS
) -> DataFrame:
    """Return one row per cell of each group's confusion matrix, including zero counts."""
    cells = [(gt, pred) for gt in range(num_labels) for pred in range(num_labels)]
    counts = [F.expr(f"count_if(gt = {gt} AND pred = {pred})") for gt, pred in cells]
    return (
        predictions.groupBy(*keys)
        .agg(F.array(*counts).alias("cells"))
        .select(*keys, F.posexplode("cells").alias("cell", "n_outputs"))
        .selectExpr(
            *keys,
            f"int(cell div {num_labels}) AS gt",
            f"cell % {num_labels} AS pred",
            "n_outputs",
        )
    )


def accuracy(
    predictions: DataFrame, keys: Sequence[str] = (), num_labels: int = NUM_LABELS
) -> DataFrame:
    """Compute ``accuracy`` and the ``majority_share`` baseline. Rows without ``gt`` and ``pred`` count as skipped."""
    counts = MulticlassCounts(num_labels)
    return _aggregate_counts(
        predictions, keys, counts, F.count("*").alias("n_rows")
    ).select(
        *keys,
        counts.size.alias("n_usable"),
        (F.col("n_rows") - counts.size).alias("n_skipped"),
        counts.accuracy.alias("accuracy"),
        counts.majority_share.alias("majority_share"),
    )


def precision(predictions: DataFrame, keys: Sequence[str] = (), **options) -> DataFrame:
    """Compute precision, TP / (TP + FP). See :func:`single_metric` for options."""
    return single_metric(predictions, "precision", keys, **options)


def recall(predictions: DataFrame, keys: Sequence[str] = (), **options) -> DataFrame:
    """Compute recall, TP / (TP + FN). See :func:`single_metric` for options."""
    return single_metric(predictions, "recall", keys, **options)


def f1(predictions: DataFrame, keys: Sequence[str] = (), **options) -> DataFrame:
    """Compute F1, the harmonic mean of precision and recall. See :func:`single_metric` for options."""
    return single_metric(predictions, "f1", keys, **options)


def single_metric(
    predictions: DataFrame,
    metric: str,
    keys: Sequence[str] = (),
    *,
    average: str | None = "macro",
    pos_label: int = 1,
    num_labels: int = NUM_LABELS,
) -> DataFrame:
    """Compute one metric per group using :meth:`MulticlassCounts.average`, or per class if ``average`` is None."""
    if average is None:
        per_class = class_metrics(predictions, keys, num_labels)
        return per_class.select(
            *keys, "label_id", F.col(f"class_{metric}").alias(metric)
        )
    counts = MulticlassCounts(num_labels)
    value = counts.average(metric, average, pos_label)
    return _aggregate_counts(predictions, keys, counts).select(
        *keys, value.alias(metric)
    )


def class_counts(
    predictions: DataFrame, keys: Sequence[str], num_labels: int = NUM_LABELS
) -> DataFrame:
    """Compute ``support``, ``n_predicted`` and ``n_correct`` for each class present in ``gt`` or ``pred``."""
    counts = MulticlassCounts(num_labels)
    class_structs = (
        F.struct(*map(Column.alias, per_class, per_class._fields))
        for per_class in counts.classes
    )
    return (
        _aggregate_counts(predictions, keys, counts)
        .select(
            *keys, F.posexplode(F.array(*class_structs)).alias("label_id", "counts")
        )
        .select(*keys, "label_id", "counts.*")
        .filter(_class_count_columns().occurs)
    )


def with_class_ratios(counts: DataFrame) -> DataFrame:
    """Add ``class_precision``, ``class_recall`` and ``class_f1`` to the output of :func:`class_counts`."""
    return counts.withColumns(
        {f"class_{metric}": _class_count_columns().ratio(metric) for metric in METRICS}
    )


def class_metrics(
    predictions: DataFrame, keys: Sequence[str] = (), num_labels: int = NUM_LABELS
) -> DataFrame:
    """Compute counts, precision, recall and F1 for each class present in ``gt`` or ``pred``."""
    return with_class_ratios(class_counts(predictions, keys, num_labels))


def averaged_metrics(
    predictions: DataFrame, keys: Sequence[str] = (), num_labels: int = NUM_LABELS
) -> DataFrame:
    """Compute precision, recall and F1, with one row per group and ``averaging`` method (macro, weighted, micro)."""
    counts = MulticlassCounts(num_labels)
    metric_structs = (
        F.struct(
            F.lit(average).alias("averaging"),
            *(
                counts.average(metric, average).alias(f"avg_{metric}")
                for metric in METRICS
            ),
        )
        for average in AVERAGES
    )
    return _aggregate_counts(predictions, keys, counts).select(
        *keys, F.inline(F.array(*metric_structs))
    )


def binary_metrics(
    predictions: DataFrame,
    keys: Sequence[str] = (),
    pos_label: int = 1,
    num_labels: int = NUM_LABELS,
) -> DataFrame:
    """Compute metrics for ``pos_label``. Groups with more than two classes are flagged ``refused`` and get nulls."""
    counts = MulticlassCounts(num_labels)
    return _aggregate_counts(predictions, keys, counts).select(
        *keys,
        counts.n_classes.alias("n_classes"),
        (counts.n_classes > 2).alias("refused"),
        *(
            counts.average(metric, "binary", pos_label).alias(f"binary_{metric}")
            for metric in METRICS
        ),
    )


def batch_metrics(
    predictions: DataFrame,
    keys: Sequence[str] = (),
    num_labels: int = NUM_LABELS,
    **extra_aggs: Column,
) -> DataFrame:
    """Compute accuracy and macro precision, recall and F1 per group, such as a mini-batch, topic or run.

    ``extra_aggs`` are computed in the same pass and precede the metric columns in the output.
    """
    counts = MulticlassCounts(num_labels)
    aggregated = _aggregate_counts(
        predictions,
        keys,
        counts,
        *(agg.alias(name) for name, agg in extra_aggs.items()),
    )
    return aggregated.select(*keys, *extra_aggs, *_summary_columns(counts))


def running_metrics(
    predictions: DataFrame, keys: Sequence[str], step: str, num_labels: int = NUM_LABELS
) -> DataFrame:
    """Compute cumulative :func:`batch_metrics` per group, up to and including each value of the ``step`` column."""
    counts = MulticlassCounts(num_labels)
    cumulative = with_running_sums(
        _aggregate_counts(predictions, [*keys, step], counts),
        keys,
        OrderSpec(step),
        counts.names,
    )
    return cumulative.select(
        *keys, step, counts.size.alias("n_so_far"), *_summary_columns(counts)
    )


def accuracy_by_confidence(
    predictions: DataFrame, keys: Sequence[str] = (), n_bins: int = 10
) -> DataFrame:
    """Compute accuracy and mean confidence for equal-width bins of the ``confidence`` column."""
    bin_index = F.least(F.floor(n_bins * F.col("confidence")), F.lit(n_bins - 1)).cast(
        "int"
    )
    return predictions.groupBy(*keys, bin_index.alias("band")).agg(
        F.count("*").alias("n_outputs"),
        F.avg("confidence").alias("mean_confidence"),
        accuracy_agg().alias("accuracy"),
    )


def accuracy_agg() -> Column:
    """Return an aggregate expression for the fraction of rows where ``pred`` equals ``gt``."""
    return F.avg((F.col("pred") == F.col("gt")).cast("double"))


def _aggregate_counts(
    predictions: DataFrame,
    keys: Sequence[str],
    counts: MulticlassCounts,
    *extra_aggs: Column,
) -> DataFrame:
    return predictions.groupBy(*keys).agg(*counts.aggregates(), *extra_aggs)


def _class_count_columns() -> ClassCounts:
    return ClassCounts(*map(F.col, ClassCounts._fields))


def _summary_columns(counts: MulticlassCounts) -> list[Column]:
    values = (counts.accuracy, *(counts.average(metric) for metric in METRICS))
    return [value.alias(name) for value, name in zip(values, SUMMARY_METRICS)]
