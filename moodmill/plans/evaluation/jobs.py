"""Compute probabilities, predictions, loss and metrics for logged runs.

An output is *scored* if it has one finite logit per class, and *usable* if it also has a valid ground-truth label.
Duplicate rows count once. Deduplication runs after the logits have been reduced to the few values a job needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodmill.functions.examples import is_valid_label
from moodmill.functions.logits import confidence, has_valid_logits
from moodmill.operators import metrics
from moodmill.operators.ordering import OrderSpec
from moodmill.plans import resolve_output_folder
from moodmill.sources import predictions
from moodmill.sources.tables import read_table

_RUN_KEY = ["run_id"]
_EPOCH_KEY = ["run_id", "epoch_no"]
_BATCH_KEY = ["run_id", "batch_no"]
_OUTPUT_KEY = ["run_id", "batch_no", "pos"]


def class_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert logged logits to class probabilities using a numerically stable softmax."""
    return _deduplicate_outputs(
        metrics.class_probabilities(_read_outputs(spark, data_dir)),
        "prob_0",
        "prob_1",
        "prob_2",
    )


def predict_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted class for each output and whether it is correct."""
    predictions_df = metrics.predict_labels(_read_outputs(spark, data_dir))
    return _deduplicate_outputs(
        predictions_df.withColumn("is_correct", F.col("pred") == F.col("gt")),
        "pred",
        "is_correct",
    )


def write_predictions(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write each run's true and predicted classes to CSV with a sequential index, then read the files back."""
    results_dir = f"{resolve_output_folder(spark, out_dir)}/results"
    order = OrderSpec("batch_no", ("pos",), block_bits=10)
    predictions.write_predictions(
        _read_predictions(spark, data_dir), "run_id", order, results_dir
    )
    return predictions.read_predictions(spark, results_dir, "run_id", "bigint")


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confusion matrix of true versus predicted classes."""
    return metrics.confusion_counts(_read_predictions(spark, data_dir), _RUN_KEY)


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's accuracy and majority-class baseline."""
    predictions_df = metrics.predict_labels(_read_outputs(spark, data_dir))
    masked_df = predictions_df.withColumns(
        {name: F.when(F.col("usable"), F.col(name)) for name in ("gt", "pred")}
    )
    return metrics.accuracy(_deduplicate_outputs(masked_df, "gt", "pred"), _RUN_KEY)


def precision(
    spark: SparkSession, data_dir: str, *, average: str | None = "macro"
) -> DataFrame:
    """Compute precision per run and epoch: averaged, or per class if ``average`` is None."""
    return metrics.precision(
        _read_predictions(spark, data_dir), _EPOCH_KEY, average=average
    )


def recall(
    spark: SparkSession, data_dir: str, *, average: str | None = "macro"
) -> DataFrame:
    """Compute recall per run and epoch: averaged, or per class if ``average`` is None."""
    return metrics.recall(
        _read_predictions(spark, data_dir), _EPOCH_KEY, average=average
    )


def f1(
    spark: SparkSession, data_dir: str, *, average: str | None = "macro"
) -> DataFrame:
    """Compute F1 per run and epoch: averaged, or per class if ``average`` is None."""
    return metrics.f1(_read_predictions(spark, data_dir), _EPOCH_KEY, average=average)


def class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall and F1 for each run."""
    return metrics.class_metrics(_read_predictions(spark, data_dir), _RUN_KEY)


def averaged_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's precision, recall and F1 with macro, weighted and micro averaging."""
    return metrics.averaged_metrics(_read_predictions(spark, data_dir), _RUN_KEY)


def binary_metrics(
    spark: SparkSession, data_dir: str, *, pos_label: int = 1
) -> DataFrame:
    """Compute positive-label metrics for binary runs, rejecting runs with more than two classes."""
    return metrics.binary_metrics(
        _read_predictions(spark, data_dir), _RUN_KEY, pos_label
    )


def batch_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's loss curve as the mean cross-entropy per mini-batch."""
    losses_df = metrics.with_loss(_read_outputs(spark, data_dir).filter("usable"))
    return metrics.batch_loss(_deduplicate_outputs(losses_df, "loss"), _BATCH_KEY)


def batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and macro precision, recall and F1 for each mini-batch."""
    return metrics.batch_metrics(
        _read_predictions(spark, data_dir), _BATCH_KEY, n_usable=F.count("*")
    )


def running_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's cumulative metrics after every mini-batch to show how they converge."""
    return metrics.running_metrics(
        _read_predictions(spark, data_dir), _RUN_KEY, "batch_no"
    )


def epoch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each run by epoch to track its loss. Mini-batches are weighted equally in the mean loss."""
    outputs_df = metrics.with_loss(
        metrics.predict_labels(_read_outputs(spark, data_dir))
    )
    batch_stats_df = (
        _deduplicate_outputs(outputs_df, "epoch_no", "gt", "pred", "loss")
        .groupBy(*_EPOCH_KEY, "batch_no")
        .agg(
            F.count_if(F.col("pred").isNull()).alias("n_unscored"),
            F.count("loss").alias("n_usable"),
            F.count_if(F.col("pred") == F.col("gt")).alias("n_correct"),
            F.avg("loss").alias("mean_loss"),
        )
    )
    epoch_stats_df = batch_stats_df.groupBy(_EPOCH_KEY).agg(
        F.count("*").alias("n_batches"),
        F.sum("n_unscored").alias("n_unscored"),
        F.sum("n_usable").alias("n_usable"),
        F.avg("mean_loss").alias("mean_loss"),
        F.try_divide(F.sum("n_correct"), F.sum("n_usable")).alias("accuracy"),
    )
    return epoch_stats_df.withColumn(
        "previous_loss",
        F.lag("mean_loss").over(Window.partitionBy(_RUN_KEY).orderBy("epoch_no")),
    )


def accuracy_by_confidence(
    spark: SparkSession, data_dir: str, *, bands: int = 10
) -> DataFrame:
    """Measure each run's calibration by comparing accuracy with mean confidence in each confidence band."""
    predictions_df = metrics.predict_labels(
        _read_outputs(spark, data_dir).filter("usable")
    )
    confidence_df = _deduplicate_outputs(
        predictions_df.withColumn("confidence", confidence(F.col("logits"))),
        "gt",
        "pred",
        "confidence",
    )
    return metrics.accuracy_by_confidence(confidence_df, _RUN_KEY, bands)


def _read_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the logged outputs, replacing invalid ``logits`` and ``gt`` values with null."""
    is_scored = has_valid_logits(F.col("logits"))
    is_labelled = is_valid_label(F.col("gt"))
    return read_table(spark, data_dir, "logged_outputs").withColumns(
        {
            "logits": F.when(is_scored, F.col("logits").cast("array<double>")),
            "gt": F.when(is_labelled, F.col("gt")),
            "usable": is_scored & is_labelled,
        }
    )


def _deduplicate_outputs(outputs: DataFrame, *columns: str) -> DataFrame:
    return outputs.select(*_OUTPUT_KEY, *columns).dropDuplicates(_OUTPUT_KEY)


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _deduplicate_outputs(
        metrics.predict_labels(_read_outputs(spark, data_dir).filter("usable")),
        "epoch_no",
        "gt",
        "pred",
    )
