"""Monitoring tables that are updated incrementally on each trigger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions.tally import ClassCounts
from moodmill.models.classifier import Classifier
from moodmill.operators.joins import join_lookup, upsert
from moodmill.operators.messages import PARTITION_KEY
from moodmill.operators.metrics import class_counts, with_class_ratios
from moodmill.operators.offsets import (
    RANGES_SCHEMA,
    merge_offset_ranges,
    get_contiguous_offsets,
)
from moodmill.operators.scoring import score_deliveries
from moodmill.streaming.consumer import DeduplicatingConsumer
from moodmill.streaming.job import PendingCommit, StreamJob

PREDICTIONS_SCHEMA = (
    "topic string, partition_no int, msg_offset bigint, pos int, gt int, pred int"
)
METRICS_SCHEMA = (
    "topic string, label_id int, support bigint, n_predicted bigint, n_correct bigint, "
    "class_precision double, class_recall double, class_f1 double"
)
PROGRESS_SCHEMA = (
    "topic string, partition_no int, n_messages bigint, first_offset bigint, last_offset bigint, "
    "ready_offset bigint, n_waiting bigint"
)

_CLASS_KEY = ["topic", "label_id"]


class RunningMetrics(DeduplicatingConsumer):
    """Maintains precision, recall and F1 per topic and class over all usable examples seen so far.

    Each trigger appends predictions for its new messages and upserts the metrics whose counts changed.
    """

    def __init__(self, spark: SparkSession, folder: str, model: Classifier):
        super().__init__(spark, folder, PREDICTIONS_SCHEMA)
        self.model = model

    def handle(self, deliveries: DataFrame, commit: PendingCommit) -> None:
        commit.append(
            score_deliveries(deliveries, self.model).filter(F.col("gt").isNotNull())
        )
        counts = class_counts(commit.appended(self.schema), ["topic"])
        previous_metrics = self.state("metrics", METRICS_SCHEMA)
        if previous_metrics is not None:
            new_counts = commit.keep_now("added", counts)
            previous_counts = previous_metrics.join(
                new_counts, _CLASS_KEY, "left_semi"
            ).select(new_counts.columns)
            sums = (F.sum(name).alias(name) for name in ClassCounts._fields)
            counts = (
                new_counts.unionByName(previous_counts).groupBy(_CLASS_KEY).agg(*sums)
            )
        commit.keep(
            "metrics", upsert(previous_metrics, with_class_ratios(counts), _CLASS_KEY)
        )

    def metrics(self) -> DataFrame:
        return self.state_or_empty("metrics", METRICS_SCHEMA)


class OffsetTracker(StreamJob):
    """Tracks the offset up to which each partition can be read in order without gaps.

    The state holds the ranges of received offsets. Merging an offset into them is idempotent, so
    duplicate deliveries and retried triggers need no special handling.
    """

    def process(self, batch: DataFrame, trigger: str) -> None:
        previous_progress = self.state("progress", PROGRESS_SCHEMA)
        with self.commit() as commit:
            ranges = commit.keep_now(
                "ranges",
                merge_offset_ranges(batch, self.state("ranges", RANGES_SCHEMA)),
            )
            if previous_progress is not None:
                affected_partitions = commit.keep_now(
                    "touched", batch.select(*PARTITION_KEY).distinct()
                )
                ranges = join_lookup(
                    ranges, affected_partitions, PARTITION_KEY, salt_by="first_offset"
                )
            commit.keep(
                "progress",
                upsert(
                    previous_progress, get_contiguous_offsets(ranges), PARTITION_KEY
                ),
            )

    def progress(self) -> DataFrame:
        return self.state_or_empty("progress", PROGRESS_SCHEMA)
