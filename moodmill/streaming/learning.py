"""Online training of a classifier on a stream of examples."""

from __future__ import annotations

import logging
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.execution import cached
from moodmill.models.classifier import Classifier
from moodmill.models.store import write_model
from moodmill.operators.batching import (
    TRAINING_ARRAYS,
    deterministic_random,
    unbatch,
    filter_usable_examples,
)
from moodmill.operators.encoding import encode_examples
from moodmill.operators.messages import (
    EXAMPLE_KEY,
    MESSAGE_KEY,
    count_usable,
    deduplicate_messages,
    parse_messages,
)
from moodmill.operators.metrics import with_loss
from moodmill.operators.scoring import score_encodings
from moodmill.sources.commits import CommitLog
from moodmill.streaming.consumer import DeduplicatingConsumer
from moodmill.streaming.job import PendingCommit
from moodmill.training.adam import AdamOptimizer
from moodmill.training.passes import kept_by_step

log = logging.getLogger(__name__)

SCORES_SCHEMA = "topic string, partition_no int, msg_offset bigint, pos int, gt int, model_version int, pred int, loss double"

STREAM_LR = 0.1
GROUPS_PER_TRIGGER = 8

# Messages are hashed into buckets, so only the per-bucket counts need to be collected to form the groups.
_BUCKETS_PER_GROUP = 512


class TrainingProgress(NamedTuple):
    """The number of message groups (``version``) and examples (``n_learned``) a model has been trained on."""

    version: int = 0
    n_learned: int = 0


class OnlineTrainer(DeduplicatingConsumer):
    """Scores each incoming example with the current model, then trains on it once (prequential evaluation).

    Each trigger's messages are split into up to ``groups_per_trigger`` groups of about equal size. Each group is one
    synchronous update at the constant learning rate ``lr`` and produces the next model *version*, so the logged scores
    measure performance on unseen text. Scores, weights, optimiser state, version and deduplication state are
    committed atomically.

    After each trigger the latest version is saved to ``model_dir`` (default ``<folder>/model``), with its
    :class:`TrainingProgress` as the ``progress`` report. Other jobs can load it from there while the stream runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: Classifier,
        lr: float = STREAM_LR,
        groups_per_trigger: int = GROUPS_PER_TRIGGER,
        model_dir: str | None = None,
    ):
        super().__init__(spark, folder, SCORES_SCHEMA)
        self.initial_model = model
        self.lr = lr
        self.groups_per_trigger = groups_per_trigger
        self.model_dir = model_dir or (self.folder / "model").path

    def current(self) -> tuple[AdamOptimizer, TrainingProgress]:
        """Return the latest committed optimiser and training progress, or their initial values."""
        folder = self.state_folder()
        if folder is None:
            return AdamOptimizer(self.initial_model), TrainingProgress()
        return AdamOptimizer.read(folder), TrainingProgress(
            **(folder / "progress.json").read_json()
        )

    def process(self, batch: DataFrame, trigger: str) -> None:
        super().process(batch, trigger)
        # If the save fails, Spark retries the trigger, which does no further training and saves the same version.
        (optimizer, progress), model_commits = self.current(), CommitLog(
            self.spark, self.model_dir
        )
        if progress.version and not model_commits.labelled(
            label := f"{trigger.partition('.')[0]}.v{progress.version}"
        ):
            with model_commits.commit(label) as staging_dir:
                write_model(
                    staging_dir,
                    optimizer.model,
                    progress=pa.Table.from_pylist([progress._asdict()]),
                )

    def handle(self, deliveries: DataFrame, commit: PendingCommit) -> None:
        optimizer, progress = self.current()
        parsed = parse_messages(deduplicate_messages(deliveries)).select(
            *MESSAGE_KEY, *TRAINING_ARRAYS.values()
        )
        bucket = F.pmod(
            deterministic_random(MESSAGE_KEY),
            F.lit(_BUCKETS_PER_GROUP * self.groups_per_trigger),
        )
        with cached(
            parsed.filter(count_usable(optimizer.model.num_labels) > 0).withColumn(
                "lot", bucket
            )
        ) as batches:
            if boundaries := _compute_group_boundaries(
                batches, self.groups_per_trigger
            ):
                group_no = (
                    F.array_size(
                        F.filter(
                            F.lit(boundaries), lambda boundary: boundary <= F.col("lot")
                        )
                    )
                    - 1
                )
                grouped = batches.withColumn("step", group_no)
                progress = self._score_and_learn(
                    grouped, len(boundaries), optimizer, progress, commit
                )
        optimizer.write(commit.state_folder)
        (commit.state_folder / "progress.json").write_json(progress._asdict())

    def _score_and_learn(
        self,
        batches: DataFrame,
        n_groups: int,
        optimizer: AdamOptimizer,
        progress: TrainingProgress,
        commit: PendingCommit,
    ) -> TrainingProgress:
        model = optimizer.model
        snapshots = []
        n_learned = progress.n_learned
        examples = filter_usable_examples(
            unbatch(batches, [*MESSAGE_KEY, "step"], TRAINING_ARRAYS), model.num_labels
        )
        with kept_by_step(examples, model) as groups:
            for group_no in range(n_groups):
                snapshots.append(optimizer.copy().model)
                n_examples, loss, gradient = groups.add_up(group_no, model.parameters)
                optimizer.update(gradient / n_examples, self.lr)
                n_learned += n_examples
                log.info(
                    "version %d: loss %.4f",
                    progress.version + group_no,
                    loss / n_examples,
                )
        scored = score_encodings(
            encode_examples(examples, model.encoder), snapshots, F.col("step")
        )
        model_version = (F.col("step") + progress.version).alias("model_version")
        commit.append(
            with_loss(scored, model.num_labels).select(
                *EXAMPLE_KEY, "gt", model_version, "pred", "loss"
            )
        )
        return TrainingProgress(progress.version + n_groups, n_learned)


def _compute_group_boundaries(batches: DataFrame, max_groups: int) -> list[int]:
    """Return the first bucket of each group, balancing the groups by message count. No group is empty."""
    counts = batches.groupBy("lot").count().toArrow().sort_by("lot")
    buckets, n_messages = (column.to_numpy() for column in counts.columns)
    group_nos = (
        (np.cumsum(n_messages) - n_messages) * max_groups // max(1, n_messages.sum())
    )
    return buckets[np.unique(group_nos, return_index=True)[1]].tolist()
