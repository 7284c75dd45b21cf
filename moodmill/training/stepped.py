"""Reproducible, resumable fine-tuning in a single pass of a few large steps."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.models.classifier import Classifier
from moodmill.operators.encoding import encode_examples
from moodmill.operators.ordering import ntile_expr
from moodmill.sources.commits import CommitLog
from moodmill.sources.storage import StoragePath, materialize
from moodmill.sources.tables import create_local_df
from moodmill.training.adam import AdamOptimizer, LearningRateSchedule
from moodmill.training.descent import compute_losses_and_gradients
from moodmill.training.passes import TrainingSet

log = logging.getLogger(__name__)

HISTORY_SCHEMA = "step_no int, n_examples bigint, mean_loss double, run_no int"


class ResumableRun:
    """A training run checkpointed to a directory.

    The first commit stores the encoded examples, partitioned by step, so that each step reads only its own
    partition and a resumed run sees the same data even if its source has grown. Every commit stores the weights,
    optimizer state and history together.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._commits = CommitLog(spark, folder)

    def prepare(
        self,
        examples: DataFrame,
        order_by: Sequence[str],
        model: Classifier,
        schedule: LearningRateSchedule,
    ) -> None:
        """Split examples with ``sentence`` and ``gt`` columns into equal-sized steps. No-op if already prepared."""
        if self._commits.latest():
            return
        encoded = materialize(
            encode_examples(
                examples.select(*order_by, "sentence", "gt"), model.encoder
            ),
            "encoded",
        )
        step_no = ntile_expr(encoded, order_by, schedule.total_steps).alias("step_no")
        with self._commits.commit("start") as staging_dir:
            encoded.select("encoding", "gt", step_no).write.partitionBy(
                "step_no"
            ).parquet((staging_dir / "steps").path)
            _write_state(staging_dir, AdamOptimizer(model), schedule, [])

    def advance(self, last_step: int | None = None, save_every: int = 10) -> Classifier:
        """Resume from the latest checkpoint, train through ``last_step`` or to the end, and return the model."""
        checkpoint = self._latest()
        optimizer = AdamOptimizer.read(checkpoint)
        progress = (checkpoint / "progress.json").read_json()
        schedule = LearningRateSchedule(**progress["schedule"])
        history = progress["history"]
        run_no = history[-1]["run_no"] + 1 if history else 1
        stop = (
            schedule.total_steps
            if last_step is None
            else min(last_step + 1, schedule.total_steps)
        )

        steps = (self._commits.labelled("start") / "steps").read_table(
            "encoding array<int>, gt int, step_no int"
        )
        examples = steps.withColumn("held_out", F.lit(False))
        n_tasks = steps.rdd.getNumPartitions()
        for step in range(optimizer.steps, stop):
            [result] = compute_losses_and_gradients(
                TrainingSet(examples.filter(f"step_no = {step}"), n_tasks),
                [optimizer.model],
            )
            optimizer.update(result.gradient, schedule.rate(step))
            log.info(
                "step %d: %d examples, loss %s", step, result.n_train, result.train_loss
            )
            history.append(
                {
                    "step_no": step,
                    "n_examples": result.n_train,
                    "mean_loss": result.train_loss,
                    "run_no": run_no,
                }
            )
            if optimizer.steps % save_every == 0 or optimizer.steps == stop:
                with self._commits.commit() as staging_dir:
                    _write_state(staging_dir, optimizer, schedule, history)
        return optimizer.model

    def history(self) -> DataFrame:
        """Return each checkpointed step with its pre-update loss and the :meth:`advance` call that ran it."""
        return create_local_df(
            self.spark,
            (self._latest() / "progress.json").read_json()["history"],
            HISTORY_SCHEMA,
        )

    def _latest(self) -> StoragePath:
        checkpoint = self._commits.latest()
        if checkpoint is None:
            raise FileNotFoundError(
                f"no training run has been prepared in {self._commits.folder.path}"
            )
        return checkpoint


def _write_state(
    draft: StoragePath,
    learner: AdamOptimizer,
    schedule: LearningRateSchedule,
    history: list[dict],
) -> None:
    learner.write(draft)
    (draft / "progress.json").write_json(
        {"schedule": asdict(schedule), "history": history}
    )
