"""Synchronous data-parallel training: each step applies one update from gradients summed across all tasks.

Examples are hashed into a configured number of steps per epoch. They are tokenized once and stay in their input
partitions. More data increases the batch size of each step, but changes neither the algorithm nor the number of steps.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.models.classifier import Classifier
from moodmill.operators.batching import SEED, deterministic_random
from moodmill.training.adam import AdamOptimizer, LearningRateSchedule
from moodmill.training.passes import kept_by_step

log = logging.getLogger(__name__)

_LOSS_CURVE_TYPE = pa.struct(
    {
        "epoch_no": pa.int32(),
        "step_no": pa.int64(),
        "n_examples": pa.int64(),
        "mean_loss": pa.float64(),
    }
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Empty steps, which only occur with very small inputs, are skipped."""

    epochs: int = 2
    steps_per_epoch: int = 8
    lr: float = 0.15
    warmup_steps: int = 0
    seed: int = SEED

    @property
    def schedule(self) -> LearningRateSchedule:
        return LearningRateSchedule(
            self.lr, self.warmup_steps, self.epochs * self.steps_per_epoch
        )

    def step_of(self, identity: Sequence[str]) -> Column:
        """Return a column that assigns each example to the same step in every epoch."""
        return (
            F.pmod(
                deterministic_random(identity, self.seed), F.lit(self.steps_per_epoch)
            )
            .cast("int")
            .alias("step")
        )


class TrainingResult(NamedTuple):
    """A model and its loss curve: ``epoch_no``, ``step_no``, ``n_examples`` and ``mean_loss`` before each update."""

    model: Classifier
    losses: pa.Table


def train_classifier(
    examples: DataFrame,
    identity: Sequence[str],
    model: Classifier,
    config: TrainingConfig = TrainingConfig(),
) -> TrainingResult:
    """Fine-tune all model weights on examples with ``sentence`` and ``gt`` columns.

    The ``identity`` columns determine each example's step, so the result is independent of input order and
    cluster size. For empty input, the model is unchanged and the loss curve is empty.
    """
    optimizer, loss_curve = AdamOptimizer(model), []
    with kept_by_step(
        examples.select("sentence", "gt", config.step_of(identity)), model
    ) as steps:
        for step_no in range(config.schedule.total_steps):
            epoch_no, step = divmod(step_no, config.steps_per_epoch)
            n_examples, loss_sum, gradient_sum = steps.add_up(
                step, optimizer.model.parameters
            )
            if n_examples:
                optimizer.update(
                    gradient_sum / n_examples, config.schedule.rate(step_no)
                )
                loss_curve.append(
                    (epoch_no, step_no, n_examples, loss_sum / n_examples)
                )
                log.info("epoch %d, step %d: %d examples, loss %.4f", *loss_curve[-1])
    return TrainingResult(
        optimizer.model,
        pa.Table.from_struct_array(pa.array(loss_curve, _LOSS_CURVE_TYPE)),
    )
