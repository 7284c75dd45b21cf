"""The Adam optimiser and learning-rate schedule shared by the training jobs."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from moodmill.models.classifier import Classifier
from moodmill.models.sequences import RaggedArray
from moodmill.models.store import read_model, read_model_file, write_model
from moodmill.sources.storage import StoragePath

# Decay rates of Adam's two moment estimates, and the epsilon added after the square root (Kingma and Ba, 2015).
BETA_1, BETA_2, EPSILON = 0.9, 0.999, 1e-8


@dataclass(frozen=True)
class LearningRateSchedule:
    """Linear warm-up from 0 to ``lr``, followed by linear decay to 0 at ``total_steps``."""

    lr: float
    warmup_steps: int
    total_steps: int

    def rate(self, step: int) -> float:
        if step < self.warmup_steps:
            return self.lr * step / self.warmup_steps
        return (
            self.lr
            * max(0, self.total_steps - step)
            / max(1, self.total_steps - self.warmup_steps)
        )


class AdamOptimizer:
    """Adam optimiser that holds its own copy of the model weights, the moment estimates and the step count."""

    def __init__(
        self, model: Classifier, moments: np.ndarray | None = None, steps: int = 0
    ):
        self.model = model.with_parameters(model.parameters.copy())
        self.moments = (
            np.zeros((2, len(model.parameters))) if moments is None else moments.copy()
        )
        self.steps = steps

    def copy(self) -> AdamOptimizer:
        return AdamOptimizer(self.model, self.moments, self.steps)

    def update(self, gradient: np.ndarray, lr: float) -> None:
        """Apply one bias-corrected Adam step. Operates in place because it runs for every mini-batch."""
        first_moment, second_moment = self.moments
        self.steps += 1
        buffer = (1 - BETA_1) * gradient
        first_moment *= BETA_1
        first_moment += buffer
        np.square(gradient, out=buffer)
        buffer *= 1 - BETA_2
        second_moment *= BETA_2
        second_moment += buffer

        sqrt_bias_correction = math.sqrt(1 - BETA_2**self.steps)
        np.sqrt(second_moment, out=buffer)
        buffer += EPSILON * sqrt_bias_correction
        np.divide(first_moment, buffer, out=buffer)
        buffer *= lr * sqrt_bias_correction / (1 - BETA_1**self.steps)
        self.model.parameters -= buffer

    def learn(self, encodings: RaggedArray, gt: np.ndarray, lr: float) -> float:
        """Train on one mini-batch and return its mean loss before the update."""
        loss, gradient = self.model.loss_and_gradient(encodings, gt)
        gradient *= 1 / len(gt)
        self.update(gradient, lr)
        return loss / len(gt)

    def write(self, folder: StoragePath) -> None:
        """Checkpoint the model and optimiser state to a pending commit's folder so that training can resume."""
        write_model(folder, self.model)
        first_moment, second_moment = self.moments
        moments = pa.table(
            {"mean": first_moment, "square": second_moment},
            metadata={"steps": str(self.steps)},
        )
        (folder / "optimizer.parquet").write_arrow(moments)

    @classmethod
    def read(cls, folder: StoragePath) -> AdamOptimizer:
        checkpoint = read_model_file(folder, "optimizer.parquet")
        moments = np.stack(
            [checkpoint["mean"].to_numpy(), checkpoint["square"].to_numpy()]
        )
        return cls(
            read_model(folder), moments, int(checkpoint.schema.metadata[b"steps"])
        )
