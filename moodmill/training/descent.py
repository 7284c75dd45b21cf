"""Full-batch gradient descent, with model selection on a validation split.

Each update takes one pass over the data. The same pass computes the validation loss and covers all candidate models.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.models.bag_of_tokens import LinearClassifier
from moodmill.models.classifier import Classifier
from moodmill.operators.encoding import encode_examples
from moodmill.sharing import share
from moodmill.training.adam import AdamOptimizer
from moodmill.training.passes import TrainingSet, extract_examples, kept_for_passes

log = logging.getLogger(__name__)

_EXAMPLE_COLUMNS = ["sentence", "gt", "held_out"]


class LossResult(NamedTuple):
    """A model's mean losses (None for an empty split) and the gradient of its training loss."""

    n_train: int
    train_loss: float | None
    val_loss: float | None
    gradient: np.ndarray


class SearchResult(NamedTuple):
    """Each candidate's ``(train_loss, val_loss)``, and the first candidate with the lowest ``val_loss``."""

    losses: list[tuple[float, float]]
    best: int
    model: Classifier


def compute_losses_and_gradients(
    examples: TrainingSet, models: Sequence[Classifier]
) -> list[LossResult]:
    """Evaluate models of the same shape in one pass. ``held_out`` examples are excluded from the gradient."""
    row_size = 4 + len(models[0].parameters)
    sums = examples.add_up(
        _sum_losses_and_gradients, list(models), len(models) * row_size
    )
    results = []
    for row in sums.reshape(len(models), row_size):
        n_train, train_loss, n_val, val_loss = row[:4].tolist()
        results.append(
            LossResult(
                n_train=int(n_train),
                train_loss=train_loss / n_train if n_train else None,
                val_loss=val_loss / n_val if n_val else None,
                gradient=row[4:] / max(n_train, 1),
            )
        )
    return results


def _sum_losses_and_gradients(
    models: list[Classifier], batches: Iterator[pa.RecordBatch]
) -> np.ndarray:
    sums = np.zeros((len(models), 4 + len(models[0].parameters)))
    for batch in batches:
        train, train_gt = extract_examples(batch.filter(pc.invert(batch["held_out"])))
        val, val_gt = extract_examples(batch.filter(batch["held_out"]))
        for row, model in zip(sums, models):
            loss, gradient = model.loss_and_gradient(train, train_gt)
            row[:4] += len(train), loss, len(val), model.loss(val, val_gt)
            row[4:] += gradient
    return sums.ravel()


def compute_token_gradients(examples: DataFrame, model: LinearClassifier) -> DataFrame:
    """Return the gradient of the mean loss per token: ``token_id``, ``n_occurrences`` and ``grad_<class>``.

    Tokens that never occur are omitted. Each task pre-aggregates its partition and emits one row per token.
    """
    broadcast_model = share(examples.sparkSession, model)
    grad_columns = [f"grad_{k}" for k in range(model.shapes["weights"][1])]

    def sum_by_token(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = broadcast_model.value
        token_ids = local_model.encoder.tokenizer.token_ids
        counts = np.zeros(len(token_ids), np.int64)
        gradient = np.zeros_like(local_model.parameters)
        for batch in batches:
            encodings = local_model.encoder.encode(batch["sentence"])
            counts += np.bincount(encodings.values, minlength=len(counts))
            gradient += local_model.loss_and_gradient(
                encodings, batch["gt"].to_numpy()
            )[1]
        class_gradients = dict(zip(grad_columns, gradient.reshape(len(counts), -1).T))
        yield pa.record_batch(
            {"token_id": token_ids, "n_occurrences": counts, **class_gradients}
        ).filter(counts > 0)

    schema = "token_id bigint, n_occurrences bigint, " + ", ".join(
        f"{name} double" for name in grad_columns
    )
    n_examples = examples.select(F.count("*")).scalar()
    means = ((F.sum(name) / n_examples).alias(name) for name in grad_columns)
    partial_sums = examples.select("sentence", "gt").mapInArrow(sum_by_token, schema)
    return partial_sums.groupBy("token_id").agg(
        F.sum("n_occurrences").alias("n_occurrences"), *means
    )


def train_with_early_stopping(
    examples: DataFrame, model: Classifier, *, lr: float, max_epochs: int, patience: int
) -> SearchResult | None:
    """Run one update per epoch until the validation loss has not improved for ``patience`` epochs.

    ``examples`` must have ``sentence``, ``gt`` and ``held_out`` columns. Each epoch is a candidate, with epoch 0
    being the initial model. Returns None if the training or validation split is empty.
    """
    optimizer = AdamOptimizer(model)
    losses = []
    best_epoch = 0
    best_model = model
    with kept_for_passes(
        encode_examples(examples.select(_EXAMPLE_COLUMNS), model.encoder)
    ) as training_set:
        for epoch in range(max_epochs + 1):
            [result] = compute_losses_and_gradients(training_set, [optimizer.model])
            if result.train_loss is None or result.val_loss is None:
                return None
            log.info(
                "epoch %d: train loss %.4f, val loss %.4f",
                epoch,
                result.train_loss,
                result.val_loss,
            )
            losses.append((result.train_loss, result.val_loss))
            if result.val_loss < losses[best_epoch][1]:
                best_epoch, best_model = epoch, optimizer.copy().model
            if epoch - best_epoch >= patience:
                break
            optimizer.update(result.gradient, lr)
    return SearchResult(losses, best_epoch, best_model)


def search_learning_rates(
    examples: DataFrame, model: Classifier, rates: Sequence[float], *, updates: int
) -> SearchResult | None:
    """Train a model copy per constant learning rate. See :func:`train_with_early_stopping` for input and result."""
    optimizers = [AdamOptimizer(model) for _ in rates]
    with kept_for_passes(
        encode_examples(examples.select(_EXAMPLE_COLUMNS), model.encoder)
    ) as training_set:
        trials = compute_losses_and_gradients(training_set, [model]) * len(rates)
        if trials[0].train_loss is None or trials[0].val_loss is None:
            return None
        for step in range(updates):
            for optimizer, trial, lr in zip(optimizers, trials, rates):
                optimizer.update(trial.gradient, lr)
            trials = compute_losses_and_gradients(
                training_set, [optimizer.model for optimizer in optimizers]
            )
            log.info(
                "update %d: val losses %s", step, [trial.val_loss for trial in trials]
            )
    best = min(range(len(rates)), key=lambda index: trials[index].val_loss)
    return SearchResult(
        [(trial.train_loss, trial.val_loss) for trial in trials],
        best,
        optimizers[best].model,
    )
