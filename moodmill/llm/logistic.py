"""Logistic regression on a few features, fitted on a bounded sample and applied as a column expression."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.sources.tables import collect_model_table

_NEWTON_STEPS = 50


def collect_examples(
    sample: DataFrame, features: Sequence[Column], max_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect a sample's feature matrix and labels, with one row per document, sorted by ``doc_id``."""
    examples = sample.groupBy("doc_id", "label").agg(
        F.max(F.array(*features)).alias("features")
    )
    table = collect_model_table(examples, "the labelled sample", max_rows).sort_by(
        "doc_id"
    )
    values = table["features"].combine_chunks().flatten().to_numpy()
    return values.reshape(-1, len(features)), table["label"].to_numpy()


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, prior: Sequence[float], penalty: float
) -> tuple[float, ...]:
    """Return the MAP intercept and coefficients under a Gaussian prior with mean ``prior``.

    With no training examples, the result equals ``prior``.
    """
    design = np.column_stack([np.ones(len(labels)), features])

    def loss(weights: np.ndarray) -> float:
        logits = design @ weights
        return (np.logaddexp(0, logits) - labels * logits).sum() + penalty / 2 * (
            (weights - prior) ** 2
        ).sum()

    weights = np.array(prior, float)
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = (design.T * probs * (1 - probs)) @ design + penalty * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, design.T @ (probs - labels) + penalty * (weights - prior)
        )
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return tuple(weights.tolist())


def log_odds(weights: Sequence[float], features: Sequence[Column]) -> Column:
    return sum(
        (coef * feature for coef, feature in zip(weights[1:], features, strict=True)),
        F.lit(weights[0]),
    )


def probability(logit: Column) -> Column:
    return 1 / (1 + F.exp(-logit))
