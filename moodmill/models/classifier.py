"""Classifier interfaces for scoring, training and persistence."""

from __future__ import annotations

import copy
import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from typing import ClassVar, Protocol

import numpy as np

from moodmill.models.sequences import RaggedArray
from moodmill.models.tokenizer import Encoder

Tensors = dict[str, np.ndarray]

# Backward pass: maps the loss gradient with respect to the logits to the gradient for each tensor.
Backward = Callable[[np.ndarray], Tensors]


class Scorer(Protocol):
    """Minimal inference interface. Any picklable object that implements it can score a table or stream."""

    encoder: Encoder

    def logits(self, encodings: RaggedArray) -> np.ndarray:
        """Return one row of logits per encoding."""


class Classifier(ABC):
    """A text encoder and named tensors that map its encodings to logits.

    The tensors are views into a single flat ``parameters`` vector, so optimisers only need to handle that vector.
    """

    kind: ClassVar[str]

    def __init__(self, encoder: Encoder, tensors: Mapping[str, np.ndarray]):
        self.encoder = encoder
        self.shapes = {name: np.shape(tensor) for name, tensor in tensors.items()}
        self.parameters = self._flatten(tensors)

    @abstractmethod
    def forward(self, encodings: RaggedArray) -> tuple[np.ndarray, Backward]:
        """Return one row of logits per encoding, and a function that runs the backward pass."""

    @property
    def tensors(self) -> Tensors:
        return unflatten(self.parameters, self.shapes)

    @property
    def num_labels(self) -> int:
        return self.logits(
            RaggedArray(np.zeros(0, np.int32), np.zeros(1, np.int32))
        ).shape[1]

    def logits(self, encodings: RaggedArray) -> np.ndarray:
        return self.forward(encodings)[0]

    def loss(self, encodings: RaggedArray, labels: np.ndarray) -> float:
        """Return the cross-entropy loss summed over the examples."""
        return _loss_and_gradient(self.logits(encodings), labels)[0]

    def loss_and_gradient(
        self, encodings: RaggedArray, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return :meth:`loss` and its gradient for ``parameters``. Both are sums, so they can be added across tasks."""
        logits, backward = self.forward(encodings)
        loss, grad_logits = _loss_and_gradient(logits, labels)
        return loss, self._flatten(backward(grad_logits))

    def with_parameters(self, parameters: np.ndarray) -> Classifier:
        """Return a classifier backed by ``parameters``, without copying the vector."""
        clone = copy.copy(self)
        clone.parameters = parameters
        return clone

    def with_encoding(self, **settings) -> Classifier:
        """Return a classifier with the same weights and a different ``max_length`` or ``add_special_tokens``."""
        clone = copy.copy(self)
        clone.encoder = replace(self.encoder, **settings)
        return clone

    def _flatten(self, tensors: Mapping[str, np.ndarray]) -> np.ndarray:
        return np.concatenate(
            [np.ravel(tensors[name]) for name in self.shapes], dtype=np.float64
        )


def unflatten(parameters: np.ndarray, shapes: Mapping[str, Sequence[int]]) -> Tensors:
    tensors, start = {}, 0
    for name, shape in shapes.items():
        stop = start + math.prod(shape)
        tensors[name] = parameters[start:stop].reshape(shape)
        start = stop
    return tensors


def _loss_and_gradient(
    logits: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    true_class = np.arange(len(labels)), labels
    shifted = logits - logits.max(axis=1, keepdims=True)
    grad_logits = np.exp(shifted)
    sum_exp = grad_logits.sum(axis=1, keepdims=True)
    grad_logits /= sum_exp
    grad_logits[true_class] -= 1
    return float(np.log(sum_exp).sum() - shifted[true_class].sum()), grad_logits
