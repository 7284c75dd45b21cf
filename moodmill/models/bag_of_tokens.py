"""Bag-of-tokens classifiers, which ignore token order."""

from __future__ import annotations

import numpy as np

from moodmill.models.classifier import Backward, Classifier, Tensors
from moodmill.models.sequences import RaggedArray


class LinearClassifier(Classifier):
    """Sums one row of ``weights`` per token. The start token's row acts as the bias."""

    kind = "linear"

    def forward(self, encodings: RaggedArray) -> tuple[np.ndarray, Backward]:
        weights = self.tensors["weights"]

        def backward(grad_logits: np.ndarray) -> Tensors:
            return {"weights": encodings.spread_rows(grad_logits, len(weights))}

        return encodings.sum_rows(weights), backward


class NetworkClassifier(Classifier):
    """Mean-pools the token ``embeddings``, then applies a tanh hidden layer and a linear output layer."""

    kind = "network"

    def forward(self, encodings: RaggedArray) -> tuple[np.ndarray, Backward]:
        tensors = self.tensors
        lengths = np.maximum(encodings.lengths, 1)[:, None]
        inputs = encodings.sum_rows(tensors["embeddings"]) / lengths
        hidden = np.tanh(
            _dense_layer(inputs, tensors["hidden_weights"], tensors["hidden_bias"])
        )

        def backward(grad_logits: np.ndarray) -> Tensors:
            grad_hidden = grad_logits @ tensors["output_weights"] * (1 - hidden**2)
            grad_inputs = grad_hidden @ tensors["hidden_weights"] / lengths
            return {
                "embeddings": encodings.spread_rows(
                    grad_inputs, len(tensors["embeddings"])
                ),
                "hidden_weights": grad_hidden.T @ inputs,
                "hidden_bias": grad_hidden.sum(axis=0),
                "output_weights": grad_logits.T @ hidden,
                "output_bias": grad_logits.sum(axis=0),
            }

        return (
            _dense_layer(hidden, tensors["output_weights"], tensors["output_bias"]),
            backward,
        )


def _dense_layer(
    inputs: np.ndarray, weights: np.ndarray, bias: np.ndarray
) -> np.ndarray:
    # Unlike a BLAS matmul, einsum gives bit-identical results for a contiguous row at any position in the batch.
    return np.einsum("ni,ui->nu", np.ascontiguousarray(inputs), weights) + bias
