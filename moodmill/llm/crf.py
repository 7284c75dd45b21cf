"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) over batches of sequences.

Label 0 is the background label, which implicitly precedes and follows every sequence. Sequences of different lengths
can therefore be padded with it and processed as one batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from moodmill.llm.batches import runs

_WORDS_PER_BATCH = 1 << 14
_IMPOSSIBLE_SCORE = -1e9


def fit_crf(
    features: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
    n_features: int,
    n_labels: int,
    *,
    steps: int = 150,
    learning_rate: float = 0.7,
    l2_penalty: float = 0.02,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit and return the feature-label weights and the transition weights, using AdaGrad with L2 regularization.

    ``features`` has one row of feature indices per word, and ``offsets`` marks where each sequence starts.
    """
    vocab, indices = np.unique(features, return_inverse=True)
    indices = indices.reshape(features.shape)
    parameters = np.zeros((len(vocab) + n_labels, n_labels))
    weights = parameters[: len(vocab)]
    transitions = parameters[len(vocab) :]
    squared_grad_sum = np.full_like(parameters, 1e-8)
    for _ in range(steps):
        emission_grad, transition_grad = likelihood_gradient(
            weights[indices].sum(axis=1), transitions, labels, offsets
        )
        weight_grad = [
            np.bincount(indices.ravel(), g.repeat(indices.shape[1]), len(vocab))
            for g in emission_grad.T
        ]
        gradient = (
            np.vstack([np.transpose(weight_grad), transition_grad])
            + l2_penalty * parameters
        )
        squared_grad_sum += gradient**2
        parameters -= learning_rate * gradient / np.sqrt(squared_grad_sum)
    all_weights = np.zeros((n_features, n_labels), np.float32)
    all_weights[vocab] = weights
    return all_weights, transitions.astype(np.float32)


def likelihood_gradient(
    emissions: np.ndarray,
    transitions: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the emission and transition gradients of the negative log-likelihood using forward-backward."""
    padded = _with_padding(emissions)
    identity = np.eye(len(transitions))
    exp_trans = np.exp(transitions)
    exp_emissions = np.exp(padded - padded.max(axis=1, keepdims=True))
    one_hot = identity[np.append(labels, 0)]
    emission_grad = np.zeros_like(padded)
    transition_grad = np.zeros_like(transitions)
    for words in _batches(*runs(np.ones(len(emissions), bool), offsets)):
        alpha = [identity[np.zeros(words.shape[1], int)]]
        for word_idx in words[1:]:
            unnormalized = alpha[-1] @ exp_trans * exp_emissions[word_idx]
            alpha.append(unnormalized / unnormalized.sum(axis=1, keepdims=True))
        beta = np.ones_like(alpha[0])
        for t in range(len(words) - 1, 0, -1):
            emission_grad[words[t]] = alpha[t] * beta - one_hot[words[t]]
            weighted_beta = exp_emissions[words[t]] * beta
            weighted_beta /= (alpha[t - 1] @ exp_trans * weighted_beta).sum(
                axis=1, keepdims=True
            )
            transition_grad += (
                alpha[t - 1].T @ weighted_beta * exp_trans
                - one_hot[words[t - 1]].T @ one_hot[words[t]]
            )
            beta = weighted_beta @ exp_trans.T
    return emission_grad[:-1], transition_grad


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Decode the highest-scoring label path for each sequence from per-word emission scores.

    Most words are provably background and are pruned first, giving shorter sequences without changing the result.
    """
    padded = _with_padding(emissions)
    labels = np.zeros(len(emissions) + 1, np.int64)
    for words in _batches(
        *runs(_entity_candidate_mask(emissions, transitions), offsets)
    ):
        best_scores, backpointers = padded[words[0]], []
        for word_idx in words[1:]:
            path_scores = best_scores[:, :, None] + transitions
            backpointers.append(path_scores.argmax(axis=1).astype(np.uint8))
            best_scores = path_scores.max(axis=1) + padded[word_idx]
            best_scores -= best_scores.max(axis=1, keepdims=True)
        sequence_idx, label = np.arange(words.shape[1]), 0
        for word_idx, backpointer in zip(words[-2::-1], reversed(backpointers)):
            labels[word_idx] = label = backpointer[sequence_idx, label]
    return labels[:-1]


def _entity_candidate_mask(
    emissions: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return a mask of the words in any span that could score higher with entity labels than as background.

    A span's score gain is bounded by the sum of its words' gains, each using its best label and incoming transition.
    """
    transition_gains = transitions - transitions[0, 0]
    begin_scores, inside_scores = np.full((2, len(emissions)), -np.inf, emissions.dtype)
    label_scores = np.ascontiguousarray(emissions.T)
    for label in range(1, len(transitions)):
        np.maximum(
            begin_scores,
            label_scores[label] + transition_gains[0, label],
            out=begin_scores,
        )
        np.maximum(
            inside_scores,
            label_scores[label] + transition_gains[1:, label].max(),
            out=inside_scores,
        )
    cumulative_gain = np.cumsum(inside_scores - label_scores[0], dtype=float)
    best_start = np.maximum.accumulate(begin_scores - label_scores[0] - cumulative_gain)
    best_end = np.maximum.accumulate(cumulative_gain[::-1])[::-1]
    return best_start + best_end + transition_gains[1:, 0].max() > 0


def _with_padding(emissions: np.ndarray) -> np.ndarray:
    """Append a padding row (index -1) to the emissions that allows only the background label."""
    padding = np.full((1, emissions.shape[1]), _IMPOSSIBLE_SCORE, emissions.dtype)
    padding[0, 0] = 0
    return np.vstack([emissions, padding])


def _batches(starts: np.ndarray, ends: np.ndarray) -> Iterator[np.ndarray]:
    """Batch sequences by length as columns of word indices, padded with one leading and at least one trailing -1."""
    order = np.argsort(starts - ends, kind="stable")
    while len(order):
        max_length = ends[order[0]] - starts[order[0]]
        sequence_idx, order = np.split(
            order, [max(1, _WORDS_PER_BATCH // (max_length + 2))]
        )
        words = starts[sequence_idx] + np.arange(-1, max_length + 1)[:, None]
        yield np.where(
            (words >= starts[sequence_idx]) & (words < ends[sequence_idx]), words, -1
        )
