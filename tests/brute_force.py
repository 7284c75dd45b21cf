"""Naive reference implementations of parsing, tokenization, scoring and training. They share no code with the package."""

import json
import re
from collections import Counter
from functools import cache

import numpy as np

from tests.helpers import read_table_rows


class ReferenceTables:
    """Pure-Python access to the tables in a data directory."""

    def __init__(self, data_dir: str):
        self.data_dir = data_dir
        self.ids = {
            row["piece"]: row["token_id"]
            for row in read_table_rows(data_dir, "vocab_pieces")
        }
        merges = read_table_rows(data_dir, "bpe_merges")
        self.ranks = {
            (row["left_piece"], row["right_piece"]): row["merge_rank"] for row in merges
        }
        self.columns = {
            token_id: column
            for column, token_id in enumerate(sorted(self.ids.values()))
        }
        self.word_tokens = cache(self._word_tokens)

    def _word_tokens(self, word: str) -> list[int]:
        pieces = list(word)
        pieces[-1] += "</w>"
        while candidates := sorted(
            (self.ranks[pair], pair)
            for pair in zip(pieces, pieces[1:])
            if pair in self.ranks
        ):
            best_pair, index = candidates[0][1], 0
            while index < len(pieces) - 1:
                if tuple(pieces[index : index + 2]) == best_pair:
                    pieces[index : index + 2] = ["".join(best_pair)]
                index += 1
        return [self.ids.get(piece, self.ids["<unk>"]) for piece in pieces]

    def tokens(self, sentence: str) -> list[int]:
        return [
            token
            for word in re.findall("[^ \t\n\v\f\r]+", sentence)
            for token in self.word_tokens(word)
        ]

    def encoding(
        self, sentence: str, max_length: int = 32, markers: bool = True
    ) -> list[int]:
        if markers:
            return [
                self.ids["<s>"],
                *self.tokens(sentence)[: max_length - 2],
                self.ids["</s>"],
            ]
        return self.tokens(sentence)[:max_length]

    def matrix(
        self, examples: list[dict], **encoding_options
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count matrix (one row per example) and the ground-truth labels."""
        counts = np.zeros((len(examples), len(self.columns)))
        for row, example in zip(counts, examples):
            for token in self.encoding(example["sentence"], **encoding_options):
                row[self.columns[token]] += 1
        return counts, np.array([example["gt"] for example in examples], int)

    def weights(self, model_name: str) -> np.ndarray:
        weights = np.zeros((len(self.columns), 3))
        for row in read_table_rows(self.data_dir, "model_weights"):
            if row["model_name"] == model_name and row["token_id"] in self.columns:
                weights[self.columns[row["token_id"]]] = row["w0"], row["w1"], row["w2"]
        return weights

    def accuracy_of(self, model_name: str, examples: list[dict]) -> float:
        counts, labels = self.matrix(examples)
        return float(
            np.mean((counts @ self.weights(model_name)).argmax(axis=1) == labels)
        )

    def feedback(self, *splits: str) -> list[dict]:
        """Return the valid feedback records in the given splits."""
        records = [
            row | {"gt": row["encoded_sentiment"]}
            for row in read_table_rows(self.data_dir, "feedback")
        ]
        return [
            record
            for record in records
            if record["split"] in splits and _is_usable(record)
        ]

    def examples(self, split: str) -> list[dict]:
        """Return the valid examples from a split's topics, sorted by offset, partition, topic and position."""
        examples = {}
        for row in read_table_rows(self.data_dir, "topic_messages"):
            if row["topic"].endswith(f"_{split}"):
                for pos, (sentence, label_id) in enumerate(
                    _parse_payload(row["msg_value"])
                ):
                    key = {
                        name: row[name]
                        for name in ("msg_offset", "partition_no", "topic")
                    } | {"pos": pos}
                    examples[tuple(key.values())] = key | {
                        "sentence": sentence,
                        "gt": label_id,
                    }
        return [examples[key] for key in sorted(examples) if _is_usable(examples[key])]


load_reference_tables = cache(ReferenceTables)


class Adam:
    def __init__(self, weights: np.ndarray):
        self.weights = weights
        self.first = 0.0
        self.second = 0.0
        self.count = 0

    def step(self, counts: np.ndarray, labels: np.ndarray, lr: float) -> float | None:
        """Apply one Adam update and return the batch's mean loss before the update."""
        loss = mean_loss(self.weights, counts, labels)
        gradient = (
            counts.T
            @ (softmax(counts @ self.weights) - np.eye(3)[labels])
            / max(len(labels), 1)
        )
        self.count += 1
        self.first = 0.9 * self.first + 0.1 * gradient
        self.second = 0.999 * self.second + 0.001 * gradient**2
        m_hat = self.first / (1 - 0.9**self.count)
        v_hat = self.second / (1 - 0.999**self.count)
        self.weights = self.weights - lr * m_hat / (np.sqrt(v_hat) + 1e-8)
        return loss


def softmax(logits: np.ndarray) -> np.ndarray:
    return np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))


def losses(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.logaddexp.reduce(logits, axis=1) - logits[np.arange(len(labels)), labels]


def mean_loss(
    weights: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> float | None:
    return float(losses(counts @ weights, labels).mean()) if len(labels) else None


def assert_gradient_matches_numerical(model, encodings, labels: np.ndarray) -> None:
    """Assert that a model's analytic gradient matches central finite differences of its loss."""

    def perturbed_loss(index: int, delta: float) -> float:
        parameters = model.parameters.copy()
        parameters[index] += delta
        return losses(
            model.with_parameters(parameters).forward(encodings)[0], labels
        ).sum()

    numerical_gradient = [
        (perturbed_loss(i, 1e-5) - perturbed_loss(i, -1e-5)) / 2e-5
        for i in range(len(model.parameters))
    ]
    np.testing.assert_allclose(
        model.loss_and_gradient(encodings, labels)[1], numerical_gradient, atol=1e-5
    )


def warmup_decay_lr(lr: float, warmup_steps: int, total_steps: int, step: int) -> float:
    return (
        lr * step / warmup_steps
        if step < warmup_steps
        else lr * (total_steps - step) / (total_steps - warmup_steps)
    )


def accuracy(rows: list[dict], prediction_col: str = "pred") -> float:
    return sum(row[prediction_col] == row["gt"] for row in rows) / len(rows)


def macro_f1(rows: list[dict], prediction_col: str = "pred") -> float:
    label_counts = Counter(row["gt"] for row in rows)
    pred_counts = Counter(row[prediction_col] for row in rows)
    true_positives = Counter(
        row["gt"] for row in rows if row["gt"] == row[prediction_col]
    )
    return (
        sum(
            2 * true_positives[k] / max(label_counts[k] + pred_counts[k], 1)
            for k in range(3)
        )
        / 3
    )


def example_key(row: dict) -> tuple:
    return row["topic"], row["partition_no"], row["msg_offset"], row["pos"]


def _is_usable(example: dict) -> bool:
    return example["sentence"] is not None and example["gt"] in (0, 1, 2)


def _parse_payload(value: bytes | None) -> list[tuple]:
    try:
        payload = json.loads(value.decode())
        sentences, labels, label_ids = arrays = [
            payload[name] for name in ("sentences", "labels", "label_ids")
        ]
    except (AttributeError, ValueError, KeyError, TypeError):
        return []
    if not all(isinstance(array, list) for array in arrays) or not len(
        sentences
    ) == len(labels) == len(label_ids):
        return []
    if not all(
        value is None or (type(value) is int and -(2**31) <= value < 2**31)
        for value in label_ids
    ):
        return []
    return [
        (None if sentence is None else str(sentence), label_id)
        for sentence, label_id in zip(sentences, label_ids)
    ]
