"""Inference with externally trained models exported to ONNX.

The model folder contains ``model.onnx`` and the tokenizer, either as ``tokenizer.json`` or as the fastBPE files
``vocab.txt`` and ``bpe.codes``.
"""

from __future__ import annotations

import json
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from moodmill.models.sequences import RaggedArray
from moodmill.models.tokenizer import (
    SPECIAL_PIECES,
    WORD_END,
    BytePairTokenizer,
    Encoder,
    PublishedTokenizer,
    Tokenizer,
)
from moodmill.sharing import check_model_size
from moodmill.sources.storage import StoragePath

# In fastBPE files, the special tokens take the first ids, and this suffix marks pieces that don't end a word.
_CONTINUATION_MARKER = "@@"


class ExportedModel:
    """ONNX model mapping ``input_ids`` and ``attention_mask`` to logits. Requires ``onnxruntime`` on the executors."""

    def __init__(self, encoder: Encoder, graph: bytes):
        self.encoder = encoder
        self.graph = graph

    def __reduce__(self):
        return type(self), (self.encoder, self.graph)

    def logits(self, encodings: RaggedArray) -> np.ndarray:
        return encodings.map_by_length(self._run).astype(np.float64)

    def _run(self, encodings: RaggedArray) -> np.ndarray:
        tokenizer = self.encoder.tokenizer
        token_indexes, mask = encodings.padded(tokenizer.pad)
        available_inputs = {
            "input_ids": tokenizer.token_ids[token_indexes],
            "attention_mask": mask,
            "token_type_ids": 0 * token_indexes,
        }
        inputs = {
            spec.name: available_inputs[spec.name].astype(np.int64)
            for spec in self._session.get_inputs()
        }
        return self._session.run(None, inputs)[0]

    @cached_property
    def _session(self):
        import onnxruntime

        # Use a single thread, since Spark already runs one task per core.
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        return onnxruntime.InferenceSession(
            self.graph, options, providers=["CPUExecutionProvider"]
        )


def read_exported_model(spark: SparkSession, folder: str) -> ExportedModel | None:
    """Load the ONNX model in ``folder``, or return None if there is none."""
    export_dir = StoragePath(spark, folder)
    if not (export_dir / "model.onnx").exists():
        return None
    return ExportedModel(
        Encoder(_read_tokenizer(export_dir)),
        _read_with_size_limit(export_dir / "model.onnx"),
    )


def _read_with_size_limit(file: StoragePath) -> bytes:
    check_model_size(file.size(), file.path)
    return file.read_bytes()


def _read_tokenizer(export_dir: StoragePath) -> Tokenizer:
    tokenizer_file = export_dir / "tokenizer.json"
    if tokenizer_file.exists():
        return PublishedTokenizer(json.loads(_read_with_size_limit(tokenizer_file)))

    def read_rows(name: str) -> list[list[str]]:
        return [
            line.decode().split(" ")
            for line in _read_with_size_limit(export_dir / name).splitlines()
            if line
        ]

    raw_pieces = (row[0] for row in read_rows("vocab.txt"))
    pieces = [
        (
            piece.removesuffix(_CONTINUATION_MARKER)
            if piece.endswith(_CONTINUATION_MARKER)
            else piece + WORD_END
        )
        for piece in raw_pieces
    ]
    pieces = [*SPECIAL_PIECES, *pieces]
    merges = read_rows("bpe.codes")
    merge_columns = {
        "left_piece": [pair[0] for pair in merges],
        "right_piece": [pair[1] for pair in merges],
    }
    vocabulary = pa.table({"token_id": range(len(pieces)), "piece": pieces})
    return BytePairTokenizer(
        vocabulary, pa.table({"merge_rank": range(len(merges)), **merge_columns})
    )
