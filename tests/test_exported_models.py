"""Test ONNX exports and pretrained tokenizers. All weights are synthetic."""

from pathlib import Path

import numpy as np
import pytest

from moodmill.models.bag_of_tokens import LinearClassifier
from moodmill.models.exported import ExportedModel
from moodmill.models.store import load_model, load_scorer, save_model
from moodmill.operators.encoding import tokenize_corpus
from moodmill.operators.scoring import score_texts
from moodmill.plans.scoring import jobs
from moodmill.sources.tables import stream_table
from tests.awkward import write_table

VOCABULARY = ["a", "b", "c", "a@@", "ab", "ab@@"]
SENTENCES = {
    "abab c": [0, 9, 8, 6, 2],
    "": [0, 2],
    "aa Z": [0, 7, 4, 3, 2],
    "b": [0, 5, 2],
}
EMBEDDING_TABLE = np.random.default_rng(2).normal(size=(4 + len(VOCABULARY), 3))


def build_onnx_embedding_sum(embeddings: np.ndarray) -> bytes:
    """Build an ONNX model that sums the ``embeddings`` rows of its input ids, encoding the protobuf fields directly."""

    def encode_varint(value: int) -> bytes:
        return (
            bytes([value])
            if value < 128
            else bytes([value & 127 | 128]) + encode_varint(value >> 7)
        )

    def encode_field(tag: int, value: int | bytes) -> bytes:
        if isinstance(value, int):
            return encode_varint(tag << 3) + encode_varint(value)
        return encode_varint(tag << 3 | 2) + encode_varint(len(value)) + value

    def encode_message(*fields: tuple) -> bytes:
        return b"".join(encode_field(*field) for field in fields)

    def encode_value_info(name: bytes, elem_type: int) -> bytes:
        return encode_message(
            (1, name), (2, encode_message((1, encode_message((1, elem_type)))))
        )

    gather = encode_message(
        (1, b"table"), (1, b"input_ids"), (2, b"rows"), (4, b"Gather")
    )
    reduce_sum = encode_message(
        (1, b"rows"),
        (2, b"logits"),
        (4, b"ReduceSum"),
        (5, encode_message((1, b"axes"), (8, 1), (20, 7))),
    )
    reduce_sum += encode_message((5, encode_message((1, b"keepdims"), (3, 0), (20, 2))))
    weights = encode_message(
        (1, len(embeddings)),
        (1, 3),
        (2, 1),
        (8, b"table"),
        (9, embeddings.astype("<f4").tobytes()),
    )
    io_fields = (
        (11, encode_value_info(b"input_ids", 7)),
        (11, encode_value_info(b"attention_mask", 7)),
        (12, encode_value_info(b"logits", 1)),
    )
    graph = encode_message(
        (1, gather), (1, reduce_sum), (2, b"sum"), (5, weights), *io_fields
    )
    return encode_message((1, 7), (7, graph), (8, encode_message((2, 11))))


@pytest.fixture
def export(tmp_path) -> str:
    pytest.importorskip("onnxruntime")
    export_dir = tmp_path / "export"
    export_dir.mkdir()
    (export_dir / "model.onnx").write_bytes(build_onnx_embedding_sum(EMBEDDING_TABLE))
    (export_dir / "vocab.txt").write_text(
        "".join(f"{piece} 9\n" for piece in VOCABULARY)
    )
    (export_dir / "bpe.codes").write_text("a b</w> 9\na b 8\n")
    return str(export_dir)


def test_exported_model_scores_batch_and_streaming_input(spark, export, tmp_path):
    write_table(
        tmp_path,
        "feedback",
        [(n, "d", "val", sentence, "x", 0) for n, sentence in enumerate(SENTENCES)],
    )
    expected = [EMBEDDING_TABLE[ids].sum(axis=0) for ids in SENTENCES.values()]
    batch_df = jobs.score_texts(spark, str(tmp_path), model_dir=export).orderBy(
        "record_id"
    )
    np.testing.assert_allclose(
        batch_df.drop("record_id", "pred").collect(), expected, atol=1e-5
    )

    model = load_scorer(spark, export)
    assert isinstance(model, ExportedModel)
    writer = score_texts(
        stream_table(spark, tmp_path, "feedback"), model
    ).writeStream.trigger(availableNow=True)
    writer.start(
        str(tmp_path / "scores"), checkpointLocation=str(tmp_path / "progress")
    ).awaitTermination()
    streamed_df = spark.read.parquet(str(tmp_path / "scores")).orderBy("record_id")
    np.testing.assert_allclose(
        [row.logits for row in streamed_df.collect()], expected, atol=1e-5
    )


def test_pretrained_tokenizer_is_used_and_saved_with_model(spark, export, tmp_path):
    tokenizers = pytest.importorskip("tokenizers")
    pieces = ["[UNK]", "[PAD]", "[CLS]", "[SEP]", "a", "##b", "c"]
    backend = tokenizers.Tokenizer(
        tokenizers.models.WordPiece(
            {piece: token_id for token_id, piece in enumerate(pieces)}
        )
    )
    backend.pre_tokenizer = tokenizers.pre_tokenizers.WhitespaceSplit()
    backend.enable_truncation(2)
    backend.enable_padding(length=9)
    backend.save(str(Path(export) / "tokenizer.json"))

    save_model(
        spark,
        LinearClassifier(
            load_scorer(spark, export).encoder, {"weights": EMBEDDING_TABLE}
        ),
        str(tmp_path / "saved"),
    )
    model = load_model(spark, str(tmp_path / "saved"))
    sentences_df = spark.createDataFrame(
        [("abb c z",), ("",), (None,)], "sentence string"
    )
    rows = score_texts(
        tokenize_corpus(sentences_df, model.encoder.tokenizer), model
    ).collect()
    assert [(row.token_ids, row.n_unknown) for row in rows] == [
        ([4, 5, 5, 6, 0], 1),
        ([], 0),
        (None, None),
    ]
    np.testing.assert_allclose(
        rows[0].logits, EMBEDDING_TABLE[[2, 4, 5, 5, 6, 0, 3]].sum(axis=0), atol=1e-5
    )
