"""Test tokenizers, gradients and model persistence."""

import pickle

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moodmill.models.pretrained import read_linear_model, read_network, read_tokenizer
from moodmill.models.sequences import RaggedArray
from moodmill.models.store import load_model, save_model
from moodmill.models.tokenizer import BytePairTokenizer, Encoder, HashingTokenizer
from moodmill.sources.tables import collect_model_table
from moodmill.training.from_scratch import init_text_model
from tests.brute_force import assert_gradient_matches_numerical, load_reference_tables

SENTENCES = pa.array(["abab aaa c", "", "é 😀 Z a a a", "bca " * 40])
CLASSES = np.array([0, 1, 2, 2])
TEXTS = st.lists(
    st.none() | st.text("aaabbcé😀<> \t\n\v\xa0\x1c", max_size=30), max_size=6
)


@pytest.fixture(scope="module")
def tokenizer(spark, awkward_dir):
    return read_tokenizer(spark, awkward_dir)


@pytest.fixture(scope="module", params=["linear", "network", "hashed"])
def model(request, spark, awkward_dir):
    if request.param == "hashed":
        return init_text_model(64).with_parameters(
            np.random.default_rng(0).normal(size=3 * 64)
        )
    if request.param == "network":
        return read_network(spark, awkward_dir)
    return read_linear_model(spark, awkward_dir, "base")


@settings(max_examples=300, deadline=None, database=None)
@given(
    texts=TEXTS,
    max_length=st.integers(2, 12),
    markers=st.booleans(),
    skipped=st.integers(0, 2),
)
def test_encodings_match_reference(
    tokenizer, awkward_dir, texts, max_length, markers, skipped
):
    encodings = Encoder(tokenizer, max_length, markers).encode(
        pa.array(texts, pa.string())[skipped:]
    )
    ids = (
        RaggedArray(tokenizer.token_ids[encodings.values], encodings.lengths)
        .to_arrow()
        .to_pylist()
    )
    assert ids == [
        load_reference_tables(awkward_dir).encoding(text or "", max_length, markers)
        for text in texts[skipped:]
    ]


def test_long_word_is_tokenized_without_truncation(tokenizer, awkward_dir):
    word = "".join(np.random.default_rng(0).choice(list("aaabbcé?"), 20_000))
    vocab_indices = tokenizer.tokenize(pa.array([word])).values
    assert tokenizer.token_ids[vocab_indices].tolist() == load_reference_tables(
        awkward_dir
    ).tokens(word)


def test_pickled_tokenizer_excludes_cache(tokenizer):
    initial_size = len(pickle.dumps(tokenizer))
    tokenizer.tokenize(pa.array([f"word{i}" for i in range(500)]))
    assert len(pickle.dumps(tokenizer)) == initial_size


def test_vocabulary_requires_special_tokens(tokenizer):
    with pytest.raises(ValueError, match="lacks <pad>, </s>, <unk>"):
        BytePairTokenizer(
            pa.table({"token_id": [0], "piece": ["<s>"]}), tokenizer.merges
        )


def test_hashing_tokenizer_ignores_case_unicode_form_order_and_duplicates():
    tokens = HashingTokenizer(1 << 20).tokenize(
        pa.array(["Café, good", "good good,\xa0CAFÉ", "cafe, good", " "])
    )
    baseline, equivalent, unaccented, blank = tokens.to_arrow().to_pylist()
    assert len(baseline) == 3 and baseline == equivalent != unaccented and blank == []


def test_gradients_match_finite_differences(model):
    assert_gradient_matches_numerical(model, model.encoder.encode(SENTENCES), CLASSES)


def test_logits_are_independent_of_batching(model):
    encodings = model.with_encoding(add_special_tokens=False).encoder.encode(SENTENCES)
    unbatched_logits = [
        model.logits(encodings.slice(index, index + 1))[0].tolist()
        for index in range(len(SENTENCES))
    ]
    assert model.logits(encodings).tolist() == unbatched_logits


def test_save_overwrites_existing_model(spark, model, tmp_path):
    model_dir = str(tmp_path / "not" / "yet" / "there")
    save_model(spark, model.with_parameters(model.parameters + 1), model_dir)
    expected = model.with_encoding(max_length=5)
    save_model(spark, expected, model_dir)
    loaded = load_model(spark, model_dir)
    assert type(loaded) is type(model)
    np.testing.assert_array_equal(
        loaded.logits(loaded.encoder.encode(SENTENCES)),
        expected.logits(expected.encoder.encode(SENTENCES)),
    )


@pytest.mark.parametrize(
    "lost",
    ["model.json", "parameters.parquet", "vocab_pieces.parquet", "bpe_merges.parquet"],
)
def test_missing_or_incomplete_model_raises_descriptive_error(
    spark, awkward_dir, tmp_path, lost
):
    with pytest.raises(FileNotFoundError, match="no model has been saved"):
        load_model(spark, str(tmp_path))
    save_model(spark, read_linear_model(spark, awkward_dir, "base"), str(tmp_path))
    next(tmp_path.glob(f"commit=*/{lost}")).unlink()
    with pytest.raises(FileNotFoundError, match=f"incomplete: it lacks {lost}"):
        load_model(spark, str(tmp_path))


def test_rejects_unknown_and_oversized_models(spark, awkward_dir):
    with pytest.raises(LookupError, match="no model named 'Base'"):
        read_linear_model(spark, awkward_dir, "Base")
    with pytest.raises(ValueError, match="more than 10 rows"):
        collect_model_table(spark.range(11), "vocab_pieces", max_rows=10)
