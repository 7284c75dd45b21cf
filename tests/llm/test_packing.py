"""Tests that best-fit and Hilbert curve packing preserve every token and satisfy their placement invariants."""

import itertools
import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from moodmill.llm import jobs, token_ids
from moodmill.llm.best_fit_packing import as_matrix, best_fit_decreasing, pack_best_fit
from moodmill.llm.curve_packing import (
    assemble_sequences,
    hilbert_distance,
    pack_along_curve,
)
from moodmill.llm.token_ids import DocumentEncoder
from moodmill.operators import joins
from tests.helpers import largest_task_share, spark_setting
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    corpus,
    make_numbered_corpus,
    generate_text,
)

TEXT_FRAGMENTS = [
    "a",
    "The",
    "s",
    "é",
    "😀",
    "7",
    " ",
    "  ",
    "\n",
    "\t",
    ".",
    ".\n",
    ",",
    "'",
    " ",
    " ",
    "\x1c",
    "\x85",
]
TEXT_FRAGMENTS += ["<|endoftext|>", "﻿", "　", "—"]


@pytest.fixture(scope="module")
def encoder(spark) -> DocumentEncoder:
    return DocumentEncoder.load(spark, end_id=1)


@pytest.fixture(scope="module")
def ids_of(encoder):
    reference_tokenizer = Tokenizer.from_str(encoder.definition)
    return lambda text: (
        *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
        1,
    )


def count_tokens_by_position(documents, tokenize) -> Counter:
    return Counter(
        (doc_id, *indexed_token)
        for doc_id, text, *_ in documents
        for indexed_token in enumerate(tokenize(text))
    )


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), max_size=5
    )
)
def test_per_word_encoding_matches_reference_tokenizer(encoder, ids_of, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [
        tuple(ids[start:stop]) for start, stop in itertools.pairwise(offsets)
    ] == list(map(ids_of, texts))


def test_word_cache_overflow_preserves_token_ids(encoder, ids_of, monkeypatch):
    monkeypatch.setattr(token_ids, "REMEMBERED_WORDS", 50)
    small_cache_encoder = DocumentEncoder(encoder.definition, 1)
    assert all(
        tuple(small_cache_encoder.encode(pa.array([generate_text(n, 900)]))[0])
        == ids_of(generate_text(n, 900))
        for n in range(3)
    )


def test_supports_custom_tokenizer_with_32_bit_ids(spark):
    path = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    [segment] = pack_along_curve(
        make_numbered_corpus(spark, ["Two  Words."]),
        DocumentEncoder.load(spark, 70_000, path.as_uri()),
    ).collect()
    expected = (
        Tokenizer.from_file(str(path))
        .encode("Two  Words.", add_special_tokens=False)
        .ids
    )
    assert np.frombuffer(segment.ids, "<u4").tolist() == [*expected, 70_000]


@given(
    st.integers(1, 40).flatmap(
        lambda size: st.tuples(st.just(size), st.lists(st.integers(1, size)))
    )
)
def test_best_fit_decreasing_matches_reference(case):
    capacity, lengths = case
    free_capacities = []
    for length in sorted(lengths, reverse=True):
        if not any(free >= length for free in free_capacities):
            free_capacities.append(capacity)
        free_capacities[
            free_capacities.index(
                min(free for free in free_capacities if free >= length)
            )
        ] -= length
    bin_loads = np.bincount(
        best_fit_decreasing(np.array(lengths, int), capacity), lengths
    )
    assert sorted(capacity - bin_loads) == sorted(free_capacities)


def unpack_tokens(table: pa.Table, length: int) -> Counter:
    token_counts = Counter()
    matrices = (
        as_matrix(table["input_ids"], length).tolist(),
        as_matrix(table["position_ids"], length).tolist(),
    )
    for row, ids, positions in zip(table.to_pylist(), *matrices, strict=True):
        bounds = row["cu_seqlens"]
        assert (bounds[0], bounds[-1]) == (0, row["n_tokens"]) and not any(
            ids[bounds[-1] :] + positions[bounds[-1] :]
        )
        for doc_id, doc_start, (start, stop) in zip(
            row["doc_ids"], row["doc_starts"], itertools.pairwise(bounds), strict=True
        ):
            assert (
                positions[start:stop] == list(range(stop - start))
                and doc_start % length == 0
            )
            token_counts.update(
                (doc_id, *indexed_token)
                for indexed_token in enumerate(ids[start:stop], doc_start)
            )
    return token_counts


def test_written_matrices_preserve_all_tokens(
    spark, data_dir, documents, ids_of, tmp_path
):
    manifest_rows = jobs.write_token_matrices(
        spark, data_dir, out_dir=str(tmp_path)
    ).collect()
    output_table = pa.concat_tables(
        map(pq.read_table, tmp_path.glob("commit=*/*.parquet"))
    )
    assert unpack_tokens(output_table, 2048) == count_tokens_by_position(
        [(doc_id, row["text"]) for doc_id, row in documents.items()], ids_of
    )
    checksums = {
        row["sequence_id"]: zlib.crc32(row["input_ids"])
        for row in output_table.to_pylist()
    }
    assert sorted((row.sequence_id, row.ids_crc32) for row in manifest_rows) == sorted(
        checksums.items()
    )
    assert sum(row.n_tokens for row in manifest_rows) > 0.99 * 2048 * len(manifest_rows)


def test_best_fit_handles_edge_cases_across_multiple_pools(
    spark, odd_docs, no_docs, encoder, ids_of
):
    with spark_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 2):
        table = pack_best_fit(odd_docs, encoder, length=100, pool_tokens=300).toArrow()
    assert unpack_tokens(table, 100) == count_tokens_by_position(EDGE_CASE_ROWS, ids_of)
    assert len(table["sequence_id"].unique()) == table.num_rows
    assert pack_best_fit(no_docs, encoder).collect() == []


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=dimensions)))
    distances = hilbert_distance(cells, bits)
    assert sorted(distances) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[distances.argsort()], axis=0)).sum(axis=1) == 1).all()


def assert_no_gaps(segments: list, length: int) -> None:
    global_offset = 0
    for segment in sorted(
        segments, key=lambda segment: (segment.sequence_id, segment.offset)
    ):
        assert (
            divmod(global_offset, length) == (segment.sequence_id, segment.offset)
            and 0 < segment.length <= length - segment.offset
        )
        global_offset += segment.length


def test_segments_cover_every_document(spark, data_dir, documents, ids_of):
    segments = jobs.pack_similar_documents(spark, data_dir).orderBy("start").collect()
    doc_offsets = defaultdict(int)
    tokens_by_doc = {
        doc_id: np.array(ids_of(row["text"]), "<u4")
        for doc_id, row in documents.items()
    }
    for segment in segments:
        tokens = tokens_by_doc[segment.doc_id]
        assert (segment.start, segment.doc_tokens) == (
            doc_offsets[segment.doc_id],
            len(tokens),
        )
        assert segment.ids_crc32 == zlib.crc32(
            tokens[segment.start : segment.start + segment.length].tobytes()
        )
        doc_offsets[segment.doc_id] += segment.length
    assert doc_offsets == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    assert_no_gaps(segments, 2048)


def test_curve_packing_handles_edge_cases_and_empty_input(
    odd_docs, no_docs, encoder, ids_of
):
    packed_df = pack_along_curve(odd_docs, encoder, length=100).orderBy(
        "sequence_id", "offset"
    )
    segments = packed_df.collect()
    assert_no_gaps(segments, 100)
    assert (
        segments
        == pack_along_curve(odd_docs.coalesce(1), encoder, 100)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    actual_tokens = (
        (segment.doc_id, *indexed_token)
        for segment in segments
        for indexed_token in enumerate(
            np.frombuffer(segment.ids, "<u4").tolist(), segment.start
        )
    )
    assert Counter(actual_tokens) == count_tokens_by_position(EDGE_CASE_ROWS, ids_of)

    sequences = [
        row.input_ids
        for row in assemble_sequences(packed_df, 100).orderBy("sequence_id").collect()
    ]
    assert b"".join(sequences) == b"".join(segment.ids for segment in segments).ljust(
        400 * len(sequences), b"\0"
    )
    assert pack_along_curve(no_docs, encoder).collect() == []


def test_similar_documents_are_packed_adjacently(spark, encoder):
    texts = [
        generate_text(i % 20, 200) + " " + generate_text(100 + i, 4) for i in range(200)
    ]
    segments_df = (
        pack_along_curve(make_numbered_corpus(spark, texts), encoder)
        .filter("start = 0")
        .orderBy("sequence_id", "offset")
    )
    topic_ids = [segment.doc_id % 20 for segment in segments_df.collect()]
    assert np.mean(np.diff(topic_ids) == 0) > 0.6


def test_repeated_documents_are_packed_in_later_curve_passes(spark, no_docs, encoder):
    rows = [
        (doc_id, generate_text(seed, 30))
        for seed, doc_id in enumerate([None, *range(39)])
    ]
    mixed_df = corpus(spark, rows + rows[:20] + rows[:5]).repartition(4)
    segments = (
        pack_along_curve(mixed_df, encoder, length=200, laps=True)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    assert_no_gaps(segments, 200)
    doc_order = [segment.doc_id for segment in segments if segment.start == 0]
    assert doc_order == [
        doc_id
        for n_rows in (40, 20, 5)
        for doc_id in doc_order[:40]
        if doc_id in dict(rows[:n_rows])
    ]
    assert (
        len(doc_order) == 65
        and pack_along_curve(no_docs, encoder, laps=True).collect() == []
    )


@pytest.mark.parametrize("laps", [False, True])
def test_duplicate_rows_do_not_skew_partitions(spark, encoder, laps):
    duplicates_df = corpus(spark, [(1, "the same")] * 2000).repartition(8)
    assert largest_task_share(pack_along_curve(duplicates_df, encoder, laps=laps)) < 0.5


def test_segments_are_unchanged_without_broadcast_joins(odd_docs, encoder, monkeypatch):
    broadcast_result = (
        pack_along_curve(odd_docs, encoder).orderBy("sequence_id", "offset").collect()
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    assert (
        pack_along_curve(odd_docs, encoder).orderBy("sequence_id", "offset").collect()
        == broadcast_result
    )
