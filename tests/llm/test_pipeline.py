"""Integration tests checking that each corpus pipeline stage's output propagates to the next stage."""

from collections import Counter

import corpus_pipeline
from moodmill.sources.storage import materialize
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, corpus


def test_stages_handle_edge_cases(spark, odd_docs):
    docs_df = odd_docs.unionByName(
        corpus(spark, [(20, LONG_TEXT + " and one more word", "en", "web")])
    )
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == odd_docs.dtypes
        docs_df = materialize(stage(spark, docs_df, ""), name)
        ids_by_stage[name] = Counter(
            row.doc_id for row in docs_df.collect() if row.asDict().get("start", 0) == 0
        )

    assert Counter(row[0] for row in EDGE_CASE_ROWS) - ids_by_stage[
        "language_id"
    ] == Counter([1, 2, 3, 10])
    assert ids_by_stage["language_id"] - ids_by_stage["exact_dedup"] == Counter([-7, 4])
    assert ids_by_stage["exact_dedup"] - ids_by_stage["near_dedup"] == Counter([20])
    assert (
        ids_by_stage["mix_sources"].keys() <= ids_by_stage["near_dedup"].keys()
        and ids_by_stage["mix_sources"] - ids_by_stage["near_dedup"]
    )
    assert ids_by_stage["pack"] == ids_by_stage["mix_sources"]


def test_pipeline_end_to_end(spark, data_dir, documents):
    segments = corpus_pipeline.run(spark, data_dir).drop("ids").collect()
    doc_counts = Counter(segment.doc_id for segment in segments if segment.start == 0)
    assert (
        len({documents[doc_id]["text"] for doc_id in doc_counts})
        == len(doc_counts)
        > 0.75 * len(documents)
    )
    assert set(doc_counts.values()) == {1, 2}
    assert len({(segment.sequence_id, segment.doc_id) for segment in segments}) == len(
        segments
    )
    assert sum(segment.length for segment in segments) == sum(
        segment.doc_tokens for segment in segments if segment.start == 0
    )


def test_pipeline_handles_empty_table(spark, no_docs, tmp_path):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
