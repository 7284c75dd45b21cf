"""Pipeline from raw documents to packed training sequences: language filtering, deduplication, mixing, packing.

Each stage is a function of ``(spark, docs, sf_dir)`` that processes the full output of the previous stage. Every
stage except the last preserves its input columns. To run the whole pipeline::

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <new output folder>
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from moodmill.llm import jobs
from moodmill.llm.curriculum import (
    plan_mix,
    assign_schedules_round_robin,
    apply_mix_plan,
)
from moodmill.llm.curve_packing import pack_along_curve
from moodmill.llm.documents import read_corpus
from moodmill.llm.exact_dedup import drop_exact_duplicates
from moodmill.llm.language_id import fit_language_model, filter_by_language_score
from moodmill.llm.simhash import drop_near_duplicates
from moodmill.llm.token_ids import DocumentEncoder
from moodmill.sources.storage import materialize


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text matches none of the languages labelled in the corpus."""
    return filter_by_language_score(docs, fit_language_model(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents with identical text, keeping the one with the largest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target and arrange the documents in training order."""
    plan = plan_mix(
        docs,
        assign_schedules_round_robin(docs, jobs.SCHEDULES),
        jobs.MIX_BUDGET,
        jobs.MAX_EPOCHS,
    )
    return apply_mix_plan(docs, plan)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row of the mix and pack similar documents together, keeping repeats of a document apart."""
    encoder = DocumentEncoder.load(spark, jobs.END_ID)
    return jobs.with_checksums(
        pack_along_curve(docs, encoder, jobs.SEQUENCE_LENGTH, laps=True)
    )


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mix_sources", mix_sources),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing intermediate results in the shared scratch directory."""
    docs = read_corpus(spark, sf_dir)
    *upstream_stages, (_, final_stage) = STAGES
    for name, stage in upstream_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the pieces")
    options = parser.parse_args()
    run(SparkSession.builder.getOrCreate(), options.data_dir).write.parquet(
        options.output
    )
