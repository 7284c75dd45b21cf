"""Corpus jobs: each takes ``(spark, data_dir)`` and applies one operator to whole tables.

``data_dir`` contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic) for a subset of
the documents, and ``pages`` (page_id, url, html), each stored as ``<name>.parquet``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.llm.best_fit_packing import pack_best_fit, write_packed
from moodmill.llm.curriculum import plan_mix, assign_schedules_round_robin
from moodmill.llm.curve_packing import pack_along_curve
from moodmill.llm.documents import read_corpus
from moodmill.llm.exact_dedup import find_exact_duplicates
from moodmill.llm.language_id import fit_language_model, identify_languages
from moodmill.llm.personal_data import (
    PATTERNS,
    annotated_sentences,
    find_personal_data,
    fit_tagger,
)
from moodmill.llm.quality_rules import apply_rules
from moodmill.llm.simhash import find_near_duplicates
from moodmill.llm.site_quality import (
    fit_quality_classifier,
    score_quality,
    parse_web_pages,
)
from moodmill.llm.token_ids import DocumentEncoder
from moodmill.llm.toxicity import fit_toxicity_model, score_toxicity
from moodmill.plans import resolve_output_folder

# Weights at the start, middle and end of training. The schedules integrate to 3, 1 and 2.
SCHEDULES = ((4.0, 3.0, 2.0), (0.5, 1.0, 1.5), (1.5, 2.0, 2.5))
MIX_BUDGET = 1.5
MAX_EPOCHS = 2

END_ID = 1
SEQUENCE_LENGTH = 2048


def score_site_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document and web page from its text, host and path.

    Each row has either a ``doc_id`` or a ``page_id``. Documents have no URL, so their source is used as the host and
    their language as the path.
    """
    docs = read_corpus(spark, data_dir)
    classifier = fit_quality_classifier(docs, read_corpus(spark, data_dir, "labels"))
    docs_as_pages = docs.select(
        "doc_id", "text", F.col("source").alias("host"), F.col("lang").alias("path")
    )
    combined = docs_as_pages.unionByName(
        parse_web_pages(read_corpus(spark, data_dir, "pages")), allowMissingColumns=True
    )
    return score_quality(combined, classifier, ids=("doc_id", "page_id"))


def write_token_matrices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_path: str | None = None,
    length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Write all documents as best-fit packed matrices, and return a manifest of the sequences with row checksums."""
    packed = pack_best_fit(
        read_corpus(spark, data_dir),
        DocumentEncoder.load(spark, END_ID, tokenizer_path),
        length,
    )
    checksums = {
        "ids_crc32": F.crc32("input_ids"),
        "positions_crc32": F.crc32("position_ids"),
    }
    return write_packed(
        packed.withColumns(checksums), resolve_output_folder(spark, out_dir)
    ).drop("input_ids", "position_ids")


def plan_curriculum_mix(
    spark: SparkSession,
    data_dir: str,
    schedules: Sequence[Sequence[float]] = SCHEDULES,
    budget: float = MIX_BUDGET,
    max_epochs: int = MAX_EPOCHS,
) -> DataFrame:
    """Return the number of words sampled from each document, ordered by first appearance in training."""
    docs = read_corpus(spark, data_dir)
    plan = plan_mix(
        docs, assign_schedules_round_robin(docs, schedules), budget, max_epochs
    )
    bounds = {
        "first_position": F.array_min("positions"),
        "last_position": F.array_max("positions"),
    }
    return (
        plan.withColumns(bounds)
        .drop("positions", "text_hash")
        .orderBy(F.asc_nulls_last("first_position"), "doc_id")
    )


def pack_similar_documents(
    spark: SparkSession,
    data_dir: str,
    tokenizer_path: str | None = None,
    length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Pack similar documents into the same sequences, and return the pieces with a checksum of their token ids."""
    encoder = DocumentEncoder.load(spark, END_ID, tokenizer_path)
    return with_checksums(
        pack_along_curve(read_corpus(spark, data_dir), encoder, length)
    ).drop("ids")


def with_checksums(pieces: DataFrame) -> DataFrame:
    crc = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        crc,
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
        "ids",
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans as ``kind:start:end``, with counts and a digest of the pattern matches."""
    detections = find_personal_data(
        read_corpus(spark, data_dir), fit_tagger(annotated_sentences(spark))
    )
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
        )

    digest = F.sha2(format_spans(pattern_spans), 256).alias("base_sha256")
    return detections.select(
        "doc_id",
        *map(count_spans, PATTERNS),
        digest,
        format_spans(F.col("spans")).alias("spans"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules to each document. ``base_failed`` flags those that are too short or too repetitive."""
    return apply_rules(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("broken_rules", F.lit(["too_short", "repeated_words"])).alias(
            "base_failed"
        ),
        "kept",
        F.concat_ws(",", "broken_rules").alias("broken_rules"),
    )


def report_near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Report each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicates(read_corpus(spark, data_dir), shingle_words, radius)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    ).drop("text_hash")


def report_toxicity(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score each document for toxicity. A quarter of the labels are held out from training for evaluation."""
    docs = read_corpus(spark, data_dir)
    held_out = _in_fold(2, n_folds=4)
    model = fit_toxicity_model(
        docs, read_corpus(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
        F.concat_ws(",", F.sort_array(F.array_distinct("matches.term"))).alias("terms"),
    )


def report_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group and the document retained from that group."""
    return find_exact_duplicates(read_corpus(spark, data_dir)).drop(
        "n_chunks", "text_hash"
    )


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are held out from training for evaluation."""
    docs = read_corpus(spark, data_dir)
    held_out = _in_fold(1, n_folds=3)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "entropy"
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)
