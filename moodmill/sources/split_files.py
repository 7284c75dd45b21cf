"""Read and validate the publisher's input: JSON files that each contain one array of labelled records.

Files are loaded into a DataFrame with one row per file (``file_id``, ``dataset``, ``split``, ``file_text``), so
they are parsed in parallel and a malformed file does not affect the others.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions.examples import is_known_split, is_valid_label
from moodmill.functions.once import pushdown_barrier
from moodmill.functions.parsing import STRICT_JSON_OPTIONS
from moodmill.operators.joins import join_lookup
from moodmill.operators.ordering import OrderSpec, with_ordinal
from moodmill.sources.storage import materialize

# Field names match the source files. The label id stays a variant until its type is checked.
RECORD_SCHEMA = (
    "struct<Sentence: string, Sentiment: string, Encoded_sentiment: variant>"
)

# Matches integer field values of more than 38 digits, which a variant would round. Quotes inside a JSON string
# are always backslash-escaped, so the pattern cannot match string contents.
_LONG_NUMBER_PATTERN = r'("(?<=\w")\s*:\s*)(-?[1-9][0-9]{38,})(?=\s*[,}])'

REJECTS_SCHEMA = (
    "file_id bigint, dataset string, split string, record_no int, reason string"
)


def read_json_files(
    spark: SparkSession, paths: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Read one row per file from each ``paths[dataset][split]``, which may be a file, directory or glob.

    Each row includes the file's ``path``. Ids increase in path order, so a multi-file split is ordered by name.
    """
    split_dfs = (
        spark.read.text(path, wholetext=True).select(
            F.lit(dataset).alias("dataset"),
            F.lit(split).alias("split"),
            F.col("_metadata.file_path").alias("path"),
            F.col("value").alias("file_text"),
        )
        for dataset, split_paths in paths.items()
        for split, path in split_paths.items()
    )
    files_df = reduce(DataFrame.unionByName, split_dfs)
    join_keys = ["dataset", "split", "path"]
    ids_df = materialize(
        files_df.select(join_keys)
        .orderBy(join_keys)
        .withColumn("file_id", F.monotonically_increasing_id()),
        "ids",
    )
    return files_df.join(ids_df, join_keys).select(
        "file_id", "dataset", "split", "path", "file_text"
    )


def parse_split_files(files_df: DataFrame) -> DataFrame:
    """Replace ``file_text`` with parsed ``records``, which is null unless the text is exactly one JSON array.

    Each record has ``record_no``, ``sentence``, ``label`` and ``label_id``. Elements are parsed as variants, so a
    mistyped field or non-object element produces nulls only for that field or element.
    """
    quoted_json = F.regexp_replace("file_text", _LONG_NUMBER_PATTERN, '$1"$2"')
    # Wrap the text in an outer array so that a bare object or trailing content fails to parse.
    wrapped_json = F.concat(F.lit("["), quoted_json, F.lit("]"))
    values = pushdown_barrier(
        F.from_json(wrapped_json, "array<array<variant>>", STRICT_JSON_OPTIONS)
    )
    elements = F.when(F.array_size("values") == 1, F.get("values", 0)).try_cast(
        f"array<{RECORD_SCHEMA}>"
    )
    records = pushdown_barrier(F.transform(elements, _parse_record))
    return (
        files_df.withColumn("values", values)
        .withColumn("records", records)
        .drop("file_text", "values")
    )


def _parse_record(element: Column, record_no: Column) -> Column:
    label_id = element["Encoded_sentiment"]
    return F.struct(
        record_no.alias("record_no"),
        element["Sentence"].alias("sentence"),
        element["Sentiment"].alias("label"),
        F.when(
            F.schema_of_variant(label_id) == "BIGINT", label_id.try_cast("int")
        ).alias("label_id"),
    )


def is_complete(record: Column) -> Column:
    return (
        record["sentence"].isNotNull()
        & record["label"].isNotNull()
        & record["label_id"].isNotNull()
    )


def read_examples(parsed_df: DataFrame) -> DataFrame:
    """Explode the parsed files into one row per record."""
    return parsed_df.select("*", F.inline("records")).drop("records")


def filter_complete_records(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.withColumn("records", F.filter("records", is_complete))


def with_complete_count(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.withColumn(
        "n_complete", F.array_size(F.filter("records", is_complete))
    )


def number_in_file_order(files_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per record, with its ``ordinal`` within its group.

    Each file must contain only its ``n_complete`` complete records. Start offsets are computed from file metadata
    alone to avoid shuffling the records. ``files_df`` is scanned twice, so it should be materialized.
    """
    counts_df = files_df.select(*keys, "file_id", "n_complete")
    offsets_df = with_ordinal(
        counts_df, keys, OrderSpec("file_id"), "start", weight=F.col("n_complete")
    ).select("file_id", "start")
    joined_df = join_lookup(
        files_df,
        offsets_df,
        ["file_id"],
        salt_by="file_id",
        n_lookup_rows=counts_df.count(),
    )
    records_df = joined_df.select("*", F.posexplode("records").alias("index", "record"))
    ordinal = (F.col("start") + F.col("index")).alias("ordinal")
    return records_df.select(*files_df.drop("records").columns, "record.*", ordinal)


def rejects(parsed_df: DataFrame) -> DataFrame:
    """Return rejected files and records with a ``reason``. ``record_no`` is null when the whole file is rejected."""
    file_reason = _file_reject_reason()
    incomplete_record_nos = F.filter("records", lambda record: ~is_complete(record))[
        "record_no"
    ]
    record_nos = F.when(file_reason.isNull(), incomplete_record_nos).otherwise(
        F.array(F.lit(None).cast("int"))
    )
    reason = F.coalesce(file_reason, F.lit("incomplete")).alias("reason")
    return parsed_df.select("*", F.explode(record_nos).alias("record_no"), reason).drop(
        "records"
    )


def validate_split_files(parsed_df: DataFrame) -> DataFrame:
    """Return each file's validation status, with counts of records that would break the publisher or the model."""

    def has_invalid_label(record: Column) -> Column:
        return is_complete(record) & ~is_valid_label(record["label_id"])

    checked_df = parsed_df.withColumns(
        {
            "incomplete": F.filter("records", lambda record: ~is_complete(record))[
                "record_no"
            ],
            "bad_label": F.filter("records", has_invalid_label)["record_no"],
        }
    )
    first_bad_record = F.least(F.get("incomplete", 0), F.get("bad_label", 0))
    status = (
        _file_reject_reason()
        .when(F.array_size("records") == 0, "empty")
        .when(first_bad_record.isNotNull(), "bad_records")
        .otherwise("ok")
    )
    return checked_df.select(
        "file_id",
        status.alias("status"),
        F.array_size("records").alias("n_records"),
        F.array_size("incomplete").alias("n_incomplete"),
        F.array_size("bad_label").alias("n_bad_label"),
        first_bad_record.alias("first_bad_record"),
    )


def _file_reject_reason() -> Column:
    is_unknown_split = ~is_known_split().eqNullSafe(True)
    return F.when(is_unknown_split, "unknown_split").when(
        F.col("records").isNull(), "unreadable"
    )
