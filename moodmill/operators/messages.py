"""Serialize and parse messages. Each mini-batch is one UTF-8 JSON object with three aligned arrays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.functions.examples import NUM_LABELS, is_usable
from moodmill.functions.once import pushdown_barrier
from moodmill.functions.parsing import STRICT_JSON_OPTIONS, try_decode_utf8
from moodmill.operators.batching import BATCH_ARRAYS, unbatch

PARTITION_KEY = ("topic", "partition_no")
MESSAGE_KEY = (*PARTITION_KEY, "msg_offset")
EXAMPLE_KEY = (*MESSAGE_KEY, "pos")

PAYLOAD_COLUMNS = tuple(BATCH_ARRAYS.values())
PAYLOAD_SCHEMA = "sentences array<string>, labels array<string>, label_ids array<int>"


def encode_messages(batches: DataFrame) -> DataFrame:
    """Replace each batch's arrays with a JSON ``msg_value``, and add its decimal ``batch_id`` as ``msg_key``."""
    return batches.withColumns(
        {
            "msg_key": F.col("batch_id").cast("string").cast("binary"),
            "msg_value": F.to_json(F.struct(*PAYLOAD_COLUMNS)).cast("binary"),
        }
    ).drop(*PAYLOAD_COLUMNS)


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Keep one row per message. Each task deduplicates map-side before the shuffle."""
    return messages.dropDuplicates(list(MESSAGE_KEY))


def decode_envelope(messages: DataFrame) -> DataFrame:
    """Add ``key_text`` and ``value_text`` (null for invalid UTF-8), and the value size as ``n_bytes``."""
    return messages.withColumns(
        {
            "key_text": try_decode_utf8(F.col("msg_key")),
            "value_text": try_decode_utf8(F.col("msg_value")),
            "n_bytes": F.length("msg_value"),
        }
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each ``msg_value``. Invalid messages are retained and never fail the job.

    Adds ``batch_id`` (parsed from the key, if numeric), ``status`` and the columns of
    :func:`project_payload`. The first matching status applies:

    * ``empty``: the value is null or has zero length;
    * ``malformed``: the value is not a UTF-8 JSON object;
    * ``bad_field``: an array is missing or has the wrong type, or a label id is not a 32-bit integer;
    * ``bad_length``: the arrays are empty or differ in length;
    * ``valid``.
    """
    options = {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "rejected"}
    payload = F.from_json("value_text", f"{PAYLOAD_SCHEMA}, rejected string", options)
    parsed = decode_envelope(messages).withColumn("payload", pushdown_barrier(payload))
    with_status = parsed.withColumns(
        {"batch_id": parse_batch_id(), "status": _parse_status()}
    )
    return project_payload(with_status).drop("key_text", "value_text", "n_bytes")


def parse_batch_id() -> Column:
    """Parse ``msg_key`` as an integer if it consists of 1 to 18 ASCII digits; otherwise return null."""
    key = try_decode_utf8(F.col("msg_key"))
    return F.when(key.rlike(r"\A[0-9]{1,18}\z"), key.try_cast("bigint"))


def _parse_status() -> Column:
    n_sentences, n_labels, n_label_ids = (
        F.array_size(f"payload.{array}") for array in PAYLOAD_COLUMNS
    )
    matches_schema = (
        F.col("payload.rejected").isNull()
        & (n_sentences + n_labels + n_label_ids).isNotNull()
    )
    has_valid_lengths = (
        (n_sentences > 0) & (n_sentences == n_labels) & (n_sentences == n_label_ids)
    )
    # Only the few messages that fail schema validation are parsed again, to classify the error.
    return (
        F.when(
            matches_schema, F.when(has_valid_lengths, "valid").otherwise("bad_length")
        )
        .when(F.coalesce("n_bytes", F.lit(0)) == 0, "empty")
        .when(
            F.schema_of_variant(F.try_parse_json("value_text")).startswith("OBJECT"),
            "bad_field",
        )
        .otherwise("malformed")
    )


def project_payload(parsed: DataFrame) -> DataFrame:
    """Flatten ``payload`` into array columns (null for invalid messages), and add ``is_valid`` and ``n_examples``."""
    is_valid = F.col("is_valid")
    columns = {
        array: F.when(is_valid, F.col(f"payload.{array}")) for array in PAYLOAD_COLUMNS
    }
    columns["n_examples"] = F.when(
        is_valid, F.array_size("payload.sentences")
    ).otherwise(0)
    return (
        parsed.withColumn("is_valid", F.col("status") == "valid")
        .withColumns(columns)
        .drop("payload")
    )


def count_usable(num_labels: int = NUM_LABELS) -> Column:
    """Return the number of usable examples in a parsed message, or 0 if it is invalid."""
    usable = F.filter(
        "label_ids",
        lambda label_id, pos: is_usable(F.get("sentences", pos), label_id, num_labels),
    )
    return F.coalesce(F.array_size(usable), F.lit(0))


def message_examples(messages: DataFrame) -> DataFrame:
    """Explode valid messages into one row per example, keyed by :data:`EXAMPLE_KEY`."""
    return unbatch(parse_messages(messages), MESSAGE_KEY)
