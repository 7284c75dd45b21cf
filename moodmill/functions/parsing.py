"""Helpers for parsing untrusted bytes and JSON without failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Disable the non-standard JSON extensions that Spark's reader accepts by default.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def try_decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, returning null for malformed input."""
    return F.try_validate_utf8(content.cast("string"))
