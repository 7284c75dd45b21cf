"""Job definitions: functions that take ``(spark, data_dir)``, read that directory's tables and return a DataFrame.

Job settings are keyword arguments. Jobs that write output accept ``out_dir``, which defaults to a new directory
under ``spark.checkpoint.dir``. Jobs expressible in SQL have an equivalent DuckDB query in an adjacent ``<job>.sql``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from moodmill.sources.storage import scratch_path


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    return str(out_dir).rstrip("/") if out_dir else scratch_path(spark, "job")
