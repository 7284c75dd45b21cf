"""Helpers for comparing Spark results against DuckDB and pure-Python references."""

import math
import shutil
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.sources.tables import SCHEMAS
from tests.awkward import write_table


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def run_duckdb_query(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM read_parquet('{files}')"
            )
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(
    actual: list[dict], expected: list[dict], tolerance: float = 1e-9
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats within ``tolerance``."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        assert all(
            _values_match(actual_row[name], expected_row[name], tolerance)
            for name in actual_row
        ), f"{actual_row} != {expected_row}"


def copy_with_replaced_table(
    data_dir: str, output_dir: Path, table_name: str, rows: list
) -> str:
    """Copy a data directory, replace one table's contents with ``rows``, and return the new path."""
    shutil.copytree(
        data_dir,
        output_dir,
        ignore=shutil.ignore_patterns(f"{table_name}.parquet"),
        dirs_exist_ok=True,
    )
    write_table(output_dir, table_name, rows)
    return str(output_dir)


@contextmanager
def spark_setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def physical_plan(df: DataFrame) -> str:
    with spark_setting(df.sparkSession, "spark.sql.maxMetadataStringLength", 10_000):
        return df._jdf.queryExecution().executedPlan().toString()


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage.

    AQE and automatic broadcast joins are disabled so that small inputs are not coalesced or broadcast.
    """
    spark = df.sparkSession
    with (
        spark_setting(spark, "spark.sql.adaptive.enabled", False),
        spark_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
    ):
        partition_ids = (
            df.select("*", F.spark_partition_id().alias("task_no"))
            .toArrow()["task_no"]
            .to_pylist()
        )
    return max(Counter(partition_ids).values()) / len(partition_ids)


def _sort_key(row: dict) -> str:
    return repr([None if isinstance(value, float) else value for value in row.values()])


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return type(left) is type(right) and left == right
