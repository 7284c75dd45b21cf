"""Test jobs that have a reference SQL file against DuckDB on real, edge-case and empty tables."""

from pathlib import Path

import pytest

from moodmill import plans
from moodmill.cli import discover_jobs
from moodmill.operators import joins
from moodmill.plans.sql import load_job_sql
from tests.helpers import assert_same_rows, collect_rows, run_duckdb_query

SQL_FILES = sorted(
    path
    for path in Path(plans.__file__).parent.glob("*/*.sql")
    if path.parent.name != "shared_sql"
)


@pytest.mark.parametrize(
    "name", ["get_batch", "publish_messages", "check_run_configs", "stream_from_latest"]
)
def test_salted_joins_match_reference_sql(spark, awkward_dir, monkeypatch, name):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    assert_same_rows(
        collect_rows(discover_jobs()[name](spark, awkward_dir)),
        run_duckdb_query(awkward_dir, load_job_sql(name)),
    )
