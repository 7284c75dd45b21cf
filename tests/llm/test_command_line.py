"""Tests that corpus jobs can be run by name from the CLI and are documented in the guide."""

import runpy
import sys
from pathlib import Path

from moodmill.cli import get_module_jobs
from moodmill.llm import jobs
from tests.helpers import read_table_rows


def test_job_runs_from_command_line(spark, small_dir, tmp_path, monkeypatch):
    output_path = str(tmp_path / "verdicts")
    monkeypatch.setattr(
        sys,
        "argv",
        ["", "rule_verdicts", "--data-dir", small_dir, "--output", output_path],
    )
    runpy.run_module("moodmill.llm", run_name="__main__")
    assert spark.read.parquet(output_path).count() == len(
        read_table_rows(small_dir, "documents")
    )


def test_every_job_is_documented():
    guide = (Path(__file__).parents[2] / "docs" / "corpus.md").read_text(
        encoding="utf-8"
    )
    assert [
        name for name in get_module_jobs(jobs) if f"| `{name}` |" not in guide
    ] == []
