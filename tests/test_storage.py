"""Test scratch storage, broadcast size limits and atomic commits."""

from types import SimpleNamespace
from urllib.parse import urlparse

import numpy as np
import pytest

from moodmill import sharing
from moodmill.sources.commits import CommitLog, commit_table
from moodmill.sources.storage import materialize, scratch_path


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(
        urlparse(file).path.startswith(urlparse(checkpoint_dir).path) for file in files
    )


def test_scratch_path_falls_back_to_warehouse_without_checkpoint_dir():
    context = SimpleNamespace(getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "hdfs://store/warehouse"}, sparkContext=context
    )
    assert scratch_path(session, "numbers").startswith("hdfs://store/warehouse/")


def test_broadcast_rejects_oversized_values(spark, monkeypatch):
    monkeypatch.setattr(sharing, "MAX_SHARED_BYTES", 10_000)
    assert (
        sharing.share(spark, {"weights": np.zeros(1000)}).value["weights"].size == 1000
    )
    for value in ({"weights": np.zeros(2000)}, "x" * 20_000):
        with pytest.raises(ValueError, match="bytes"):
            sharing.share(spark, value)


def test_failed_commit_is_not_visible_to_readers(spark, tmp_path):
    commit_table(spark.range(2), str(tmp_path))
    with pytest.raises(KeyError), CommitLog(
        spark, str(tmp_path)
    ).commit() as staged_commit:
        spark.range(5).write.mode("append").parquet(staged_commit.path)
        raise KeyError
    assert (
        CommitLog(spark, str(tmp_path)).rows("id bigint").count()
        == spark.read.parquet(str(tmp_path)).count()
        == 2
    )


def test_conflicting_concurrent_commit_is_rejected(spark, tmp_path):
    with pytest.raises(FileExistsError, match="another writer"), CommitLog(
        spark, str(tmp_path)
    ).commit("slow"):
        commit_table(spark.range(2), str(tmp_path), "fast")


def test_commit_rejects_path_traversal_in_label(spark, tmp_path):
    with pytest.raises(ValueError, match="label"):
        commit_table(spark.range(2), str(tmp_path), "../outside")
