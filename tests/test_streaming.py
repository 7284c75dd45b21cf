"""Test that streaming results are unaffected by micro-batch boundaries, stops, crashes and restarts."""

import os
import time
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from moodmill.functions.examples import is_topic_in_splits
from moodmill.models.pretrained import read_linear_model
from moodmill.models.store import load_model
from moodmill.operators.batching import project_examples, unbatch
from moodmill.operators.messages import MESSAGE_KEY, PAYLOAD_COLUMNS, parse_messages
from moodmill.plans.sql import load_job_sql
from moodmill.plans.streaming import jobs
from moodmill.plans.streaming.jobs import (
    SUBSCRIBED_AT,
    stream_collate_batches,
    stream_from_latest,
)
from moodmill.sources.storage import StoragePath
from moodmill.sources.tables import stream_table
from moodmill.sources.topics import TRACED_ARRAYS, FileTopics
from moodmill.streaming import consumer
from moodmill.streaming.landing import LandingJob
from moodmill.streaming.learning import OnlineTrainer
from moodmill.streaming.monitoring import OffsetTracker
from moodmill.streaming.publishing import Collator, FilePublisher
from tests.awkward import payload, write_table
from tests.brute_force import example_key, load_reference_tables
from tests.helpers import (
    assert_same_rows,
    collect_rows,
    run_duckdb_query,
    read_table_rows,
)


def stream_one_file_per_trigger(
    spark, data_dir: str, table_name: str = "topic_messages"
):
    return stream_table(spark, data_dir, table_name, files_per_trigger=1)


def message(offset: int, days: int = 0) -> tuple:
    return (
        "a_test",
        0,
        offset,
        None,
        payload(("a", "x", 0)),
        SUBSCRIBED_AT + timedelta(days=days),
    )


@pytest.fixture
def drain_with_crashes(monkeypatch):
    """Return a function that drains a stream, restarting with a new job after each injected crash.

    ``before`` and ``after`` list the 1-based commit attempts that fail just before or after the rename.
    """

    def drain(job_factory, stream, before=(2,), after=(3,)):
        original_rename = StoragePath.rename_to
        attempts = []

        def flaky_rename(source, target):
            attempts.append(target)
            if len(attempts) in before:
                raise OSError("crashed before the commit")
            original_rename(source, target)
            if len(attempts) in after:
                raise OSError("crashed after the commit")

        with monkeypatch.context() as patch:
            patch.setattr(StoragePath, "rename_to", flaky_rename)
            for _ in (*before, *after):
                with pytest.raises(StreamingQueryException, match="crashed"):
                    job_factory().drain(stream)
            job = job_factory()
            job.drain(stream)
        return job

    return drain


@pytest.mark.parametrize(
    "broadcast_limit",
    [consumer.MAX_BROADCAST_BITMAPS, 0],
    ids=["broadcast", "shuffled"],
)
def test_landing_job_recovers_from_crashes(
    spark, awkward_dir, tmp_path, drain_with_crashes, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(consumer, "MAX_BROADCAST_BITMAPS", broadcast_limit)
    landing = drain_with_crashes(
        lambda: LandingJob(spark, str(tmp_path)),
        stream_one_file_per_trigger(spark, awkward_dir),
    )
    landed = collect_rows(
        landing.rows().select(*MESSAGE_KEY, "is_valid", *PAYLOAD_COLUMNS)
    )
    assert_same_rows(landed, run_duckdb_query(awkward_dir, load_job_sql("land_stream")))


def test_bitmap_deduplication_tracks_each_offset_separately(spark, tmp_path):
    offsets = [*range(70), *range(32760, 32780), 2**63 - 1]
    for run_no, incoming_offsets in enumerate((offsets[::3], offsets), 1):
        write_table(
            tmp_path, "topic_messages", [message(offset) for offset in incoming_offsets]
        )
        landing = LandingJob(spark, str(tmp_path / "landed"), run_no=run_no)
        landing.drain(stream_table(spark, tmp_path, "topic_messages"))
    landed = sorted(landing.rows().select("msg_offset", "landed_in").collect())
    assert landed == [
        (offset, 2 if index % 3 else 1) for index, offset in enumerate(offsets)
    ]

    files = sorted((tmp_path / "landed" / "table").rglob("*"))
    LandingJob(spark, str(tmp_path / "landed"), run_no=3).drain(
        stream_table(spark, tmp_path, "topic_messages")
    )
    assert sorted((tmp_path / "landed" / "table").rglob("*")) == files


def test_micro_batch_writes_only_changed_bitmaps_between_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(consumer, "MERGED_COMMITS", 4)
    initial_offsets = [bitmap_no << 15 for bitmap_no in range(99)]
    landing = LandingJob(spark, str(tmp_path / "landed"))
    bitmaps_written = []
    for offsets in (
        initial_offsets,
        initial_offsets[:1],
        [1, 2],
        [3],
        [*initial_offsets, 1, 3, 4],
        [2, 4],
    ):
        write_table(tmp_path, "topic_messages", list(map(message, offsets)))
        landing.drain(stream_table(spark, tmp_path, "topic_messages"))
        bitmaps_written.append(landing.state("seen", "bitmap_no bigint").count())
    assert bitmaps_written == [99, 0, 1, 99, 1, 0]
    assert sorted(row.msg_offset for row in landing.rows().collect()) == sorted(
        [*initial_offsets, 1, 2, 3, 4]
    )


def test_new_rows_are_visible_to_sql_while_stream_runs(spark, tmp_path):
    def wait_for_row_count(expected: int) -> None:
        deadline = time.monotonic() + 120
        while spark.sql("SELECT count(*) FROM live_batches").first()[0] != expected:
            assert query.isActive and time.monotonic() < deadline
            time.sleep(0.2)

    source_dir = tmp_path / "inbox"
    landing = LandingJob(spark, str(tmp_path / "landed"), "live_batches")
    query = landing.start(
        FileTopics(spark, str(source_dir)).create().stream(), every="200 milliseconds"
    )
    try:
        wait_for_row_count(0)
        for total in (4, 9):
            write_table(
                tmp_path / "outside",
                "topic_messages",
                [message(offset) for offset in range(total)],
            )
            (tmp_path / "outside").rename(source_dir / f"arrival-{total}")
            wait_for_row_count(total)
    finally:
        query.stop()
    assert not query.isActive
    LandingJob(spark, str(tmp_path / "landed"), "live_batches")
    with pytest.raises(ValueError, match="exists already"):
        LandingJob(spark, str(tmp_path / "elsewhere"), "live_batches")


def test_file_with_old_modification_time_is_still_read(spark, tmp_path):
    landing = LandingJob(spark, str(tmp_path / "landed"))
    write_table(tmp_path, "topic_messages", [message(0)])
    landing.drain(stream_table(spark, tmp_path, "topic_messages"))
    write_table(tmp_path, "topic_messages", [message(1)])
    os.utime(tmp_path / "topic_messages.parquet" / "part-3.parquet", (1, 1))
    landing.drain(stream_table(spark, tmp_path, "topic_messages"))
    assert landing.rows().count() == 2


def test_missing_log_path_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no message log"):
        FileTopics(spark, str(tmp_path / "absent")).stream()
    assert not (tmp_path / "absent").exists()


def test_starting_offsets_stay_fixed_across_restarts(spark, tmp_path):
    write_table(
        tmp_path,
        "topic_messages",
        [message(3, days=-1), message(5), message(6, days=-9)],
    )
    stream_from_latest(spark, str(tmp_path), out_dir=tmp_path / "out")
    write_table(tmp_path, "topic_messages", [message(4, days=1), message(7, days=-1)])
    landed = stream_from_latest(spark, str(tmp_path), out_dir=tmp_path / "out")
    assert sorted(row.msg_offset for row in landed.collect()) == [5, 6, 7]


def test_offset_tracker_recovers_from_crashes(
    spark, awkward_dir, tmp_path, drain_with_crashes
):
    job = drain_with_crashes(
        lambda: OffsetTracker(spark, str(tmp_path)),
        stream_one_file_per_trigger(spark, awkward_dir),
    )
    assert_same_rows(
        collect_rows(job.progress()),
        run_duckdb_query(awkward_dir, load_job_sql("stream_ready_offsets")),
    )


def test_online_training_after_crashes_matches_uninterrupted_run(
    spark, awkward_dir, tmp_path, drain_with_crashes
):
    model = read_linear_model(spark, awkward_dir, "base")
    stream = stream_one_file_per_trigger(spark, awkward_dir).filter(
        is_topic_in_splits("train")
    )

    def make_trainer(name: str) -> OnlineTrainer:
        return OnlineTrainer(spark, str(tmp_path / name), model, groups_per_trigger=2)

    baseline = make_trainer("calm")
    baseline.drain(stream)
    recovered = drain_with_crashes(lambda: make_trainer("shaken"), stream)

    scores = collect_rows(recovered.rows())
    assert_same_rows(scores, collect_rows(baseline.rows()))
    assert sorted(map(example_key, scores)) == sorted(
        map(example_key, load_reference_tables(awkward_dir).examples("train"))
    )
    (learner, (version, n_trained)), (expected, _) = (
        recovered.current(),
        baseline.current(),
    )
    assert {row["model_version"] for row in scores} == set(
        range(version)
    ) and version == 6
    assert learner.model.parameters.tolist() == expected.model.parameters.tolist()
    assert (
        load_model(spark, recovered.model_dir).parameters.tolist()
        == expected.model.parameters.tolist()
    )
    assert n_trained == len(scores)


def assert_offsets_have_no_gaps(topics: FileTopics) -> None:
    offsets_by_topic = defaultdict(list)
    for row in collect_rows(topics.read()):
        offsets_by_topic[row["topic"]].append(row["msg_offset"])
    assert all(
        sorted(offsets) == list(range(len(offsets)))
        for offsets in offsets_by_topic.values()
    )


def test_file_publisher_recovers_from_crashes(
    spark, awkward_dir, tmp_path, drain_with_crashes
):
    topics = FileTopics(spark, str(tmp_path / "topics"))
    stream = stream_one_file_per_trigger(spark, awkward_dir, "split_files")
    job = drain_with_crashes(
        lambda: FilePublisher(spark, str(tmp_path), topics),
        stream,
        before=(3,),
        after=(1, 5),
    )
    published = parse_messages(topics.read()).selectExpr(
        "origins[0].source_id AS file_id", "batch_id", "topic", *PAYLOAD_COLUMNS
    )
    assert_same_rows(
        collect_rows(published),
        run_duckdb_query(awkward_dir, load_job_sql("stream_publish_files")),
    )
    assert_offsets_have_no_gaps(topics)

    expected = Counter()
    for result in run_duckdb_query(awkward_dir, load_job_sql("validate_split_files")):
        is_file_rejected = result["status"] in ("unknown_split", "unreadable")
        expected += (
            {result["status"]: 1}
            if is_file_rejected
            else {"incomplete": result["n_incomplete"]}
        )
    assert Counter(row["reason"] for row in collect_rows(job.rejects())) == expected


def test_collator_buffers_partial_batches_across_triggers(
    spark, awkward_dir, tmp_path, drain_with_crashes
):
    records = read_table_rows(awkward_dir, "feedback")
    topics = FileTopics(spark, str(tmp_path / "topics"))
    chunks = [records[:150], records[150:157], records[157:]]
    crashes_before = [(2,), (), (1,)]
    crashes_after = [(), (1, 2), ()]
    for chunk, before, after in zip(chunks, crashes_before, crashes_after):
        write_table(tmp_path, "feedback", chunk)
        stream = project_examples(stream_table(spark, tmp_path, "feedback"))
        job = drain_with_crashes(
            lambda: Collator(spark, str(tmp_path / "collator"), topics),
            stream,
            before,
            after,
        )
        assert parse_messages(topics.read()).filter("n_examples != 4").isEmpty()
    job.flush()
    job.flush()

    expected = [
        record for record in records if record["split"] in ("train", "val", "test")
    ]
    published = collect_rows(
        unbatch(parse_messages(topics.read()), ["topic"], TRACED_ARRAYS)
    )
    assert len(published) == len(expected)
    assert {
        row["origin"]["source_id"]: (row["topic"], row["sentence"], row["label_id"])
        for row in published
    } == {
        row["record_id"]: (
            f"{row['dataset']}_{row['split']}",
            row["sentence"],
            row["encoded_sentiment"],
        )
        for row in expected
    }
    chunk_by_record_id = {
        record["record_id"]: index
        for index, chunk in enumerate(chunks)
        for record in chunk
    }
    ordinals_by_topic = defaultdict(list)
    for row in collect_rows(job.placements()):
        ordinals_by_topic[row["topic"]].append(
            (chunk_by_record_id[row["record_id"]], 4 * row["batch_id"] + row["pos"])
        )
    assert all(
        [ordinal for _, ordinal in sorted(pairs)] == list(range(len(pairs)))
        for pairs in ordinals_by_topic.values()
    )
    assert parse_messages(topics.read()).filter("batch_id != msg_offset").isEmpty()


def test_records_after_flush_start_new_batch(spark, tmp_path):
    for record_ids in ((1, 2, 3), (4,)):
        write_table(
            tmp_path,
            "feedback",
            [(record_id, "d", "val", "a", "x", 0) for record_id in record_ids],
        )
        batch_assignments = stream_collate_batches(
            spark, str(tmp_path), batch_size=2, out_dir=tmp_path / "out"
        )
    assert sorted(batch_assignments.drop("topic").collect()) == [
        (1, 0, 0),
        (2, 0, 1),
        (3, 1, 0),
        (4, 2, 0),
    ]
