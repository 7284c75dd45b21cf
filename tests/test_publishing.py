"""Test retries and the invariants of shuffling, encoding and publishing, whose exact output is unspecified."""

import json
import math
from collections import defaultdict
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodmill import workflow
from moodmill.execution import task_count
from moodmill.operators import batching
from moodmill.operators.messages import PAYLOAD_COLUMNS, PAYLOAD_SCHEMA, parse_messages
from moodmill.operators.offsets import take_batches
from moodmill.plans.inputs import read_feedback_examples
from moodmill.plans.publishing import jobs
from moodmill.plans.sql import load_job_sql
from moodmill.plans.topics import jobs as topic_jobs
from moodmill.settings import Settings
from moodmill.sources.split_files import parse_split_files, with_complete_count
from moodmill.sources.storage import materialize
from moodmill.sources.tables import SCHEMAS, read_table
from moodmill.sources.topics import (
    ORIGINS_TYPE,
    PUBLISHED_ORDER,
    FileTopics,
    KafkaTopics,
    from_kafka_records,
    open_topics,
    to_kafka_records,
)
from tests.helpers import (
    assert_same_rows,
    collect_rows,
    largest_task_share,
    run_duckdb_query,
    read_table_rows,
)

BATCH_SCHEMA = f"topic string, batch_id bigint, {PAYLOAD_SCHEMA}"


def group_rows(rows: list[dict], *keys: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def assert_order(ordinals: list[int], shuffled: bool) -> None:
    """Assert that a group's ``ordinals``, given in load order, are 0..n-1, randomly permuted if ``shuffled``."""
    size = len(ordinals)
    assert (sorted(ordinals) if shuffled else ordinals) == list(range(size))
    if shuffled and size >= 100:
        assert abs(np.corrcoef(ordinals, range(size))[0, 1]) < 6 / math.sqrt(size)


def make_batches(spark, **topic_sizes: int):
    rows = [
        (topic, batch_id, ["a"], ["x"], [0])
        for topic, size in topic_sizes.items()
        for batch_id in range(size)
    ]
    return spark.createDataFrame(rows, BATCH_SCHEMA)


def test_only_val_and_test_splits_are_shuffled(spark, filled_dir):
    rows = collect_rows(jobs.shuffle_examples(spark, filled_dir).orderBy("record_id"))
    expected = [
        row
        for row in read_table_rows(filled_dir, "feedback")
        if row["split"] in ("train", "val", "test")
    ]
    assert [row["record_id"] for row in rows] == sorted(
        row["record_id"] for row in expected
    )
    for (_, split), group in group_rows(rows, "dataset", "split").items():
        assert_order([row["ordinal"] for row in group], shuffled=split != "train")


def test_shuffle_order_depends_only_on_seed(spark, small_dir):
    def get_ordinals(df, seed):
        shuffled = batching.shuffle_examples(df, ["dataset", "split"], seed=seed)
        return dict(shuffled.select("record_id", "ordinal").collect())

    records = read_feedback_examples(spark, small_dir)
    assert (
        get_ordinals(records, 1)
        == get_ordinals(records.repartition(7, "sentence"), 1)
        != get_ordinals(records, 2)
    )


def test_payload_encoding_round_trip(spark, filled_dir):
    rows = collect_rows(jobs.encode_messages(spark, filled_dir))
    expected = {
        (f"{batch['dataset']}_{batch['split']}", batch["batch_id"]): {
            name: batch[name] for name in PAYLOAD_COLUMNS
        }
        for batch in run_duckdb_query(filled_dir, load_job_sql("collate_batches"))
    }
    assert len(rows) == len(expected)
    assert {
        (row["topic"], row["batch_id"]): json.loads(row["payload"]) for row in rows
    } == expected
    assert all(
        row["n_examples"] == len(json.loads(row["payload"])["labels"]) for row in rows
    )


def test_publish_splits_publishes_each_complete_record_once(
    spark, filled_dir, tmp_path
):
    rows = collect_rows(
        jobs.publish_splits(spark, filled_dir, out_dir=tmp_path).orderBy(
            "file_id", "record_no"
        )
    )
    split_filter = "split IN ('train', 'val', 'test')"
    expected = run_duckdb_query(
        filled_dir,
        "SELECT file_id, record_no, dataset || '_' || split AS topic, sentence, label, label_id "
        f"FROM ({load_job_sql('complete_records')}) WHERE {split_filter}",
    )
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in rows], expected
    )
    assert {row["pos"] for row in rows} == {0, 1, 2, 3}
    for (topic,), group in group_rows(rows, "topic").items():
        assert_order(
            [4 * row["batch_id"] + row["pos"] for row in group],
            shuffled=not topic.endswith("_train"),
        )

    validation_sql = load_job_sql("validate_split_files")
    validation_results = run_duckdb_query(
        filled_dir,
        f"FROM ({validation_sql}) JOIN split_files USING (file_id) WHERE {split_filter}",
    )
    reject_counts = dict(
        spark.read.parquet(str(tmp_path / "work" / "rejects"))
        .groupBy("reason")
        .count()
        .collect()
    )
    assert reject_counts == {
        "unreadable": sum(
            result["status"] == "unreadable" for result in validation_results
        ),
        "incomplete": sum(result["n_incomplete"] or 0 for result in validation_results),
    }


def test_trailing_content_after_json_array_makes_file_unreadable(spark):
    files = spark.createDataFrame(
        [("[{}]\n[{}]",), ("[{}], [{}]",), (" [{}]\n",)], "file_text string"
    )
    assert [row.records is None for row in parse_split_files(files).collect()] == [
        True,
        True,
        False,
    ]


def test_large_integer_is_parsed_without_precision_loss(spark):
    record = {"Sentence": int("1" * 45), "Sentiment": "é", "Encoded_sentiment": 2}
    text = json.dumps(
        [record, 7, json.dumps(record), None, record | {"Encoded_sentiment": "2"}]
    )
    [row] = parse_split_files(
        spark.createDataFrame([(text,)], "file_text string")
    ).collect()
    assert [parsed[1:] for parsed in row.records] == [
        ("1" * 45, "é", 2),
        *[(None, None, None)] * 3,
        ("1" * 45, "é", None),
    ]


def test_large_integers_in_extra_fields_and_strings_do_not_affect_parsing(spark):
    sentence = f': {"7" * 50}, "id": {"7" * 50}}}'
    text = json.dumps(
        [
            {
                "id": int("9" * 1200),
                "Sentence": sentence,
                "Sentiment": "x",
                "Encoded_sentiment": 0,
            }
        ]
    )
    [row] = parse_split_files(
        spark.createDataFrame([(text,)], "file_text string")
    ).collect()
    assert [parsed[1:] for parsed in row.records] == [(sentence, "x", 0)]


def test_record_numbering_for_one_train_topic_is_distributed_across_tasks(
    spark, tmp_path
):
    records = [
        {"Sentence": "a", "Sentiment": "x", "Encoded_sentiment": None if n == 3 else 0}
        for n in range(50)
    ]
    rows = [(file_id, "d", "train", json.dumps(records)) for file_id in range(200)]
    spark.createDataFrame(rows, SCHEMAS["split_files"]).write.parquet(
        str(tmp_path / "split_files.parquet")
    )
    published = (
        jobs.publish_splits(spark, str(tmp_path))
        .orderBy("file_id", "record_no")
        .collect()
    )
    assert [4 * row.batch_id + row.pos for row in published] == list(range(200 * 49))

    parsed = materialize(
        with_complete_count(
            parse_split_files(read_table(spark, tmp_path, "split_files"))
        ),
        "records",
    )
    assert (
        largest_task_share(workflow.number_records(parsed, ["train"], seed=0)) <= 1 / 3
    )


@pytest.mark.parametrize("split", ["valid", "Train", ""])
def test_publish_rejects_unknown_splits(spark, tmp_path, split):
    with pytest.raises(ValueError, match="unknown split"):
        workflow.publish(spark, Settings.within(str(tmp_path)), split)


def test_publish_retry_is_idempotent(spark, awkward_dir, tmp_path):
    first_run = collect_rows(
        jobs.publish_messages(spark, awkward_dir, out_dir=tmp_path)
    )
    assert_same_rows(
        collect_rows(jobs.publish_messages(spark, awkward_dir, out_dir=tmp_path)),
        first_run,
    )
    topics = FileTopics(
        spark, str(tmp_path / "topics"), history=f"{awkward_dir}/topic_messages.parquet"
    )
    assert topics.read().count() == len(first_run) + len(
        read_table_rows(awkward_dir, "topic_messages")
    )


def test_offsets_stay_contiguous_across_publishes_and_failures(spark, tmp_path):
    topics = FileTopics(spark, str(tmp_path / "topics"))
    topics.publish(make_batches(spark, a=2, b=1))
    topics.publish(make_batches(spark, a=1))
    failing_df = make_batches(spark, a=3).withColumn(
        "label_ids", F.array((1 / (F.col("batch_id") - 2)).cast("int"))
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        topics.publish(failing_df, "third")
    topics.publish(make_batches(spark, a=3, c=1), "third")
    topics.publish(make_batches(spark, b=2))
    offsets = dict(
        topics.read()
        .groupBy("topic")
        .agg(F.sort_array(F.collect_list("msg_offset")))
        .collect()
    )
    assert offsets == {"a": [0, 1, 2, 3, 4, 5], "b": [0, 1, 2], "c": [0]}


def test_routed_records_are_partitioned_by_topic(spark, awkward_dir, tmp_path):
    routed = collect_rows(jobs.route_splits(spark, awkward_dir, out_dir=tmp_path))
    [partition_dir] = (tmp_path / "accepted").glob("commit=*/topic=main_val")
    assert spark.read.parquet(str(partition_dir)).count() == sum(
        row["topic"] == "main_val" for row in routed
    )
    assert spark.read.parquet(str(tmp_path / "rejected")).count() == sum(
        not row["accepted"] for row in routed
    )


def test_quarantine_preserves_raw_bytes(spark, awkward_dir, tmp_path):
    topic_jobs.parse_messages(spark, awkward_dir, out_dir=tmp_path)
    messages = spark.read.parquet(str(tmp_path / "messages"))
    assert b"\xff\xfe" in {
        row["msg_value"]
        for row in collect_rows(messages.filter("status = 'malformed'"))
    }
    assert messages.filter("(status = 'valid') != (sentences IS NOT NULL)").isEmpty()


def test_kafka_subscription(spark):
    topics = open_topics(spark, "kafka://broker-1:9092,broker-2:9092")
    assert topics.subscription("val", "test") == {
        "kafka.bootstrap.servers": "broker-1:9092,broker-2:9092",
        "subscribePattern": ".*_(val|test)",
        "startingOffsets": "earliest",
        "includeHeaders": "true",
        "minPartitions": str(task_count(spark)),
    }
    assert (
        KafkaTopics(spark, "broker-1:9092", startingOffsets="latest").subscription()[
            "startingOffsets"
        ]
        == "latest"
    )
    options = topics.subscription("train", datasets=["a", "b.c"])
    assert (
        options["subscribe"] == "a_train,b.c_train"
        and "subscribePattern" not in options
    )


@pytest.mark.parametrize("limit", [10, 1500])
def test_consumers_restore_publish_order_from_kafka_keys(spark, limit):
    broker_columns = {
        "partition": F.pmod(F.hash("key"), F.lit(3)),
        "offset": F.abs(F.xxhash64("key")),
    }
    stored = to_kafka_records(make_batches(spark, a_train=2000)).withColumns(
        broker_columns
    )
    parsed = parse_messages(
        from_kafka_records(stored.withColumn("timestamp", F.lit(datetime(2025, 3, 1))))
    )
    with_position = parsed.withColumn(
        "position", KafkaTopics(spark, "broker-1:9092").position()
    )
    first_batches = take_batches(with_position, limit, PUBLISHED_ORDER).orderBy(
        "batch_no"
    )
    assert [row.batch_id for row in first_batches.collect()] == list(range(limit))


def test_batches_round_trip_through_kafka_records(spark):
    rows = [
        ("a_test", 5, ['é "', None], ["x", "y"], [0, None], [(9, 1), (9, 2)]),
        ("b_val", 0, [""], [""], [1], None),
    ]
    batches = spark.createDataFrame(rows, f"{BATCH_SCHEMA}, origins {ORIGINS_TYPE}")
    records = to_kafka_records(batches)
    assert dict(records.dtypes) == {
        "topic": "string",
        "key": "binary",
        "value": "binary",
        "headers": "array<struct<key:string,value:binary>>",
    }
    stored = records.withColumns(
        {
            "partition": F.lit(0),
            "offset": F.lit(3),
            "timestamp": F.lit(datetime(2025, 3, 1)),
        }
    )
    received = parse_messages(from_kafka_records(stored)).select(batches.columns)
    assert_same_rows(collect_rows(received), collect_rows(batches))
