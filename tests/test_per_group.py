"""Test the input scans and task counts of training when a group is sharded across tasks."""

import uuid

from pyspark.sql import functions as F

from moodmill.models.pretrained import read_linear_model
from moodmill.sources.tables import create_local_df
from moodmill.training import per_group
from moodmill.training.synchronous import TrainingConfig

GROUP_SIZES = {"large": 90, "small": 10}
N_EXAMPLES = sum(GROUP_SIZES.values())
TRAINING_CONFIG = TrainingConfig(epochs=2, steps_per_epoch=2)


def make_synthetic_examples(spark):
    return spark.range(N_EXAMPLES, numPartitions=2).select(
        "id",
        F.when(F.col("id") < GROUP_SIZES["large"], "large")
        .otherwise("small")
        .alias("dataset"),
        F.col("id").cast("string").alias("sentence"),
        (F.col("id") % 3).cast("int").alias("gt"),
    )


def train_in_shards(examples, model):
    groups = create_local_df(
        examples.sparkSession, list(GROUP_SIZES.items()), "dataset string, size bigint"
    )
    per_group.train_per_group(
        examples, groups, ["id"], model, TRAINING_CONFIG, shard_size=30
    )


def test_training_steps_do_not_rescan_input(spark, awkward_dir):
    examples = make_synthetic_examples(spark)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    train_in_shards(
        examples.mapInArrow(count_rows, examples.schema),
        read_linear_model(spark, awkward_dir, "base"),
    )
    # One scan for groups that fit in a single task, and one shared by all steps of the sharded groups.
    assert rows_read.value == 2 * N_EXAMPLES


def test_steps_with_few_shards_launch_few_tasks_on_large_cluster(
    spark, awkward_dir, monkeypatch
):
    model = read_linear_model(spark, awkward_dir, "base")
    parallelism = 200
    monkeypatch.setattr(per_group, "task_count", lambda _: parallelism)
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        train_in_shards(make_synthetic_examples(spark), model)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)

    tracker = sc.statusTracker()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    n_tasks = sum(
        stage.numCompletedTasks for stage in map(tracker.getStageInfo, stages) if stage
    )
    # Only the stage that trains the small groups runs at full cluster parallelism.
    assert parallelism < n_tasks < 2 * parallelism
