"""Train and apply a separate classifier for each group (for example, each dataset) in one job.

There may be too many groups to broadcast their models, and one group may be too large for a task. Models are
therefore stored as DataFrame rows, and each group's examples are split into shards of bounded size.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodmill.execution import cached, task_count
from moodmill.models.classifier import Classifier
from moodmill.models.sequences import RaggedArray, rows_to_arrow
from moodmill.operators.joins import join_lookup
from moodmill.operators.metrics import predict_labels
from moodmill.sharing import share
from moodmill.sources.storage import materialize
from moodmill.training.adam import AdamOptimizer
from moodmill.training.passes import elementwise_sum
from moodmill.training.synchronous import TrainingConfig

SHARD_SIZE = 250_000

# Keys are hash-partitioned, so extra partitions reduce the chance of several keys landing in the same task.
_TASKS_PER_KEY = 2

_OPTIMIZER_STATE_SCHEMA = (
    "n_shards bigint, parameters array<double>, moments array<double>, steps bigint"
)


def train_per_group(
    examples: DataFrame,
    groups: DataFrame,
    identity: Sequence[str],
    model: Classifier,
    config: TrainingConfig = TrainingConfig(),
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Train one model per group, equivalent to :func:`~moodmill.training.synchronous.train_classifier` on each.

    ``shard_size`` only affects the execution plan. A group that fits in one shard is trained in a single task.
    Larger groups are trained together one step at a time, summing the gradients of each group's shards.

    ``groups`` has two columns: the group key and its row count in ``examples``. A group with no examples keeps the
    initial weights. The result has the group key and the member columns of a model collection.
    """
    key = groups.columns[0]
    shared = share(examples.sparkSession, model)
    shard_counts = _with_shard_count(groups, shard_size)
    with_step = examples.select(
        key, *identity, "sentence", "gt", config.step_of(identity)
    )
    sharded = _assign_shards(with_step, shard_counts, identity).drop(*identity)
    fitted = _train_within_tasks(
        shard_counts.where("n_shards = 1"),
        sharded.where("n_shards = 1"),
        shared,
        config,
    )
    if not (large_groups := shard_counts.where("n_shards > 1")).isEmpty():
        fitted = fitted.unionByName(
            _train_across_tasks(
                large_groups, sharded.where("n_shards > 1"), shared, config
            )
        )
    encoder_settings = {
        name: F.lit(getattr(model.encoder, name))
        for name in ("max_length", "add_special_tokens")
    }
    return fitted.withColumns(encoder_settings)


def predict_per_group(
    examples: DataFrame,
    groups: DataFrame,
    identity: Sequence[str],
    members: DataFrame,
    template: Classifier,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Score each ``sentence`` with its group's model from ``members``, adding ``logits`` and ``pred``.

    See :func:`train_per_group` for ``groups``. Each model is replicated to every shard of its group. Examples
    whose group has no model are dropped.
    """
    key, columns = groups.columns[0], examples.columns
    shared = share(examples.sparkSession, template)
    shard_counts = _with_shard_count(groups, shard_size)

    def predict(member: pa.Table, shard: pa.Table) -> pa.Table:
        model, shard = (
            (_restore_model(member, shared), shard)
            if member.num_rows
            else (shared.value, shard[:0])
        )
        return shard.select(columns).append_column(
            "logits", rows_to_arrow(model.logits(_encode_sentences(shard, model)))
        )

    replicas = _explode_shards(
        members.select(key, "parameters").hint("merge").join(shard_counts, key)
    )
    cogrouped = _cogroup(
        replicas, _assign_shards(examples, shard_counts, identity), key, "shard"
    )
    return predict_labels(
        cogrouped.applyInArrow(
            predict, _extend_schema(examples, "logits array<double>")
        )
    )


def _train_within_tasks(
    groups: DataFrame, examples: DataFrame, shared: Broadcast, config: TrainingConfig
) -> DataFrame:
    key = groups.columns[0]

    def fit(group: pa.Table, group_examples: pa.Table) -> pa.Table:
        # Row order after a shuffle is nondeterministic, so sort to keep floating-point rounding reproducible.
        group_examples = group_examples.sort_by(
            [("sentence", "ascending"), ("gt", "ascending")]
        )
        optimizer = AdamOptimizer(shared.value)
        encodings = _encode_sentences(group_examples, shared.value)
        steps = group_examples["step"].to_numpy()
        labels = group_examples["gt"].to_numpy()
        for step_no in range(config.schedule.total_steps):
            if len(
                indices := np.flatnonzero(steps == step_no % config.steps_per_epoch)
            ):
                optimizer.learn(
                    encodings.take(indices),
                    labels[indices],
                    config.schedule.rate(step_no),
                )
        return group.select([key]).append_column(
            "parameters", rows_to_arrow(optimizer.model.parameters[None])
        )

    fitted = _cogroup(groups, examples, key).applyInArrow(
        fit, _extend_schema(groups.select(key), "parameters array<double>")
    )
    return materialize(fitted, "models")


def _train_across_tasks(
    groups: DataFrame, examples: DataFrame, shared: Broadcast, config: TrainingConfig
) -> DataFrame:
    """Train multi-shard groups, materializing optimizer state after each step. No model is collected to the driver.

    The examples are read, partitioned by shard and cached once. Even an empty task reports back to the driver,
    so the number of tasks per step is sized to the number of shards and groups.
    """
    key = groups.columns[0]
    max_tasks = task_count(groups.sparkSession)
    key_counts = groups.agg(F.sum("n_shards"), F.count("*")).first()
    shard_tasks, group_tasks = (
        min(_TASKS_PER_KEY * count, max_tasks) for count in key_counts
    )
    initial_state = {
        field.name: F.lit(None).cast(field.dataType)
        for field in StructType.fromDDL(_OPTIMIZER_STATE_SCHEMA)[1:]
    }
    states = groups.withColumns(initial_state)
    with cached(
        examples.repartition(shard_tasks, key, "shard").sortWithinPartitions("step")
    ) as cached_df:
        for step_no in range(config.schedule.total_steps):
            step_df, lr = cached_df.where(
                F.col("step") == step_no % config.steps_per_epoch
            ), config.schedule.rate(step_no)
            states = materialize(
                _run_training_step(
                    states, step_df, shared, lr, shard_tasks, group_tasks
                ),
                "learners",
            )
    return states.select(key, "parameters")


def _run_training_step(
    states: DataFrame,
    examples: DataFrame,
    shared: Broadcast,
    lr: float,
    shard_tasks: int,
    group_tasks: int,
) -> DataFrame:
    key = states.columns[0]

    def compute_gradient(shard: pa.Table, shard_examples: pa.Table) -> pa.Table:
        model = _restore_model(shard, shared)
        _, gradient = model.loss_and_gradient(
            _encode_sentences(shard_examples, model), shard_examples["gt"].to_numpy()
        )
        return pa.table(
            {
                key: shard[key],
                "size": [shard_examples.num_rows],
                "gradient": rows_to_arrow(gradient[None]),
            }
        )

    def apply_gradient(state: pa.Table, total: pa.Table) -> pa.Table:
        if not (n_examples := total["size"][0].as_py()):
            return state
        steps = state["steps"][0].as_py() or 0
        optimizer = AdamOptimizer(
            _restore_model(state, shared),
            _get_vector(state, "moments").reshape(2, -1) if steps else None,
            steps,
        )
        optimizer.update(_get_vector(total, "gradient") / n_examples, lr)
        vectors = (
            rows_to_arrow(array.reshape(1, -1))
            for array in (optimizer.model.parameters, optimizer.moments)
        )
        return pa.table(
            [state[key], state["n_shards"], *vectors, [optimizer.steps]],
            state.column_names,
        )

    shards = _cogroup(
        _explode_shards(states.drop("moments")),
        examples,
        key,
        "shard",
        n_tasks=shard_tasks,
    )
    gradients = shards.applyInArrow(
        compute_gradient,
        _extend_schema(states.select(key), "size bigint, gradient array<double>"),
    )
    totals = gradients.groupBy(key).agg(
        F.sum("size").alias("size"),
        elementwise_sum(F.col("gradient")).alias("gradient"),
    )
    return _cogroup(states, totals, key, n_tasks=group_tasks).applyInArrow(
        apply_gradient, states.schema
    )


def _with_shard_count(groups: DataFrame, shard_size: int) -> DataFrame:
    key, size_col = groups.columns
    return groups.select(
        key,
        F.greatest(F.ceil(F.col(size_col) / shard_size), F.lit(1)).alias("n_shards"),
    )


def _explode_shards(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.col("n_shards") - 1))
    )


def _assign_shards(
    examples: DataFrame, shard_counts: DataFrame, identity: Sequence[str]
) -> DataFrame:
    """Add the group's ``n_shards`` and a hash-based ``shard``. The lookup holds only the few multi-shard groups."""
    hashed = examples.withColumn("shard", F.hash(*identity))
    joined = join_lookup(
        hashed,
        shard_counts.where("n_shards > 1"),
        shard_counts.columns[:1],
        "left",
        salt_by="shard",
    )
    return joined.fillna({"n_shards": 1}).withColumn(
        "shard", F.pmod("shard", "n_shards")
    )


def _cogroup(
    left: DataFrame, right: DataFrame, *keys: str, n_tasks: int | None = None
) -> PandasCogroupedOps:
    n_tasks = n_tasks or task_count(left.sparkSession)
    # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
    left, right = (
        df.toDF(*df.columns).repartition(n_tasks, *keys).groupBy(*keys)
        for df in (left, right)
    )
    return left.cogroup(right)


def _extend_schema(df: DataFrame, extra_columns_ddl: str) -> StructType:
    return StructType([*df.schema, *StructType.fromDDL(extra_columns_ddl)])


def _get_vector(row: pa.Table, name: str) -> np.ndarray:
    return row[name][0].values.to_numpy()


def _restore_model(row: pa.Table, shared: Broadcast) -> Classifier:
    """Return the broadcast model with the row's ``parameters``, or unchanged if they are null."""
    return (
        shared.value.with_parameters(_get_vector(row, "parameters"))
        if row["parameters"][0].is_valid
        else shared.value
    )


def _encode_sentences(examples: pa.Table, model: Classifier) -> RaggedArray:
    return model.encoder.encode(examples["sentence"].combine_chunks())
