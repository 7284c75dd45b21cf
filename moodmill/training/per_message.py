"""Execute many independent training runs in parallel, each with one update per mini-batch."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodmill.execution import task_count
from moodmill.models.bag_of_tokens import LinearClassifier
from moodmill.models.classifier import Classifier
from moodmill.models.sequences import RaggedArray
from moodmill.models.store import MEMBER_SCHEMA
from moodmill.operators.batching import repeat_for_epochs
from moodmill.sharing import share
from moodmill.sources.storage import materialize
from moodmill.training.adam import AdamOptimizer, LearningRateSchedule
from moodmill.training.passes import split_batches_by_key

_UPDATE_SCHEMA = "epoch_no int, step_no bigint, n_examples bigint, mean_loss double"


class TrainedRuns(NamedTuple):
    """Trained models (as model collection members) and the loss before each update, both keyed by run."""

    members: DataFrame
    losses: DataFrame


class _RunConfig(NamedTuple):
    model_name: str
    epochs: int
    batches_per_epoch: int
    num_warmup_steps: int
    lr: float
    max_length: int
    add_special_tokens: bool
    n_batches: int


def train_runs(
    batches: DataFrame, key: str, models: Mapping[str, Classifier]
) -> TrainedRuns:
    """Train one run per ``key`` on mini-batches in the format of :func:`~moodmill.operators.run_configs.run_batches`.

    Each step depends on the weights from the previous step, so the work is parallelized across runs.
    Spark sorts the steps, and each task streams through them with one model in memory at a time.
    """
    spark = batches.sparkSession
    broadcast_models = share(spark, dict(models))
    member_schema = StructType.fromDDL(MEMBER_SCHEMA)
    update_schema = StructType.fromDDL(_UPDATE_SCHEMA)
    schema = StructType([batches.schema[key], *member_schema, *update_schema])
    arrow_schema = to_arrow_schema(schema)

    def train_partition(
        arrow_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (run_key, config), chunks in groupby(
            split_batches_by_key(arrow_batches, key),
            lambda chunk: _extract_run_config(chunk, key),
        ):
            for rows in _train_run(
                config, broadcast_models.value[config.model_name], chunks
            ):
                yield pa.RecordBatch.from_pylist(
                    [{key: run_key, **row} for row in rows], arrow_schema
                )

    steps = repeat_for_epochs(
        batches.repartition(task_count(spark), key), F.col("epochs")
    )
    sorted_steps = steps.sortWithinPartitions(key, "step_no").select(
        key, *_RunConfig._fields, "tokens", "gts"
    )
    results = materialize(sorted_steps.mapInArrow(train_partition, schema), "runs")
    is_model = F.isnull("step_no")
    members = results.where(is_model)
    losses = results.where(~is_model)
    return TrainedRuns(
        members.select(key, *member_schema.names),
        losses.select(key, *update_schema.names),
    )


def _extract_run_config(chunk: pa.RecordBatch, key: str) -> tuple[object, _RunConfig]:
    return chunk[key][0].as_py(), _RunConfig(
        *(chunk[name][0].as_py() for name in _RunConfig._fields)
    )


def _train_run(
    config: _RunConfig, initial_model: Classifier, chunks: Iterable[pa.RecordBatch]
) -> Iterator[list[dict]]:
    """Yield the per-update loss rows for each chunk of mini-batches, followed by the trained model row."""
    encoder_settings = {
        "max_length": config.max_length,
        "add_special_tokens": config.add_special_tokens,
    }
    optimizer = AdamOptimizer(initial_model.with_encoding(**encoder_settings))
    schedule = LearningRateSchedule(
        config.lr, config.num_warmup_steps, config.epochs * config.batches_per_epoch
    )
    for chunk in chunks:
        encodings = optimizer.model.encoder.encode_tokens(
            RaggedArray.from_arrow(chunk["tokens"].flatten())
        )
        labels = RaggedArray.from_arrow(chunk["gts"])
        updates = []
        with _restrict_to_active_tokens(optimizer, encodings) as (
            active_optimizer,
            remapped,
        ):
            for start, stop in pairwise(labels.offsets.tolist()):
                step = active_optimizer.steps
                loss = active_optimizer.learn(
                    remapped.slice(start, stop),
                    labels.values[start:stop],
                    schedule.rate(step),
                )
                updates.append(
                    {
                        "epoch_no": step // config.n_batches,
                        "step_no": step,
                        "n_examples": stop - start,
                        "mean_loss": loss,
                    }
                )
        yield updates
    yield [{**encoder_settings, "parameters": optimizer.model.parameters}]


@contextmanager
def _restrict_to_active_tokens(
    learner: AdamOptimizer, encodings: RaggedArray
) -> Iterator[tuple[AdamOptimizer, RaggedArray]]:
    """Restrict a linear model to current and previously seen tokens, since Adam leaves all other weights unchanged.

    Otherwise, the cost of a step would scale with the vocabulary size, even for a few sentences.
    """
    if not isinstance(learner.model, LinearClassifier):
        yield learner, encodings
        return
    weights = learner.model.tensors["weights"]
    moments = learner.moments.reshape(2, *weights.shape)
    active_rows = np.union1d(encodings.values, np.flatnonzero(moments.any(axis=(0, 2))))
    model = LinearClassifier(learner.model.encoder, {"weights": weights[active_rows]})
    active_optimizer = AdamOptimizer(
        model, moments[:, active_rows].reshape(2, len(model.parameters)), learner.steps
    )
    yield active_optimizer, RaggedArray(
        np.searchsorted(active_rows, encodings.values), encodings.lengths
    )
    weights[active_rows] = active_optimizer.model.tensors["weights"]
    moments[:, active_rows] = active_optimizer.moments.reshape(
        2, *model.shapes["weights"]
    )
    learner.steps = active_optimizer.steps
