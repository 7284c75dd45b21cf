"""Single-pass aggregation over encoded examples: each task computes a vector, and the vectors are summed."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.execution import cached
from moodmill.models.classifier import Classifier
from moodmill.models.sequences import RaggedArray, rows_to_arrow
from moodmill.sharing import check_model_size, share

# Task vectors totalling at most this many values (8 MB) are collected directly; beyond that, a shuffle sums them first.
MAX_FETCHED_NUMBERS = 1_000_000

# Target number of vectors summed per reduce task in that shuffle, where the limit above allows it.
_VECTORS_PER_SUM = 1000

# Vectors are transferred in chunks of this size, and all-zero chunks are skipped.
_CHUNK_SIZE = 512

State = TypeVar("State")


@dataclass(frozen=True)
class TrainingSet:
    """Examples with ``encoding`` and ``gt`` columns, read by at most ``n_tasks`` tasks.

    If ``packed`` is true, each row of ``frame`` is a serialised Arrow batch of examples.
    """

    frame: DataFrame
    n_tasks: int
    packed: bool = False

    def add_up(
        self,
        partition_func: Callable[[State, Iterator[pa.RecordBatch]], np.ndarray],
        state: State,
        size: int,
    ) -> np.ndarray:
        """Sum ``partition_func(state, batches)``, a vector of length ``size``, over all partitions.

        Above :data:`MAX_FETCHED_NUMBERS`, the vectors are pre-aggregated in a shuffle. Regardless of the number of
        tasks, the data collected to the driver stays within that limit or the size of a single vector.
        """
        check_model_size(8 * size, "the sum of a pass")
        broadcast_state = share(self.frame.sparkSession, state)
        packed = self.packed
        padded_size = size + -size % _CHUNK_SIZE

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            vector = partition_func(
                broadcast_state.value,
                _deserialize_batches(batches) if packed else batches,
            )
            chunks = np.pad(vector, (0, padded_size - size)).reshape(-1, _CHUNK_SIZE)
            nonzero_indices = np.flatnonzero(chunks.any(axis=1))
            yield pa.record_batch(
                {
                    "chunk": nonzero_indices,
                    "amounts": rows_to_arrow(chunks[nonzero_indices]),
                }
            )

        sums = self.frame.mapInArrow(
            aggregate_partition, "chunk bigint, amounts array<double>"
        )
        if self.n_tasks * padded_size > MAX_FETCHED_NUMBERS:
            n_sums = max(
                1,
                min(
                    self.n_tasks // _VECTORS_PER_SUM, MAX_FETCHED_NUMBERS // padded_size
                ),
            )
            chunk_sum = elementwise_sum(F.col("amounts")).alias("amounts")
            sums = (
                sums.withColumn("sum_no", F.spark_partition_id() % n_sums)
                .groupBy("chunk", "sum_no")
                .agg(chunk_sum)
            )
        total = np.zeros(padded_size).reshape(-1, _CHUNK_SIZE)
        for batch in sums.toArrow().to_batches():
            chunk_values = (
                batch["amounts"].flatten().to_numpy().reshape(-1, _CHUNK_SIZE)
            )
            for chunk_index, values in zip(batch["chunk"].to_numpy(), chunk_values):
                total[chunk_index] += values
        broadcast_state.destroy()
        return total.ravel()[:size]


@dataclass(frozen=True)
class TrainingSteps:
    """Encoded examples grouped into ``blocks`` by ``step``, and the broadcast ``model`` being trained."""

    blocks: DataFrame
    n_tasks: int
    model: Broadcast

    def add_up(
        self, step: int, parameters: np.ndarray
    ) -> tuple[int, float, np.ndarray]:
        """Return a step's example count, loss sum and gradient sum. Only the weights are broadcast per step."""
        examples = TrainingSet(
            self.blocks.filter(f"step = {step}"), self.n_tasks, packed=True
        )
        sums = examples.add_up(
            partial(_sum_gradients, self.model), parameters, 2 + len(parameters)
        )
        return int(sums[0]), float(sums[1]), sums[2:]


def _sum_gradients(
    shared: Broadcast, parameters: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> np.ndarray:
    model = shared.value.with_parameters(parameters)
    sums = np.zeros(2 + len(parameters))
    for batch in batches:
        loss, gradient = model.loss_and_gradient(*extract_examples(batch))
        sums[:2] += batch.num_rows, loss
        sums[2:] += gradient
    return sums


def elementwise_sum(arrays: Column) -> Column:
    # Import lazily: every Python worker loads this module, and MLlib would add about a second to its startup.
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer

    return vector_to_array(Summarizer.sum(array_to_vector(arrays)))


@contextmanager
def kept_for_passes(encoded: DataFrame) -> Iterator[TrainingSet]:
    """Cache examples on the executors as Arrow batches to avoid row-by-row conversion on later passes."""
    with cached(encoded.mapInArrow(_pack, "block binary")) as blocks:
        yield TrainingSet(blocks, blocks.rdd.getNumPartitions(), packed=True)


@contextmanager
def kept_by_step(examples: DataFrame, model: Classifier) -> Iterator[TrainingSteps]:
    """Tokenize and cache examples (``sentence``, ``gt``, ``step``), sorted by step within each partition."""
    broadcast_model = share(examples.sparkSession, model)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for step_batch in split_batches_by_key(batches, "step"):
            encoding = broadcast_model.value.encoder.encode(
                step_batch["sentence"]
            ).to_arrow()
            block = _serialize_batch(
                pa.record_batch({"encoding": encoding, "gt": step_batch["gt"]})
            )
            yield pa.record_batch({"step": step_batch["step"][:1], "block": [block]})

    sorted_examples = examples.select("sentence", "gt", "step").sortWithinPartitions(
        "step"
    )
    with cached(
        sorted_examples.mapInArrow(encode_partition, "step int, block binary")
    ) as blocks:
        yield TrainingSteps(blocks, blocks.rdd.getNumPartitions(), broadcast_model)


def split_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Split Arrow batches wherever the value of the ``key`` column changes."""
    for batch in batches:
        start = 0
        for stop in pc.run_end_encode(batch[key]).run_ends.to_pylist():
            yield batch[start:stop]
            start = stop


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (pa.record_batch({"block": [_serialize_batch(batch)]}) for batch in batches)


def _serialize_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch["block"]:
            yield from pa.ipc.open_stream(block.as_buffer())


def extract_examples(batch: pa.RecordBatch) -> tuple[RaggedArray, np.ndarray]:
    """Return the encodings and ground-truth labels of an Arrow batch."""
    return RaggedArray.from_arrow(batch["encoding"]), batch["gt"].to_numpy()
