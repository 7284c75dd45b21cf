"""Helpers for broadcasting models and distributing this package to Python workers."""

from __future__ import annotations

import io
import pickle
import threading
import weakref
import zipfile
from importlib import resources

from pyspark import Broadcast
from pyspark.sql import SparkSession

from moodmill.sources.storage import StoragePath, scratch_path

# Each Python worker on each executor holds its own copy of a broadcast value.
MAX_SHARED_BYTES = 512 << 20

_contexts_with_package = weakref.WeakSet()
_lock = threading.Lock()


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a tokenizer, model or optimiser state, and ship the code needed to unpickle it.

    Raises ``ValueError`` if the serialised value exceeds ``MAX_SHARED_BYTES``.
    """
    buffers = []
    pickled = pickle.dumps(value, protocol=5, buffer_callback=buffers.append)
    check_model_size(
        len(pickled) + sum(buffer.raw().nbytes for buffer in buffers),
        type(value).__name__,
    )
    ship_package(spark)
    return spark.sparkContext.broadcast(value)


def check_model_size(n_bytes: int, description: str) -> None:
    if n_bytes > MAX_SHARED_BYTES:
        raise ValueError(
            f"{description} takes {n_bytes:,} bytes, and a task may be handed {MAX_SHARED_BYTES:,}"
        )


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so they can import it without installing it."""
    sc = spark.sparkContext
    with _lock:
        if sc in _contexts_with_package:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            _add_modules(archive, resources.files(__package__), __package__)
        zip_path = StoragePath(spark, f"{scratch_path(spark, 'code')}.zip")
        zip_path.write_bytes(zip_buffer.getvalue())
        sc.addPyFile(zip_path.absolute())
        _contexts_with_package.add(sc)


def _add_modules(archive: zipfile.ZipFile, package_dir, prefix: str) -> None:
    for child in package_dir.iterdir():
        if child.is_dir():
            _add_modules(archive, child, f"{prefix}/{child.name}")
        elif child.name.endswith(".py"):
            archive.writestr(f"{prefix}/{child.name}", child.read_bytes())
