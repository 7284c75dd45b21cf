"""Saving and loading classifiers.

A model folder is a commit log whose latest commit is the current model. Saving therefore replaces the model
atomically, even while another job is loading it. Each commit is self-contained::

    model.json             classifier type, tensor shapes and encoder settings
    parameters.parquet     model weights
    vocab_pieces.parquet   BPE tokenizer vocabulary
    bpe_merges.parquet     BPE merges; other tokenizer types use a single JSON file instead
    members/member=<key>   collections only: the weights and encoder settings of each member
    <report>.parquet       tables saved with the model, such as the loss curve
"""

from __future__ import annotations

from functools import cached_property, partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.models.bag_of_tokens import LinearClassifier, NetworkClassifier
from moodmill.models.classifier import Classifier, Scorer, unflatten
from moodmill.models.exported import read_exported_model
from moodmill.models.tokenizer import (
    BytePairTokenizer,
    Encoder,
    HashingTokenizer,
    PublishedTokenizer,
)
from moodmill.sharing import check_model_size
from moodmill.sources.commits import CommitLog
from moodmill.sources.storage import StoragePath

MEMBER_SCHEMA = "max_length int, add_special_tokens boolean, parameters array<double>"

_CLASSIFIERS = {cls.kind: cls for cls in (LinearClassifier, NetworkClassifier)}
_TOKENIZERS = {
    cls.kind: cls for cls in (BytePairTokenizer, HashingTokenizer, PublishedTokenizer)
}


class SavedModel:
    """A snapshot of a model folder, pinned to the latest commit at construction and unaffected by later saves."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.commit = CommitLog(spark, folder).latest()
        if self.commit is None:
            raise FileNotFoundError(f"no model has been saved in {folder}")

    @cached_property
    def model(self) -> Classifier:
        """The saved model or, for a collection, the template whose tokenizer and tensor shapes all members share."""
        return read_model(self.commit)

    @property
    def is_collection(self) -> bool:
        return (self.commit / "members").exists()

    def members(self) -> DataFrame:
        # Spark stores an empty partition value as null.
        return (
            (self.commit / "members")
            .read_table(f"{MEMBER_SCHEMA}, member string")
            .fillna({"member": ""})
        )

    def member(self, key: str | int) -> Classifier:
        """Load one member of a collection without listing the other partitions."""
        partition_dir = (self.commit / "members").partition("member", str(key))
        if not partition_dir.exists():
            raise LookupError(f"{self.commit.path} holds no model for {key!r}")
        row = partition_dir.read_table(MEMBER_SCHEMA).first()
        model = self.model.with_encoding(
            max_length=row.max_length, add_special_tokens=row.add_special_tokens
        )
        return model.with_parameters(pa.array(row.parameters).to_numpy())

    def report(self, name: str) -> DataFrame:
        return self.spark.read.parquet((self.commit / f"{name}.parquet").path)


def save_model(
    spark: SparkSession, model: Classifier, folder: str, **reports: pa.Table
) -> None:
    """Save a classifier with its tokenizer and any ``reports``, such as a loss curve."""
    with CommitLog(spark, folder).commit() as staging_dir:
        write_model(staging_dir, model, **reports)


def save_models(
    members_df: DataFrame,
    key_col: str,
    template: Classifier,
    folder: str,
    **reports: DataFrame,
) -> None:
    """Save a collection of models directly from the executors, with one :data:`MEMBER_SCHEMA` row per model.

    All members share the tokenizer and tensor shapes of ``template``. The output is partitioned by ``key_col``.
    """
    output_df = members_df.select(
        F.col(key_col).cast("string").alias("member"),
        "max_length",
        "add_special_tokens",
        "parameters",
    )
    with CommitLog(members_df.sparkSession, folder).commit() as staging_dir:
        output_df.write.partitionBy("member").parquet((staging_dir / "members").path)
        for name, report in reports.items():
            report.write.parquet((staging_dir / f"{name}.parquet").path)
        write_model(staging_dir, template)


def load_model(
    spark: SparkSession, folder: str, member: str | int | None = None
) -> Classifier:
    """Load the model in ``folder``, or the given ``member`` if the folder contains a collection."""
    saved = SavedModel(spark, folder)
    if saved.is_collection == (member is None):
        error_detail = (
            "a collection of models; name a member"
            if member is None
            else "a single model, without members"
        )
        raise ValueError(f"{folder} holds {error_detail}")
    return saved.model if member is None else saved.member(member)


def load_scorer(spark: SparkSession, folder: str) -> Scorer:
    """Load a model for inference only, preferring the ONNX export if there is one because it runs fastest."""
    return read_exported_model(spark, folder) or load_model(spark, folder)


def write_model(folder: StoragePath, model: Classifier, **reports: pa.Table) -> None:
    """Write a model's files to the staging directory of a pending commit."""
    tokenizer = model.encoder.tokenizer
    metadata = {
        "kind": model.kind,
        "shapes": model.shapes,
        "tokenizer": tokenizer.kind,
        "max_length": model.encoder.max_length,
        "add_special_tokens": model.encoder.add_special_tokens,
    }
    contents = {
        "model.json": metadata,
        "parameters.parquet": pa.table({"value": model.parameters}),
    }
    contents |= {f"{name}.parquet": report for name, report in reports.items()}
    for name, content in (*contents.items(), *zip(tokenizer.files, tokenizer.parts)):
        write = (
            StoragePath.write_json
            if name.endswith(".json")
            else StoragePath.write_arrow
        )
        write(folder / name, content)


def read_model(folder: StoragePath) -> Classifier:
    """Read a classifier written by :func:`write_model`."""
    read = partial(read_model_file, folder)
    metadata = read("model.json")
    tokenizer_type = _TOKENIZERS[metadata["tokenizer"]]
    tokenizer = tokenizer_type(*map(read, tokenizer_type.files))
    encoder = Encoder(tokenizer, metadata["max_length"], metadata["add_special_tokens"])
    tensors = unflatten(
        read("parameters.parquet")["value"].to_numpy(), metadata["shapes"]
    )
    return _CLASSIFIERS[metadata["kind"]](encoder, tensors)


def read_model_file(folder: StoragePath, name: str):
    """Read a JSON or Parquet model file, raising if it is missing or too large to distribute to every task."""
    file = folder / name
    if not file.exists():
        raise FileNotFoundError(
            f"the model in {folder.path} is incomplete: it lacks {name}"
        )
    check_model_size(file.size(), file.path)
    return file.read_json() if name.endswith(".json") else file.read_arrow()
