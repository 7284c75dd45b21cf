"""Configuration shared by the publisher, train mode and test mode."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields
from pathlib import Path

import yaml

from moodmill.operators.batching import BATCH_SIZE, SEED
from moodmill.training.synchronous import TrainingConfig

log = logging.getLogger(__name__)

# Used when a config lists split files without a dataset name.
DEFAULT_DATASET = "feedback"

# Config file sections, aliases from config keys to attribute names, and single-machine
# training keys that are accepted but ignored.
_CONFIG_SECTIONS = ("training", "tokenizer", "model")
_KEY_ALIASES = {"data": "split_files", "save": "save_dir"}
_IGNORED_KEYS = {"device", "pad_to_max_length", "return_tensors", "hidden_size"}

_MINIMUMS = {
    "batch_size": 1,
    "batches_per_epoch": 1,
    "epochs": 1,
    "steps_per_epoch": 1,
    "num_warmup_steps": 0,
    "max_length": 2,
}


@dataclass(frozen=True, kw_only=True)
class Settings:
    """Paths and hyperparameters. All paths must be accessible from every node in the cluster.

    Attributes:
        topics: Message log directory, or ``kafka://host:port``.
        work_dir: Directory for landing tables, streaming checkpoints and rejected input.
        save_dir: Output directory for the trained model, predictions and metrics.
        split_files: A Parquet table of split files, or JSON paths as ``{dataset: {split: path}}``.
        datasets: Datasets whose topics are used. Defaults to those named in ``split_files``, otherwise all.
        model_name: Initial model for training: a directory, or a name in ``model_tables``.
        model_tables: Data directory containing ``model_weights``, ``vocab_pieces`` and ``bpe_merges``.
        batch_size: Examples per message.
        batches_per_epoch: Maximum number of mini-batches a run reads per topic; None reads all of them.
        update_per_message: See :attr:`per_message`.
        steps_per_epoch: Updates per epoch, or per trigger when streaming. Ignored when updating per message.
        max_length, add_special_tokens: Override the model's encoder settings when not None.
    """

    topics: str
    work_dir: str
    save_dir: str
    split_files: str | Mapping[str, Mapping[str, str]] | None = None
    datasets: Sequence[str] | None = None
    model_name: str = "base"
    model_tables: str | None = None
    batch_size: int = BATCH_SIZE
    batches_per_epoch: int | None = None
    seed: int = SEED
    epochs: int = TrainingConfig.epochs
    lr: float = TrainingConfig.lr
    update_per_message: bool | None = None
    steps_per_epoch: int = TrainingConfig.steps_per_epoch
    num_warmup_steps: int = TrainingConfig.warmup_steps
    max_length: int | None = None
    add_special_tokens: bool | None = None

    def __post_init__(self):
        for name, minimum in _MINIMUMS.items():
            value = getattr(self, name)
            if value is not None and value < minimum:
                raise ValueError(f"{name} must be at least {minimum}, not {value}")
        if not 0 < self.lr < float("inf"):
            raise ValueError(f"lr must be a finite number above 0, not {self.lr}")
        if self.datasets is not None and (
            isinstance(self.datasets, str) or not self.datasets
        ):
            raise ValueError(
                f"datasets must be a list of at least one name, not {self.datasets!r}"
            )

    @classmethod
    def from_yaml(cls, path: str | Path) -> Settings:
        """Load settings from a YAML file such as ``examples/config.yml``. Unknown keys raise ``ValueError``.

        ``data`` maps to ``split_files`` and ``save`` to ``save_dir``; other keys match the attribute names
        and may be grouped in sections. ``topics`` and ``work_dir`` default to subdirectories of ``save_dir``.
        """
        config = _flatten_sections(
            yaml.safe_load(Path(path).read_text(encoding="utf-8")) or {}
        )
        if ignored_keys := sorted(config.keys() & _IGNORED_KEYS):
            log.warning("these settings have no effect: %s", ", ".join(ignored_keys))
        config = {
            _KEY_ALIASES.get(key, key): value
            for key, value in config.items()
            if key not in ignored_keys
        }
        if unknown_keys := sorted(
            config.keys() - {field.name for field in fields(cls)}
        ):
            raise ValueError(f"{path} has unknown settings: {', '.join(unknown_keys)}")
        if "save_dir" not in config:
            raise ValueError(f"{path} lacks the setting save")
        split_files = config.get("split_files")
        if isinstance(split_files, dict) and all(
            isinstance(entry, str) for entry in split_files.values()
        ):
            config["split_files"] = {DEFAULT_DATASET: split_files}
        # PyYAML parses 5e-5 as a string.
        config["lr"] = float(config.get("lr", cls.lr))
        return cls(
            **{
                "topics": f"{config['save_dir']}/topics",
                "work_dir": f"{config['save_dir']}/work",
                **config,
            }
        )

    @classmethod
    def within(cls, base_dir: str, **overrides) -> Settings:
        """Create settings whose topics, work and save directories default to subdirectories of ``base_dir``."""
        paths = {
            "topics": f"{base_dir}/topics",
            "work_dir": f"{base_dir}/work",
            "save_dir": f"{base_dir}/save",
        }
        return cls(**(paths | overrides))

    @property
    def chosen_datasets(self) -> list[str] | None:
        dataset_names = self.datasets or (
            self.split_files if isinstance(self.split_files, Mapping) else None
        )
        return None if dataset_names is None else list(dataset_names)

    @property
    def per_message(self) -> bool:
        """Whether to train a separate model per dataset, with one update per message in publish order.

        Otherwise a single model is trained on all datasets, with ``steps_per_epoch`` distributed updates.
        If ``update_per_message`` is None, per-message updates are enabled when ``batches_per_epoch`` is set.
        """
        return (
            self.batches_per_epoch is not None
            if self.update_per_message is None
            else self.update_per_message
        )

    @property
    def recipe(self) -> TrainingConfig:
        return TrainingConfig(
            self.epochs, self.steps_per_epoch, self.lr, self.num_warmup_steps, self.seed
        )

    @property
    def encoding(self) -> dict:
        """Encoder overrides, excluding unset values."""
        overrides = {
            "max_length": self.max_length,
            "add_special_tokens": self.add_special_tokens,
        }
        return {name: value for name, value in overrides.items() if value is not None}

    @property
    def model_dir(self) -> str:
        return f"{self.save_dir}/model"


def _flatten_sections(config: Mapping) -> dict:
    flat = {}
    for key, value in config.items():
        flat |= (
            _flatten_sections(value)
            if key in _CONFIG_SECTIONS and isinstance(value, Mapping)
            else {key: value}
        )
    return flat
