"""Encode batches of documents as token ids with a ``tokenizers`` vocabulary."""

from __future__ import annotations

import json
import os
from functools import cached_property
from itertools import chain
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from moodmill.llm.batches import (
    unflatten_bytes,
    flatten_bytes,
    lengths_to_offsets,
    slice_by_bytes,
)
from moodmill.sources.storage import StoragePath

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Capacity of each worker's token id cache for short words (50 MB). It is direct-mapped: collisions overwrite the slot.
REMEMBERED_WORDS = 1 << 20
_CELL_BYTES = 24
_HASH_FACTORS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)

# Limit the input per call, since the tokenizer's output takes about 100 bytes per token.
_BYTES_PER_CALL = 1 << 18
_WORDS_PER_STRING = 256


class DocumentEncoder:
    """Encodes documents with a JSON tokenizer definition, appending ``end_id`` to each and no other special tokens."""

    def __init__(self, definition: str, end_id: int):
        self.definition = definition
        self.end_id = end_id
        self._memory = np.zeros((REMEMBERED_WORDS, 2, _CELL_BYTES), np.uint8)

    @classmethod
    def load(
        cls, spark: SparkSession, end_id: int, path: str | None = None
    ) -> DocumentEncoder:
        """Load from a local file or a URL that Spark can open. Defaults to ``$TOKENIZER_DIR/byte_bpe_50k.json``."""
        path = str(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
        file = StoragePath(spark, path) if urlparse(path).scheme else Path(path)
        return cls(file.read_bytes().decode(), end_id)

    def __reduce__(self):
        return DocumentEncoder, (self.definition, self.end_id)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def dtype(self) -> np.dtype:
        """The narrowest little-endian dtype that fits every token id."""
        return np.dtype(
            "<u2"
            if max(self.end_id, *self.tokenizer.get_vocab().values()) < 1 << 16
            else "<u4"
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's start offset plus a final end offset."""
        ids, offsets = (
            self._encode_whole(texts)
            if self._token_bytes is None
            else self._encode_by_word(texts)
        )
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray | None:
        """Byte length per token id, or None unless the tokenizer is plain byte-level and never merges across words."""
        spec = json.loads(self.definition)
        vocabulary = self.tokenizer.get_vocab()
        pre_tokenizer = spec["pre_tokenizer"] or {}
        added_tokens = spec["added_tokens"]
        is_plain_byte_level = (
            spec["normalizer"] is None
            and (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
            == ("ByteLevel", False)
            and pre_tokenizer.get("use_regex", True)
            and not any(
                spec["model"].get(key)
                for key in ("continuing_subword_prefix", "end_of_word_suffix")
            )
            and not any(
                tok["lstrip"] or tok["rstrip"] or set(tok["content"]) & set(" .,\n")
                for tok in added_tokens
            )
            and all(byte in vocabulary for byte in ByteLevel.alphabet())
        )
        if not is_plain_byte_level:
            return None
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        sizes[[tok["id"] for tok in added_tokens]] = [
            len(tok["content"].encode()) for tok in added_tokens
        ]
        return sizes

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [np.zeros(0, self.dtype)], []
        for row_slice in slice_by_bytes(texts, _BYTES_PER_CALL):
            encodings = self.tokenizer.encode_batch_fast(
                texts[row_slice].to_pylist(), add_special_tokens=False
            )
            ids.append(
                np.fromiter(
                    chain.from_iterable(encoding.ids for encoding in encodings),
                    self.dtype,
                )
            )
            lengths += map(len, encodings)
        return np.concatenate(ids), lengths_to_offsets(lengths)

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Split the texts at guaranteed token boundaries and tokenize only the words that are not cached."""
        data, offsets = flatten_bytes(texts)
        boundaries = _space_boundary_mask(data, offsets) | _punctuation_boundary_mask(
            data
        )
        boundaries[offsets] = True
        boundaries = np.flatnonzero(boundaries)
        words = unflatten_bytes(data, boundaries).dictionary_encode()
        id_bytes, byte_offsets = flatten_bytes(
            self._recall(words.dictionary).take(words.indices)
        )
        return (
            id_bytes.view(self.dtype),
            byte_offsets[np.searchsorted(boundaries, offsets)] // self.dtype.itemsize,
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return each distinct word's token ids as a binary value, using the cache where possible."""
        keys = _to_fixed_width(words)
        keys_u64 = keys.view(np.uint64)
        slots = ((keys_u64 @ _HASH_FACTORS >> 32) * len(self._memory) >> 32).view(
            np.int64
        )
        entries = self._memory.take(slots, axis=0)
        entries[(entries[:, 0].view(np.uint64) != keys_u64).any(axis=1), 1, -1] = 0
        is_miss = entries[:, 1, -1] == 0
        encoded_misses = self._encode_words(words.filter(is_miss))
        new_entries = np.stack([keys[is_miss], _to_fixed_width(encoded_misses)], axis=1)
        is_cacheable = new_entries[:, :, -1].all(axis=1)
        self._memory[slots[is_miss][is_cacheable]] = new_entries[is_cacheable]
        return pc.replace_with_mask(
            _from_fixed_width(entries[:, 1]), is_miss, encoded_misses
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as a binary value.

        Words are concatenated into chunks for tokenization, and the ids are split back into words by byte offset.
        """
        data, offsets = flatten_bytes(words)
        is_chunk_start = ~_space_boundary_mask(data, offsets)[offsets]
        is_chunk_start[::_WORDS_PER_STRING] = True
        ids, _ = self._encode_whole(
            unflatten_bytes(data, offsets[is_chunk_start]).view(pa.large_string())
        )
        return unflatten_bytes(
            ids, np.searchsorted(self._token_bytes[ids].cumsum(), offsets, "right")
        )


def _to_fixed_width(values: pa.Array) -> np.ndarray:
    """Pack binary values into fixed-width rows with the length in the last byte. Oversized values become empty rows."""
    data, offsets = flatten_bytes(values)
    packed = np.zeros((len(values), _CELL_BYTES), np.uint8)
    lengths = np.diff(offsets)
    packed[:, -1] = np.where(lengths < _CELL_BYTES, lengths, 0)
    packed[_payload_mask(packed)] = data[np.repeat(lengths < _CELL_BYTES, lengths)]
    return packed


def _from_fixed_width(packed: np.ndarray) -> pa.Array:
    return unflatten_bytes(
        packed[_payload_mask(packed)], lengths_to_offsets(packed[:, -1])
    )


def _payload_mask(packed: np.ndarray) -> np.ndarray:
    return np.arange(_CELL_BYTES, dtype=np.uint8) < packed[:, -1:]


def _space_boundary_mask(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mark each space followed by a non-whitespace character in the same text."""
    mask = np.zeros(len(data) + 1, bool)
    next_bytes = data[1:]
    # In UTF-8, non-ASCII whitespace starts with the byte C2, E1, E2 or E3.
    non_whitespace = (
        (next_bytes > 0x20)
        & (next_bytes != 0xC2)
        & ((next_bytes < 0xE1) | (next_bytes > 0xE3))
    )
    mask[: len(data) - 1] = (data[:-1] == 0x20) & non_whitespace
    mask[offsets - 1] = False
    return mask


def _punctuation_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Mark each period or comma after an ASCII letter, and each ASCII letter after a period and a newline."""
    mask = np.zeros(len(data) + 1, bool)
    lowered = data | 0x20
    is_period = data == ord(".")
    is_letter = (lowered >= ord("a")) & (lowered <= ord("z"))
    mask[1:-1] = is_letter[:-1] & (is_period | (data == ord(",")))[1:]
    mask[2:-1] |= is_period[:-2] & (data[1:-1] == ord("\n")) & is_letter[2:]
    return mask
