"""Word shape and cue word features for a batch of texts.

A word shape replaces letters and digits with their character class: ``Jo.Roe@mail7.org`` becomes ``Aa.Aa@a9.a``
once repeats are collapsed. A batch of several hundred thousand words has only a few hundred distinct shapes, and
only those are processed in Python.
"""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from moodmill.llm.batches import (
    unflatten_bytes,
    flatten_bytes,
    lengths_to_offsets,
    runs,
)

N_FEATURES = 1 << 17

# Context words that indicate PII or a non-sensitive number, grouped by category.
CUE_WORDS = {
    "title": "mr mrs ms miss dr prof herr frau monsieur madame mme señor señora sra",
    "name": "name named signed regards sincerely dear patient",
    "phone": "phone telephone tel call mobile fax telefon téléphone teléfono",
    "secret": "password passwd passwort token secret key api_key apikey bearer",
    "account": "ssn iban passport account",
    "card": "card visa mastercard",
    "host": "ip host server",
    "harmless": "version release order invoice isbn commit checksum page chapter",
    "at": "at (at)",
    "dot": "dot (dot)",
    "link": "is was",
}

# Word delimiters. A full stop or colon is a delimiter only when no word character follows it.
SEPARATORS = string.whitespace + "\"'`=,;<>[]{}|!?#*&%$"

_WORD_BYTE_MASK = bytes(chr(byte) not in SEPARATORS for byte in range(256))
_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(0x80, 0x100)),
    b"A" * 26 + b"9" * 10 + b"a" * (26 + 0x80),
)
_WORD_TO_CUE = {word: cue for cue, words in CUE_WORDS.items() for word in words.split()}


class WordSpans:
    """Word boundaries for a batch of texts.

    ``starts`` and ``ends`` are byte offsets into ``data``. ``line_offsets`` holds the index of each line's first word.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.text_offsets = flatten_bytes(texts)
        self._inside = np.frombuffer(
            bytearray(self.data).translate(_WORD_BYTE_MASK), bool
        )
        is_dot_or_colon = (self.data == ord(".")) | (self.data == ord(":"))
        starts, ends = runs(is_dot_or_colon, self.text_offsets)
        word_continues = self._inside.take(ends, mode="clip") & ~np.isin(
            ends, self.text_offsets
        )
        self._inside[is_dot_or_colon] = np.repeat(word_continues, ends - starts)
        self.starts, self.ends = runs(self._inside, self.text_offsets)
        line_breaks = np.concatenate(
            [self.text_offsets, np.flatnonzero(self.data == ord("\n"))]
        )
        self.line_offsets = np.unique(np.searchsorted(self.starts, line_breaks))

    def locate(
        self, first_word: np.ndarray, last_word: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index and the start and end code point offsets of each inclusive word span."""
        rows = np.searchsorted(self.text_offsets, self.starts[first_word], "right") - 1
        byte_offsets = np.stack(
            [self.text_offsets[rows], self.starts[first_word], self.ends[last_word]]
        )
        text_starts, starts, ends = byte_offsets - np.searchsorted(
            np.flatnonzero((self.data & 0xC0) == 0x80), byte_offsets
        )
        return rows, starts - text_starts, ends - text_starts

    def features(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield dictionary-encoded features: a small table of feature ids and each word's row index into it."""
        word_bytes = self.data[self._inside].tobytes()
        offsets = lengths_to_offsets(self.ends - self.starts)
        shapes = unflatten_bytes(_shape_bytes(word_bytes), offsets).dictionary_encode()
        feature_names = [
            _shape_features(shape.decode()) for shape in shapes.dictionary.to_pylist()
        ] or [_shape_features("")]
        yield from self._around("shape", feature_names, shapes.indices.to_numpy(), (0,))
        yield from self._around(
            "outline",
            [names[:1] for names in feature_names],
            shapes.indices.to_numpy(),
            (-1, 1),
        )

        lowercased = unflatten_bytes(
            np.frombuffer(word_bytes.lower(), np.uint8), offsets
        )
        cue_ids = (
            pc.index_in(lowercased, pa.array(list(_WORD_TO_CUE), lowercased.type))
            .fill_null(len(_WORD_TO_CUE))
            .to_numpy()
        )
        yield from self._around(
            "cue",
            [[cue] for cue in (*_WORD_TO_CUE.values(), "")],
            cue_ids,
            (-2, -1, 0, 1, 3),
        )

        delimited_data = np.append(self.data, np.uint8(0))
        delimited_data[self.text_offsets] = ord("\n")
        yield from self._around(
            "mark",
            [[chr(byte)] for byte in range(0x80)],
            delimited_data[self.ends],
            (-1,),
        )

    def _around(
        self,
        kind: str,
        feature_names: list[list[str]],
        rows: np.ndarray,
        shifts: tuple[int, ...],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield hashed features of the word at each offset in ``shifts``, padding with "edge" at line boundaries."""
        feature_names = [*feature_names, ["edge"] * len(feature_names[0])]
        for shift in shifts:
            table = [
                [
                    zlib.crc32(f"{kind} {shift} {name}".encode()) % N_FEATURES
                    for name in names
                ]
                for names in feature_names
            ]
            shifted = np.roll(rows, -shift)
            edge_indexes = self.line_offsets[:, None] + np.arange(
                min(-shift, 0), max(-shift, 0)
            )
            shifted[edge_indexes[(edge_indexes >= 0) & (edge_indexes < len(rows))]] = (
                len(feature_names) - 1
            )
            yield np.array(table), shifted


def _shape_bytes(word_bytes: bytes) -> np.ndarray:
    """Map each UTF-8 byte to its shape symbol, so a multi-byte character produces several symbols.

    Outside ASCII, À to Þ are treated as uppercase and everything else as lowercase.
    """
    data = np.frombuffer(word_bytes, np.uint8)
    shapes = np.frombuffer(bytearray(word_bytes).translate(_SHAPE_TABLE), np.uint8)
    uppercase_offsets = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] <= 0x9E))
    shapes[uppercase_offsets] = shapes[uppercase_offsets + 1] = ord("A")
    return shapes


def _shape_features(shape: str) -> list[str]:
    """Return a shape's features: collapsed shape, digit pattern, charset, length and transition buckets, and bias."""
    collapsed = re.sub(r"(?<=(.))\1+", "", shape)
    charset = "".join(sorted(set(shape)))
    return [
        f"outline {collapsed[:12]}",
        f"digits {re.sub('(?<=[aA])[aA]+', '', shape)[:24]}",
        f"characters {charset}",
        f"length {charset} {min(len(shape) // 4, 5)}",
        f"changes {min(len(collapsed) // 3, 3)} {min(len(shape) // 8, 2)}",
        "bias",
    ]
