"""Tokenizers and the encoder settings that convert tokens to model input."""

from __future__ import annotations

import json
import re
import unicodedata
import zlib
from abc import ABC, abstractmethod
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property, lru_cache
from heapq import heappop, heappush
from itertools import pairwise
from typing import ClassVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from moodmill.models.sequences import RaggedArray

# Special tokens and the end-of-word suffix.
SPECIAL_PIECES = ("<s>", "<pad>", "</s>", "<unk>")
WORD_END = "</w>"

# The equivalent special tokens in BERT vocabularies.
_BERT_SPECIAL_PIECES = ("[CLS]", "[PAD]", "[SEP]", "[UNK]")

MAX_LENGTH = 32

# Pass as max_length to disable truncation.
UNLIMITED = 2**31 - 1

_WORD_CACHE_SIZE = 200_000
_TERM_PATTERN = re.compile(r"\w+|\S")


class Tokenizer(ABC):
    """Base class for converting sentences to tokens.

    Token ids need not be contiguous, so tokens are represented internally by *row*: their index in the sorted
    ids. Models index their weights by row, and ``token_ids[row]`` maps back to the id. ``start``, ``pad``,
    ``end`` and ``unknown`` are the row indices of the special tokens.

    ``parts`` holds the constructor arguments. They are the only pickled state, and are saved under the file
    names in ``files``.
    """

    kind: ClassVar[str]
    files: ClassVar[tuple[str, ...]]

    def __init__(
        self, parts: tuple, token_ids: np.ndarray, special_rows: Iterable[int]
    ):
        self.parts = parts
        self.token_ids = token_ids
        self.start, self.pad, self.end, self.unknown = special_rows

    def __reduce__(self):
        return type(self), self.parts

    def __len__(self) -> int:
        return len(self.token_ids)

    def token_id(self, row: int) -> int:
        return int(self.token_ids[row])

    @abstractmethod
    def tokenize(self, sentences: pa.Array) -> RaggedArray:
        """Tokenize each sentence without truncating or adding special tokens. Null sentences yield no tokens."""


class WordTokenizer(Tokenizer):
    """Splits sentences on ASCII whitespace and tokenizes each word independently of its context."""

    def tokenize(self, sentences: pa.Array) -> RaggedArray:
        # Split and dictionary-encode in Arrow so that Python only processes the distinct words.
        words = pc.ascii_split_whitespace(sentences.fill_null(""))
        dict_encoded = words.flatten().dictionary_encode()
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        token_lookup = pa.array(
            list(map(self._cached_word_rows, distinct_words)), pa.list_(pa.int32())
        )
        word_tokens = RaggedArray.from_arrow(token_lookup).take(
            dict_encoded.indices.to_numpy()
        )
        return RaggedArray(
            word_tokens.values, np.diff(word_tokens.offsets[words.offsets.to_numpy()])
        )

    @abstractmethod
    def _word_rows(self, word: str) -> list[int]:
        """Return the token rows for one word. Leading or trailing whitespace in a sentence yields an empty word."""

    @cached_property
    def _cached_word_rows(self):
        return lru_cache(_WORD_CACHE_SIZE)(self._word_rows)


class BytePairTokenizer(WordTokenizer):
    """BPE tokenizer that applies ``merges`` to each word and looks up the resulting pieces in ``vocabulary``.

    The two tables follow the ``bpe_merges`` and ``vocab_pieces`` schemas, respectively.
    """

    kind = "byte_pair"
    files = ("vocab_pieces.parquet", "bpe_merges.parquet")

    def __init__(self, vocabulary: pa.Table, merges: pa.Table):
        self.vocabulary = vocabulary.sort_by("token_id")
        self.merges = merges.sort_by("merge_rank")
        self._rows = {
            piece: row for row, piece in enumerate(self.vocabulary["piece"].to_numpy())
        }
        pairs = zip(
            self.merges["left_piece"].to_numpy(), self.merges["right_piece"].to_numpy()
        )
        self._ranks = {pair: rank for rank, pair in enumerate(pairs)}
        if missing := [piece for piece in SPECIAL_PIECES if piece not in self._rows]:
            raise ValueError(f"the vocabulary lacks {', '.join(missing)}")
        special_rows = (self._rows[piece] for piece in SPECIAL_PIECES)
        super().__init__(
            (self.vocabulary, self.merges),
            self.vocabulary["token_id"].to_numpy(),
            special_rows,
        )

    def _word_rows(self, word: str) -> list[int]:
        pieces = self._merged([*word[:-1], word[-1] + WORD_END]) if word else []
        return [self._rows.get(piece, self.unknown) for piece in pieces]

    def _merged(self, characters: list[str]) -> list[str]:
        """Merge all occurrences of the lowest-ranked pair, left to right, and repeat until no merge applies.

        Uses a priority queue and a doubly linked list, so even a megabyte without whitespace takes only seconds.
        """
        ranks = self._ranks
        pieces = [None, *characters, None]
        prev_idx = list(range(-1, len(pieces)))
        next_idx = list(range(1, len(pieces) + 1))
        heap = sorted(
            (ranks[pair], left)
            for left, pair in enumerate(pairwise(pieces))
            if pair in ranks
        )
        while heap:
            min_rank, positions = heap[0][0], []
            while heap and heap[0][0] == min_rank:
                positions.append(heappop(heap)[1])
            for left in positions:
                right = next_idx[left]
                if ranks.get((pieces[left], pieces[right])) != min_rank:
                    continue
                pieces[left], pieces[right] = pieces[left] + pieces[right], None
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                for pos in (prev_idx[left], left):
                    if (pair := (pieces[pos], pieces[next_idx[pos]])) in ranks:
                        heappush(heap, (ranks[pair], pos))
        return [piece for piece in pieces if piece]


class HashingTokenizer(WordTokenizer):
    """Vocabulary-free tokenizer that hashes each term to one of ``size`` rows, deduplicated per sentence.

    Text is NFC-normalized and lowercased. A term is a run of word characters or one other non-whitespace character.
    """

    kind = "hashing"
    files = ("hashed_rows.json",)

    def __init__(self, size: int):
        super().__init__((size,), np.arange(size), range(len(SPECIAL_PIECES)))

    def tokenize(self, sentences: pa.Array) -> RaggedArray:
        return super().tokenize(sentences).distinct()

    def _word_rows(self, word: str) -> list[int]:
        terms = _TERM_PATTERN.findall(unicodedata.normalize("NFC", word).lower())
        n_reserved = len(SPECIAL_PIECES)
        return [
            n_reserved + zlib.crc32(term.encode()) % (len(self) - n_reserved)
            for term in terms
        ]


class PublishedTokenizer(Tokenizer):
    """The content of a model's ``tokenizer.json``. Needs the package ``tokenizers`` on the executors."""

    kind = "published"
    files = ("tokenizer.json",)

    def __init__(self, config: dict):
        import tokenizers

        backend = self._backend = tokenizers.Tokenizer.from_str(json.dumps(config))
        backend.no_truncation()
        backend.no_padding()
        # Treat special tokens that appear literally in a sentence as plain text.
        backend.encode_special_tokens = True
        candidates = (
            [backend.token_to_id(piece) for piece in pieces]
            for pieces in (SPECIAL_PIECES, _BERT_SPECIAL_PIECES)
        )
        special_rows = next((rows for rows in candidates if None not in rows), None)
        if special_rows is None:
            raise ValueError(
                f"the tokenizer has neither all of {SPECIAL_PIECES} nor all of {_BERT_SPECIAL_PIECES}"
            )
        super().__init__(
            (config,), np.arange(max(backend.get_vocab().values()) + 1), special_rows
        )

    def tokenize(self, sentences: pa.Array) -> RaggedArray:
        encodings = self._backend.encode_batch_fast(
            sentences.fill_null("").to_pylist(), add_special_tokens=False
        )
        return RaggedArray.from_arrow(
            pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))
        )


@dataclass(frozen=True)
class Encoder:
    """A tokenizer and its encoding settings. ``max_length`` includes the start and end tokens, if added."""

    tokenizer: Tokenizer
    max_length: int = MAX_LENGTH
    add_special_tokens: bool = True

    def __post_init__(self):
        if self.max_length < 2:
            raise ValueError(f"max_length must be at least 2, not {self.max_length}")

    @property
    def max_tokens(self) -> int:
        """Maximum number of tokens per sentence, excluding the start and end tokens."""
        return self.max_length - 2 if self.add_special_tokens else self.max_length

    def encode(self, sentences: pa.Array) -> RaggedArray:
        return self.encode_tokens(self.tokenizer.tokenize(sentences))

    def encode_tokens(self, tokens: RaggedArray) -> RaggedArray:
        truncated = tokens.head(self.max_tokens)
        return (
            truncated.between(self.tokenizer.start, self.tokenizer.end)
            if self.add_special_tokens
            else truncated
        )
