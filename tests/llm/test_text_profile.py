"""Test batched text profiles against a per-text reference implementation."""

import math
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from moodmill.llm.quality_rules import STOP_WORDS
from moodmill.llm.text_profile import CHARACTER_CLASSES, profile
from tests.llm.corpora import EDGE_CASE_ROWS, split_words

TEXT_FRAGMENTS = [
    "The ",
    "of",
    "a b c ",
    "FÜR",
    "😀",
    "7",
    "#",
    ".",
    "...",
    "!",
    " ",
    "\n",
    "\r\n",
    "\t",
    "\xa0",
]


def count_repeated_items(items: list) -> int:
    return sum(count for count in Counter(items).values() if count > 1)


def compute_reference_profile(text: str) -> list[float]:
    words = split_words(text)
    lines = re.findall(r"[^\r\n]+", text)
    n_bytes = len("".join(words).encode())
    fractions = [
        (n_bytes, 12 * len(words)),
        *(
            (sum(map(text.count, char_class)), n_bytes)
            for char_class in CHARACTER_CLASSES
        ),
        (sum(word.lower() in STOP_WORDS for word in words), len(words)),
        (
            count_repeated_items(
                [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
            ),
            len(words),
        ),
        (count_repeated_items(lines), len(lines)),
        (len(lines), len(words)),
        (
            sum(bool(re.search(r"[^.][.!?][ \t\f]*$", line)) for line in lines),
            len(lines),
        ),
    ]
    ratios = [
        min(numerator / max(denominator, 1), 1) for numerator, denominator in fractions
    ]
    return [min(math.log1p(len(words)) / 8, 1), *ratios, *map(math.sqrt, ratios)]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join), max_size=5
    )
)
@example([row[1] or "" for row in EDGE_CASE_ROWS])
def test_batch_profile_matches_reference(texts):
    actual = profile(pa.array(texts, pa.string())).to_pylist()
    assert actual == [pytest.approx(compute_reference_profile(text)) for text in texts]
