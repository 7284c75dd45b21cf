"""Small test corpora. All texts, addresses and numbers are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.sources.tables import create_local_df

SCHEMA = "doc_id bigint, text string, lang string, source string"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *"key row cell salt _salt draw count size score kept label chunk recipe fingerprint root position".split(),
    *"text_hash row_no verdict spans found evidence ids task target schedule ordinal place n good".split(),
    "odd.`name",
)

SYLLABLES = {
    "en": "th er on an ing wh ble ly".split(),
    "de": "sch ung keit ein ü ä ge pf".split(),
}


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate sentences of synthetic words mixed with stop words."""
    rng = random.Random(seed)
    stop_words = {"en": ["the", "of", "and"], "de": ["der", "und", "mit"]}[lang]
    words = [
        (
            rng.choice(stop_words)
            if rng.random() < 0.25
            else "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        )
        for _ in range(n_words)
    ]
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [20, 2, 1])[0] for word in words
    ).rstrip()


LONG_TEXT = generate_text(0, 40_000)

EDGE_CASE_ROWS = [
    (1, None, "en", "web"),
    (2, "", None, "web"),
    (3, " \t\n\x0b\x0c\r ", "de", None),
    (4, generate_text(4, 80), "en", "web"),
    (4, generate_text(4, 80), "en", "web"),
    (4, generate_text(5, 90, "de"), "de", "books"),
    (None, generate_text(6, 70), "en", None),
    (-7, generate_text(4, 80), None, "books"),
    (8, LONG_TEXT, "en", "Web"),
    (9, "x" * 100_000, "en", "web"),
    (10, "12 345 !!!", "de", "é"),
    (11, "Ünï😀code ÄÖ  two  spaces \n\n\nİ it's <|endoftext|> \x00 end ", "de", "😀"),
    (12, "One two", "en", ""),
    (13, "la " * 5000, "en", "web"),
    (2**63 - 1, generate_text(7, 300, "de") + " jo@example.org", "de", "books"),
]


def corpus(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame, padding short tuples with nulls and adding ``CONFLICTING_COLUMNS``."""
    padded_rows = [(*row, *[None] * (4 - len(row))) for row in rows]
    return create_local_df(spark, padded_rows, SCHEMA).select(
        "*", *(F.lit("own").alias(name) for name in CONFLICTING_COLUMNS)
    )


def make_numbered_corpus(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return corpus(spark, list(enumerate(texts)))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
