"""Rule-based quality filtering that compiles a table of thresholds into a single projection.

The query plan is a scan and a projection of built-in functions, with no shuffle or Python UDFs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.llm.documents import WORD_PATTERN, let, matches, text_or_empty

# The most common function words in English, German, French and Spanish.
STOP_WORDS = tuple("""
    the of and to a in is that it for was on with as by be this are at from have not
    der die das und den von zu mit sich des auf für ist im dem nicht ein eine als auch
    de la le et les en un du une que pour est dans qui par sur pas au avec il
    el y los se las del por con no una su para al es lo como más
    """.split())


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds on the statistic ``count``, or on its ratio to the statistic ``per``.

    The rule passes if the denominator is zero. See :func:`compute_text_stats` for the available statistics.
    """

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None

    def broken(self, stats: Column) -> Column:
        value = (
            F.try_divide(stats[self.count], stats[self.per])
            if self.per
            else stats[self.count]
        )
        return (value < F.lit(self.at_least)) | (value > F.lit(self.at_most))


RULES = (
    Rule("too_short", "n_words", at_least=50),
    Rule("too_long", "n_words", at_most=1_000_000),
    Rule("word_length", "word_chars", "n_words", at_least=3, at_most=10),
    Rule("symbols", "n_symbols", "n_words", at_most=0.1),
    Rule("stop_words", "n_stop_words", "n_words", at_least=0.04),
    Rule("capitals", "n_capital_runs", "n_words", at_most=0.5),
    Rule("repeated_words", "n_repeat_words", "n_words", at_most=0.5),
    Rule("repeated_lines", "n_dup_lines", "n_lines", at_most=0.4),
    Rule("bullet_lines", "n_bullet_lines", "n_lines", at_most=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", "n_lines", at_most=0.3),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return ``doc_id``, the :func:`compute_text_stats` fields, ``broken_rules`` (names) and ``kept`` for each row.

    Null text is treated as empty, so all its statistics are 0. Duplicate rows and null ids get no special handling.
    """
    return docs.select("doc_id", verdict(rules, stop_words).alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def verdict(
    rules: Sequence[Rule] = RULES, stop_words: Sequence[str] = STOP_WORDS
) -> Column:
    """Build one expression that evaluates all rules on ``text``. Filter with ``docs.where(verdict()["kept"])``."""

    def evaluate_rules(stats: Column) -> Column:
        names = F.array(
            *(F.when(rule.broken(stats), rule.name) for rule in rules)
        ).cast("array<string>")
        violations = F.array_compact(names)
        return stats.withField("broken_rules", violations).withField(
            "kept", F.size(violations) == 0
        )

    return let(compute_text_stats(stop_words), evaluate_rules)


def compute_text_stats(stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Return a struct of counts over each row's full ``text``. Lines without a word are ignored.

    - ``n_words``, and ``word_chars``: their total length in code points;
    - ``n_symbols``: characters in ``#*$%&|<>``; ``n_capital_runs``: runs of two or more uppercase letters;
    - ``n_stop_words``: words matching a stop word, as given or capitalised;
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text;
    - ``n_lines``; ``n_dup_lines``: duplicates of an earlier line; ``n_bullet_lines``; ``n_ellipsis_lines``.
    """
    stop_word_variants = sorted(
        {*stop_words, *(word.capitalize() for word in stop_words)}
    )

    def build_counts(text: Column, words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_capital_runs": F.regexp_count(text, F.lit(r"\p{Lu}\p{Lu}++")),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(stop_word_variants))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": F.size(
                F.filter(
                    lines, lambda line: F.ltrim(line).substr(1, 1).isin("-", "*", "•")
                )
            ),
            "n_ellipsis_lines": F.size(
                F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
            ),
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    def split_and_count(text: Column) -> Column:
        lines_expr = F.filter(
            F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
        )
        return let(
            matches(text, WORD_PATTERN),
            lambda words: let(
                lines_expr, lambda lines: build_counts(text, words, lines)
            ),
        )

    return let(text_or_empty(), split_and_count)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated trigram.

    Sorting makes equal trigrams adjacent, so the cost is O(n log n) for n words, however repetitive the text is.
    Trigrams are first sorted as packed integers, with a hash in the upper 32 bits and the position in the lower 32.
    The few that share a hash are sorted again by their words, so hash collisions do not affect the count.
    """

    def pack_trigram(word: Column, pos: Column) -> Column:
        return (
            F.shiftleft(F.hash(word, words[pos + 1], words[pos + 2]).cast("bigint"), 32)
            + pos
        )

    def unpack_trigram(packed: Column) -> Column:
        pos = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", words[pos], words[pos + 1], words[pos + 2]).alias("words"),
            pos.alias("at"),
        )

    packed_trigrams = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), pack_trigram
    )
    candidates = _filter_duplicated(
        packed_trigrams, lambda packed: F.shiftright(packed, 32)
    )
    repeated = _filter_duplicated(
        F.transform(candidates, unpack_trigram), lambda trigram: trigram["words"]
    )
    covered_positions = F.transform(
        repeated, lambda trigram: F.sequence(trigram["at"], trigram["at"] + 2)
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))


def _filter_duplicated(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose ``key`` occurs more than once. The key must be a prefix of the items' sort key."""

    def filter_adjacent_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda item, i: (key(item) == key(F.get(ordered, i - 1)))
            | (key(item) == key(F.get(ordered, i + 1))),
        )

    return let(F.sort_array(items), filter_adjacent_duplicates)
