"""Score document quality from text, host and path using hierarchical empirical Bayes.

A classifier predicts the probability that each document is good. The share of good documents is modelled with beta
distributions: each host varies around the corpus mean and each path around its host, with the dispersion estimated
from the corpus. Estimates for large sites are dominated by their own data, while sparse sites shrink toward the
parent level. The estimate for a document's path is the prior, which is updated with the evidence from its text.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.llm.batches import map_texts
from moodmill.llm.documents import sample_labelled_documents
from moodmill.llm.logistic import collect_examples, fit_logistic, log_odds, probability
from moodmill.llm.text_profile import N_FEATURES, profile
from moodmill.operators.joins import join_lookup
from moodmill.sources.storage import materialize

# Bounds on the prior strength: the weight of the parent level, as a pseudo-count of documents.
MIN_STRENGTH, MAX_STRENGTH = 2.0, 10_000.0

# Boilerplate elements whose content is dropped, and block elements that produce a line break.
_BOILERPLATE_TAGS = "head|script|style|nav|footer|aside"
_BLOCK_TAGS = "p|div|br|li|tr|h[1-6]|article|section"

_HTML_ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&nbsp;": " ",
    "&amp;": "&",
}


@dataclass(frozen=True)
class QualityClassifier:
    """Logistic regression weights for text profile features, and the share of good documents in the training set."""

    weights: tuple[float, ...]
    good_share: float


def fit_quality_classifier(
    docs: DataFrame, labels: DataFrame, max_rows: int = 20_000
) -> QualityClassifier:
    """Fit on at most ``max_rows`` documents with ``quality`` 0 or 1 in ``labels``. With none, all texts score 0.5."""
    sample = _with_profile(sample_labelled_documents(docs, labels, "quality", max_rows))
    features, targets = collect_examples(sample, _features(), max_rows)
    weights = fit_logistic(
        features, targets, [0.0] * (features.shape[1] + 1), penalty=0.1
    )
    return QualityClassifier(weights, (int(targets.sum()) + 1) / (len(targets) + 2))


def score_quality(
    docs: DataFrame, classifier: QualityClassifier, ids: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """Score rows with ``text``, ``host`` and ``path`` columns. The texts are read once and never shuffled.

    Returns one row per input row: its ``ids``, ``host``, ``path`` and the columns from :func:`add_site_posteriors`.
    Null text is treated as empty. Duplicate rows are counted separately.
    """
    logit = log_odds(classifier.weights, _features()).alias("log_odds")
    predictions = materialize(
        _with_profile(docs).select(*ids, "host", "path", logit), "judged"
    )
    return add_site_posteriors(predictions, classifier.good_share)


def add_site_posteriors(predictions: DataFrame, good_share: float) -> DataFrame:
    """Replace any classifier's ``log_odds``, whose base rate is ``good_share``, with host- and path-adjusted scores.

    - ``text_score``: the probability that the document is good, based on its text alone;
    - ``host_score``: the posterior share of good documents on the host;
    - ``path_score``: the leave-one-out posterior share for the path, to avoid double-counting the document;
    - ``score``: ``path_score`` updated with the text's evidence, and ``kept``: whether that is at least 0.5.

    A null host or path is treated as an empty string. ``predictions`` is read twice.
    """
    scored = predictions.fillna("", ["host", "path"]).withColumn(
        "text_score", probability(F.col("log_odds"))
    )
    # Decimal sums are exact, so the scores do not depend on the order in which tasks finish.
    path_aggs = F.count("*").alias("n"), F.sum(
        F.col("text_score").cast("decimal(13, 12)")
    ).alias("good")
    path_stats = materialize(scored.groupBy("host", "path").agg(*path_aggs), "paths")
    host_aggs = F.sum("n").alias("host_n"), F.sum("good").alias("host_good")
    host_stats = materialize(path_stats.groupBy("host").agg(*host_aggs), "hosts")
    n, host_n = F.col("n"), F.col("host_n")
    good = F.col("good").cast("double")
    host_good = F.col("host_good").cast("double")

    total, total_good = (
        float(value or 0)
        for value in host_stats.agg(F.sum("host_n"), F.sum("host_good")).first()
    )
    corpus_mean = (total_good + good_share) / (total + 1)
    host_strength = _estimate_prior_strength(
        host_stats, host_n, host_good, F.lit(max(total, 1.0)), F.lit(total_good)
    )
    site_stats = join_lookup(path_stats, host_stats, ["host"], salt_by="path")
    path_strength = _estimate_prior_strength(site_stats, n, good, host_n, host_good)

    other_paths_mean = (host_good - good + host_strength * corpus_mean) / (
        host_n - n + host_strength
    )
    other_docs_good = F.greatest(good - F.col("text_score"), F.lit(0.0))
    posteriors = {
        "host_score": (host_good + host_strength * corpus_mean)
        / (host_n + host_strength),
        "path_score": (other_docs_good + path_strength * other_paths_mean)
        / (n - 1 + path_strength),
    }
    salted = scored.withColumn("draw", F.xxhash64(*predictions.columns))
    enriched = join_lookup(
        salted, site_stats, ["host", "path"], salt_by="draw"
    ).withColumns(posteriors)
    prior = F.least(F.greatest("path_score", F.lit(1e-9)), F.lit(1 - 1e-9))
    score = probability(
        F.col("log_odds")
        - math.log(good_share / (1 - good_share))
        + F.log(prior / (1 - prior))
    )
    passthrough = [name for name in predictions.columns if name != "log_odds"]
    return enriched.select(
        *passthrough,
        "text_score",
        *posteriors,
        score.alias("score"),
        (score >= 0.5).alias("kept"),
    )


def parse_web_pages(pages: DataFrame) -> DataFrame:
    """Parse ``page_id``, ``url`` and ``html`` into ``page_id``, ``text``, ``host`` and ``path``.

    The host is lowercased, with the port and any ``www.`` or ``m.`` prefix removed. The path is the URL's first
    directory. Each is empty if missing from the URL, and null if the URL is null.
    """
    host = F.regexp_extract(
        F.lower("url"),
        r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.|m\.)?([^/?#:]*)",
        1,
    )
    folder = F.regexp_extract("url", r"^[^/?#]*//[^/?#]*/([^/?#]*)/", 1)
    return pages.select(
        "page_id",
        extract_page_text(F.col("html")).alias("text"),
        host.alias("host"),
        folder.alias("path"),
    )


def extract_page_text(html: Column) -> Column:
    """Extract a page's main text, one line per block. Unclosed comments and boilerplate are stripped to the end."""
    text = F.regexp_replace(
        html,
        rf"(?is)<!--.*?(?:-->|\z)|<({_BOILERPLATE_TAGS})\b.*?(?:</\1\s*>|(?=<body\b)|\z)",
        " ",
    )
    text = F.regexp_replace(text, rf"(?i)</?(?:{_BLOCK_TAGS})\b[^<>]*+>", "\n")
    text = F.regexp_replace(text, r"<[/!a-zA-Z][^<>]*+>", "")
    for entity, character in _HTML_ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    return text


def _with_profile(docs: DataFrame) -> DataFrame:
    return docs.withColumn(
        "profile", map_texts(docs.sparkSession, profile, "array<double>")
    )


def _features() -> list[Column]:
    return [F.col("profile")[i] for i in range(N_FEATURES)]


def _estimate_prior_strength(
    groups: DataFrame, n: Column, good: Column, parent_n: Column, parent_good: Column
) -> float:
    """Estimate the beta-binomial prior strength, as a pseudo-count of documents, by the method of moments.

    Sampling noise explains some of the variance of the group shares around their parent's. The more overdispersion
    there is beyond that, the weaker the prior (Kleinman, 1973).
    """
    parent_share = parent_good / parent_n
    correction = 1 - n / parent_n
    observed_ss, sampling_ss, max_ss = groups.agg(
        F.sum(n * (good / n - parent_share) ** 2),
        F.sum(parent_share * (1 - parent_share) * correction),
        F.sum(parent_share * (1 - parent_share) * correction * n),
    ).first()
    if not observed_ss or observed_ss <= sampling_ss or max_ss <= sampling_ss:
        return MAX_STRENGTH
    return round(
        min(
            max((max_ss - observed_ss) / (observed_ss - sampling_ss), MIN_STRENGTH),
            MAX_STRENGTH,
        ),
        6,
    )
