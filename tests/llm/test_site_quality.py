"""Test the quality classifier on held-out documents and the Bayesian shrinkage of site scores."""

import numpy as np
import pytest

from moodmill.llm import jobs
from moodmill.llm.site_quality import (
    add_site_posteriors,
    fit_quality_classifier,
    score_quality,
    parse_web_pages,
)
from moodmill.operators import joins
from moodmill.sources.tables import create_local_df
from tests.helpers import (
    assert_same_rows,
    collect_rows,
    largest_task_share,
    read_table_rows,
)
from tests.llm.corpora import EDGE_CASE_ROWS

SCORED_DOCS_SCHEMA = "doc_id bigint, host string, path string, log_odds double"


def with_site_columns(docs_df):
    return docs_df.withColumnsRenamed({"source": "host", "lang": "path"})


def test_held_out_accuracy(spark, data_dir):
    docs_df = jobs.read_corpus(spark, data_dir)
    labels_df = jobs.read_corpus(spark, data_dir, "labels")
    scored_df = score_quality(
        with_site_columns(docs_df),
        fit_quality_classifier(
            docs_df, labels_df.where("doc_id % 2 = 0"), max_rows=150
        ),
    )
    rows = scored_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id").collect()
    assert np.mean([row.kept == row.quality for row in rows]) >= 0.96


def test_site_quality_job_scores_every_document_and_page(spark, data_dir, documents):
    rows = jobs.score_site_quality(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows if row.page_id is None) == sorted(
        documents
    )
    pages = [row for row in rows if row.doc_id is None]
    assert sorted(row.page_id for row in pages) == sorted(
        page["page_id"] for page in read_table_rows(data_dir, "pages")
    )
    assert 0.75 < np.mean([row.kept for row in pages]) < 0.95


def test_posteriors_have_lower_mse_than_unpooled_and_pooled_rates(spark):
    rng = np.random.default_rng(0)
    true_rates = {}
    rows = []
    for host in map(str, range(150)):
        host_rate = rng.beta(4, 2)
        for path in "abc":
            true_rates[host, path] = rng.beta(10 * host_rate, 10 * (1 - host_rate))
            labels = rng.random(rng.integers(1, 12)) < true_rates[host, path]
            rows += [
                (int(is_good), host, path, 20.0 if is_good else -20.0)
                for is_good in labels
            ]
    posteriors_pdf = add_site_posteriors(
        create_local_df(spark, rows, SCORED_DOCS_SCHEMA), good_share=0.5
    ).toPandas()
    expected = np.array(
        [true_rates[site] for site in zip(posteriors_pdf.host, posteriors_pdf.path)]
    )
    unpooled = posteriors_pdf.groupby(["host", "path"]).doc_id.transform("mean")
    errors = [
        np.mean((estimate - expected) ** 2)
        for estimate in (
            posteriors_pdf.path_score,
            unpooled,
            posteriors_pdf.doc_id.mean(),
        )
    ]
    assert errors[0] < 0.85 * min(errors[1:])


def test_site_prior_decides_only_ambiguous_documents(spark, monkeypatch):
    site_log_odds = {
        ("good", "a"): 9.0,
        ("good", "b"): 9.0,
        ("good", "ads"): -9.0,
        ("spam", "a"): -9.0,
        ("spam", "b"): -9.0,
    }
    rows = [
        (doc_id, *site, log_odds)
        for site, log_odds in site_log_odds.items()
        for doc_id in range(100, 200)
    ]
    rows += [(doc_id, "good", "a", 9.0) for doc_id in range(200, 1200)]
    ambiguous_doc_sites = [
        ("good", "a"),
        ("good", "new"),
        ("unknown", "a"),
        ("spam", "new"),
        ("good", "ads"),
    ]
    rows += [
        (doc_id, *site, 0.0) for doc_id, site in enumerate(ambiguous_doc_sites)
    ] + [(9, "spam", "a", 9.0)]
    scored_df = create_local_df(spark, rows, SCORED_DOCS_SCHEMA)
    posterior_rows = collect_rows(
        add_site_posteriors(scored_df, good_share=0.5).orderBy("doc_id")
    )
    scores = [row["score"] for row in posterior_rows]
    assert (
        scores[0] > scores[1] > scores[2] > 0.5 > max(scores[3:5])
        and posterior_rows[5]["kept"]
    )
    assert scores[2] == pytest.approx(0.8, abs=0.01)

    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    shuffled_df = add_site_posteriors(scored_df, good_share=0.5)
    assert_same_rows(collect_rows(shuffled_df), posterior_rows)
    assert largest_task_share(shuffled_df) < 1 / 3


def test_handles_edge_case_rows_and_empty_input(spark, odd_docs, no_docs):
    labels = [(1, 0), (2, 0), (4, 1), (4, 1), (8, 1), (9, None), (None, 1), (13, 0)]
    classifier = fit_quality_classifier(
        odd_docs, create_local_df(spark, labels, "doc_id bigint, quality int")
    )
    rows = score_quality(with_site_columns(odd_docs), classifier).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        0 <= value <= 1 for row in rows for value in row[3:]
    )
    assert {row.kept for row in rows if row.doc_id in (1, 2, 3)} == {False}

    untrained = fit_quality_classifier(
        no_docs, create_local_df(spark, [], "doc_id bigint, quality int")
    )
    assert (
        not any(untrained.weights)
        and score_quality(with_site_columns(no_docs), untrained).collect() == []
    )


def test_parse_web_pages_extracts_text_host_and_path(spark):
    html = "<head><title>T</title><body><script>'</p>'</script><nav>menu</nav><p>a &lt; <b>b</b></p><!-- ad -->c < d"
    rows = [
        (0, "HTTPS://me@WWW.Example.org:80/News/1?x=/y/", html),
        (1, "http://example.org/a", "<script>" * 50_000),
    ]
    rows += [(2, "no address", ""), (3, None, None)]
    parsed_df = parse_web_pages(
        create_local_df(spark, rows, "page_id bigint, url string, html string")
    ).orderBy("page_id")
    assert [
        (row.text and row.text.split(), row.host, row.path)
        for row in parsed_df.collect()
    ] == [
        (["a", "<", "b", "c", "<", "d"], "example.org", "News"),
        ([], "example.org", ""),
        ("", "", ""),
        (None, None, None),
    ]
