"""Test SimHash fingerprints, edges and connected components against a brute-force pairwise comparison."""

import random
import string

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from moodmill.llm import jobs, simhash
from moodmill.llm.components import connected_components
from moodmill.operators import joins
from moodmill.sources.tables import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_numbered_corpus,
    generate_text,
    split_words,
)

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def fingerprint(text: str | None) -> int:
    words = split_words((text or "").translate(ASCII_LOWERCASE_MAP))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> set[frozenset]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return set(map(frozenset, components.values()))


def find_near_duplicate_groups(
    fingerprints: set[int], radius: int = 3
) -> set[frozenset]:
    edges = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= radius
    )
    return find_connected_components(fingerprints, edges)


def test_near_duplicates_job_matches_brute_force(spark, data_dir, documents):
    rows = jobs.report_near_duplicates(spark, data_dir).collect()
    expected = {doc_id: fingerprint(row["text"]) for doc_id, row in documents.items()}
    assert sorted(row[:2] for row in rows) == sorted(
        (doc_id, f"{fp:016x}") for doc_id, fp in expected.items()
    )
    group_by_fp = {
        fp: group
        for group in find_near_duplicate_groups(set(expected.values()))
        for fp in group
    }
    min_doc_ids = {
        group_by_fp[fp]: doc_id for doc_id, fp in sorted(expected.items(), reverse=True)
    }
    assert all(
        row.component_id == min_doc_ids[group_by_fp[expected[row.doc_id]]]
        for row in rows
    )


def test_transitive_near_duplicates_form_one_component(spark):
    words = split_words(generate_text(1, 3000))
    texts = [" ".join(words[start : start + 2000]) for start in range(0, 300, 2)]
    expected = list(map(fingerprint, texts))
    assert (
        len(find_near_duplicate_groups(set(expected))) == 1
        and (expected[0] ^ expected[-1]).bit_count() > 3
    )
    assert {
        row.component_id
        for row in simhash.find_near_duplicates(
            make_numbered_corpus(spark, texts)
        ).collect()
    } == {0}


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    rows = simhash.find_near_duplicates(odd_docs).collect()
    assert sorted(row.fingerprint % 2**64 for row in rows) == sorted(
        fingerprint(row[1]) for row in EDGE_CASE_ROWS
    )
    duplicates = sorted(
        (row.doc_id, row.component_id, row.kept)
        for row in rows
        if row.component_size > 1
    )
    assert duplicates == [
        (-7, -7, True),
        (1, 1, True),
        (2, 1, False),
        (3, 1, False),
        (4, -7, False),
        (4, -7, False),
    ]
    deduplicated_df = simhash.drop_near_duplicates(odd_docs)
    assert (
        deduplicated_df.columns == odd_docs.columns
        and deduplicated_df.count() == len(EDGE_CASE_ROWS) - 4
    )
    assert simhash.drop_near_duplicates(no_docs).collect() == []


@pytest.mark.parametrize("radius", [3, 5])
def test_skewed_buckets_preserve_connectivity(spark, monkeypatch, radius):
    monkeypatch.setattr(simhash, "SLAB_ROWS", 150)
    monkeypatch.setattr(simhash, "TILE_ROWS", 16)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 200)
    rng = random.Random(radius)
    values = [rng.getrandbits(64) for _ in range(300)]
    for i in range(900):
        parent = values[0] if i % 2 else rng.choice(values)
        values.append(
            parent
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, radius + 1)))
        )
    signed = {value - 2**63 for value in values}
    edges_df = simhash.find_near_duplicate_edges(
        create_local_df(spark, [(value,) for value in signed], "fingerprint bigint"),
        radius,
    )
    assert find_connected_components(
        signed, edges_df.collect()
    ) == find_near_duplicate_groups(signed, radius)


def test_prunes_tiles_by_popcount_difference(monkeypatch):
    monkeypatch.setattr(simhash, "TILE_ROWS", 2)
    values = np.array([2**bits - 1 for bits in (0, 1, 4, 5, 9, 10)], np.uint64)
    pairs_per_tile = [
        set(zip(*pairs))
        for pairs in simhash.find_pairs_within_radius(values, values, 3)
    ]
    assert len(pairs_per_tile) == 4 and (1, 2) in set.union(*pairs_per_tile)


def test_connected_components_on_chain_star_and_sparse_graphs(spark):
    rng = random.Random(0)
    edges = [(node, node + 1) for node in range(400)] + [
        (-1, -node) for node in range(1, 500)
    ]
    edges += [
        (rng.randrange(1000, 1600), rng.randrange(1000, 1600)) for _ in range(400)
    ]
    roots = connected_components(
        create_local_df(spark, edges, "node bigint, other bigint")
    ).collect()
    nodes = {node for edge in edges for node in edge}
    components = find_connected_components(nodes, edges)
    assert find_connected_components(nodes, roots) == components
    assert (
        len(roots) == len(nodes) - len(components)
        and not dict(roots).keys() & dict(roots).values()
    )
