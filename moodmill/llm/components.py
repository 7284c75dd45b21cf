"""Distributed connected components.

Nodes are hash-partitioned into a few buckets of bounded size. In each iteration, a bucket receives its nodes' edges,
finds their local components and replaces them with two-level stars: each node points to the component's first node in
its own bucket, which points to the component's first node overall. This limits the root of a large component to one
edge per bucket rather than one per node. Iteration stops when no bucket changes an edge.
See Kim, Han and Park, "UniCon", PLOS ONE 2022.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from moodmill.sharing import ship_package
from moodmill.sources.storage import materialize

_EDGES_PER_BUCKET = 1_000_000

# Multiplying by an odd number permutes the 64-bit integers. Paths contract faster in this pseudorandom order.
_HASH_MULTIPLIER = np.int64(0x1E3779B97F4A7C15)

_STAR_SCHEMA = (
    "node bigint, other bigint, root bigint, at_home boolean, changed boolean"
)


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` to the ``root`` of its component, given edges between ``node`` and ``other``.

    Roots have no output row. Each iteration is materialized, so a lost executor costs at most one iteration.
    """
    spark = links.sparkSession
    ship_package(spark)
    edges_df = materialize(
        links.select("node", "other").filter(F.col("node") != F.col("other")), "links"
    )
    # Before convergence, each bucket may send a root one edge per bucket. Using the cube root of the edge count
    # keeps that total at about one bucket's average load.
    n_edges = edges_df.count()
    n_buckets = math.ceil(max(1, n_edges ** (1 / 3), n_edges / _EDGES_PER_BUCKET))
    bucket_cols = {
        f"{endpoint}_home": F.pmod(F.hash(endpoint), F.lit(n_buckets))
        for endpoint in ("node", "other")
    }
    while True:
        bucketed_df = edges_df.select("node", "other").withColumns(bucket_cols)
        exploded_df = bucketed_df.withColumn(
            "home", F.explode(F.array_distinct(F.array(*bucket_cols)))
        )
        observation = Observation()
        contracted_df = exploded_df.groupBy("home").applyInArrow(
            _contract_edges, _STAR_SCHEMA
        )
        edges_df = materialize(
            contracted_df.observe(observation, F.bool_or("changed").alias("changed")),
            "stars",
        )
        if not observation.get["changed"]:
            return edges_df.filter("at_home").select("node", "root")


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union ``left`` with ``right`` and return the updated ``roots``, the smallest index in each node's component."""
    while (unmerged := roots[left] != roots[right]).any():
        endpoint_roots = roots[left[unmerged]], roots[right[unmerged]]
        left = np.maximum(*endpoint_roots)
        right = np.minimum(*endpoint_roots)
        np.minimum.at(roots, left, right)
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _contract_edges(links: pa.Table) -> pa.Table:
    endpoints = np.concatenate([links["node"].to_numpy(), links["other"].to_numpy()])
    endpoint_buckets = np.concatenate(
        [links["node_home"].to_numpy(), links["other_home"].to_numpy()]
    )
    _, first_idx, ranks = np.unique(
        endpoints * _HASH_MULTIPLIER, return_index=True, return_inverse=True
    )
    nodes = endpoints[first_idx]
    buckets = endpoint_buckets[first_idx]
    node_idx = np.arange(len(first_idx))
    left, right = np.split(ranks, 2)
    roots = union_edges(node_idx.copy(), left, right)

    _, first_in_bucket, group_idx = np.unique(
        roots << 32 | buckets, return_index=True, return_inverse=True
    )
    local_roots = first_in_bucket[group_idx]
    children = np.flatnonzero(roots != node_idx)
    parents = np.where(local_roots == node_idx, roots, local_roots)[children]
    input_edges = np.unique(np.maximum(left, right) << 32 | np.minimum(left, right))
    return pa.table(
        {
            "node": nodes[children],
            "other": nodes[parents],
            "root": nodes[roots[children]],
            "at_home": buckets[children] == links["home"][0].as_py(),
            "changed": np.full(
                len(children), not np.array_equal(input_edges, children << 32 | parents)
            ),
        }
    )
