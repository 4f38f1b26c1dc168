"""Connected components by iterative graph contraction."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, min_by

from searchtrail.operators.batches import rebatch
from searchtrail.operators.lookup import lookup
from searchtrail.sources.scratch import materialize, materialize_counted

BLOCK_EDGES = 500_000
# Any odd multiplier permutes the 64-bit integers; this one is 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def connected_components(
    edges_df: DataFrame, block_links: int = BLOCK_EDGES
) -> DataFrame:
    """Assign a `component` id to each `node` in the edge list (`a`, `b`, both long).

    In each iteration, tasks convert the components within each block of edges into stars centred on the node
    with the lowest hash. Each node takes its lowest-hash centre as its parent, and the star edges are remapped
    to these parents, until no edges remain. Reseeding the hash shrinks any graph by a constant factor per
    iteration, so even a path graph converges in a logarithmic number of iterations. High-degree nodes add no
    extra cost because parent selection uses map-side aggregation.
    """
    parent_dfs, remaining_edges = [], True
    while remaining_edges:
        build_stars = partial(
            _build_star_edges, seed=len(parent_dfs), block_links=block_links
        )
        stars_df = materialize(
            edges_df.select("a", "b").mapInArrow(
                build_stars, "node long, centre long, priority long"
            )
        )
        parent_dfs.append(
            materialize(
                stars_df.groupBy("node").agg(
                    min_by("centre", "priority").alias("parent")
                )
            )
        )
        edges_df, remaining_edges = materialize_counted(
            _contract(stars_df.drop("priority"), parent_dfs[-1])
        )

    labels_df = parent_dfs.pop().toDF("node", "component")
    for parents_df in reversed(parent_dfs):
        labelled_df = lookup(
            parents_df, labels_df.toDF("parent", "component"), ["parent"]
        )
        labels_df = materialize(
            labelled_df.select(
                "node", coalesce("component", "parent").alias("component")
            )
        )
    return labels_df


def find_component_roots(edges: np.ndarray, node_count: int) -> np.ndarray:
    """Return the smallest node id in each node's component, given zero-based ids and a 2-by-n edge array."""
    roots = np.arange(node_count)
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return roots


def _build_star_edges(
    batches: Iterator[pa.RecordBatch], seed: int, block_links: int
) -> Iterator[pa.RecordBatch]:
    for block in rebatch(batches, block_links):
        endpoints = np.concatenate([block["a"].to_numpy(), block["b"].to_numpy()])
        priorities, first_indices, local_ids = np.unique(
            _priorities(endpoints, seed), return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        centres = find_component_roots(local_ids.reshape(2, -1), len(first_indices))
        yield pa.record_batch(
            {"node": nodes, "centre": nodes[centres], "priority": priorities[centres]}
        )


def _priorities(nodes: np.ndarray, seed: int) -> np.ndarray:
    """Return a seeded, collision-free hash of each node id."""
    hashes = nodes.view(np.uint64) + np.uint64(seed)
    for _ in range(3):
        hashes = (hashes ^ (hashes >> np.uint64(32))) * _HASH_MULTIPLIER
    return hashes.view(np.int64)


def _contract(stars_df: DataFrame, parents_df: DataFrame) -> DataFrame:
    for endpoint in ("node", "centre"):
        stars_df = lookup(
            stars_df,
            parents_df.toDF(endpoint, f"{endpoint}_parent"),
            [endpoint],
            "inner",
        )
    parent_cols = ("node_parent", "centre_parent")
    contracted_df = stars_df.select(
        least(*parent_cols).alias("a"), greatest(*parent_cols).alias("b")
    )
    return contracted_df.filter(col("a") != col("b")).distinct()
