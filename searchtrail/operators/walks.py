"""Iterative graph algorithms over weighted edges (`source`, `target`, `weight`) with node ids of type long."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, explode, lit

from searchtrail.operators.lookup import SALT_COLUMN, HotKeys, lookup
from searchtrail.operators.ranking import max_by_count
from searchtrail.session import get_broadcast_threshold, task_count
from searchtrail.sources.scratch import (
    cached,
    checkpoint,
    materialize,
    materialize_counted,
)

_BYTES_PER_SCORE = 24


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the weighted PageRank `score` of each `node`. Scores of dangling nodes are redistributed uniformly."""
    nodes_df, node_count = materialize_counted(
        edges.select(explode(array("source", "target")).alias("source")).distinct()
    )
    out_weights_df = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    transitions_df = lookup(edges, out_weights_df, ["source"], "inner").select(
        "source", "target", col("weight") / col("outflow")
    )
    # Zero-weight self-loops keep nodes without incoming edges in the result of every iteration.
    self_loops_df = nodes_df.select(
        "source", col("source").alias("target"), lit(0.0).alias("share")
    )

    scores_df = nodes_df.withColumn("score", lit(1 / max(node_count, 1)))
    with _prepare_edge_join(
        materialize(self_loops_df.union(transitions_df)), node_count
    ) as join_scores:
        for _ in range(iterations if node_count else 0):
            inflow_observation = Observation()
            inflows_df = checkpoint(
                join_scores(scores_df)
                .groupBy("target")
                .agg(F.sum(damping * col("share") * col("score")).alias("inflow"))
                .observe(inflow_observation, F.sum("inflow").alias("total"))
            )
            # The mass not propagated along edges is the teleport probability plus the scores of dangling nodes.
            base_score = (1 - inflow_observation.get["total"]) / node_count
            scores_df = inflows_df.select(
                col("target").alias("source"),
                (col("inflow") + base_score).alias("score"),
            )
    return scores_df.withColumnRenamed("source", "node")


@contextmanager
def _prepare_edge_join(
    edges: DataFrame, node_count: int
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Partition and cache the edges, then yield a function that joins node scores without reshuffling the edges."""
    spark = edges.sparkSession
    if node_count * _BYTES_PER_SCORE <= get_broadcast_threshold(spark):
        # A small node count also bounds the in-degree, so partition by target to avoid any shuffle per iteration.
        with cached(edges.repartition(task_count(spark), "target")) as partitioned_df:
            yield lambda scores_df: partitioned_df.join(broadcast(scores_df), "source")
    else:
        hot_keys = HotKeys(edges, ["source"])
        with cached(
            hot_keys.spread(edges).repartition(task_count(spark), "source", SALT_COLUMN)
        ) as partitioned_df:
            yield lambda scores_df: partitioned_df.join(
                hot_keys.replicate(scores_df).hint("shuffle_hash"),
                ["source", SALT_COLUMN],
            )


def propagate_labels(edges: DataFrame, seeds_df: DataFrame) -> DataFrame:
    """Propagate labels from the seeds (`node`, string `label`) and return each reached node's `label` and `step`.

    In each step, an unlabelled node takes the label with the highest total weight on its incoming edges from
    labelled nodes, with ties broken by the smallest label. Edges into labelled nodes no longer affect the result
    and are dropped, so the graph shrinks quickly. Iteration stops when a step labels no new nodes.
    """
    frontier_df = materialize(seeds_df.select("node", "label", lit(0).alias("step")))
    labelled_dfs = [frontier_df]
    for step in count(1):
        active_edges_df = materialize(
            lookup(
                edges,
                frontier_df.select(col("node").alias("target")),
                ["target"],
                "left_anti",
            )
        )
        votes_df = materialize(
            lookup(
                active_edges_df,
                frontier_df.select(col("node").alias("source"), "label"),
                ["source"],
            )
        )
        frontier_df, frontier_size = materialize_counted(
            votes_df.dropna(subset="label")
            .groupBy(col("target").alias("node"), "label")
            .agg(F.sum("weight").alias("votes"))
            .groupBy("node")
            .agg(
                max_by_count(col("votes"), "label")["label"].alias("label"),
                lit(step).alias("step"),
            )
        )
        if not frontier_size:
            break
        labelled_dfs.append(frontier_df)
        edges = votes_df.filter(col("label").isNull()).drop("label")
    return reduce(DataFrame.union, labelled_dfs)
