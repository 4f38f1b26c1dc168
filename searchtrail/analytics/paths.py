"""Search path analysis: keyword transitions, and PageRank and label propagation over the transition graph."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_distinct,
    explode,
    lag,
    struct,
)

from searchtrail.analytics.keywords import folded
from searchtrail.functions.times import interval_literal, floor_time
from searchtrail.labels import latest_categories
from searchtrail.operators.lookup import lookup
from searchtrail.operators.walks import pagerank, propagate_labels
from searchtrail.sources.scratch import materialize, with_ids

MAX_SEARCH_GAP = timedelta(minutes=30)
_SLOT_MINUTES = 180
_TRANSITION_COLUMNS = ("from_keyword", "to_keyword")


def extract_search_transitions(events: DataFrame) -> DataFrame:
    """Return `userid`, `from_keyword` and `to_keyword` for consecutive, differing searches within `MAX_SEARCH_GAP`.

    The window is partitioned by user and time slot to avoid skew from shared accounts. Searches near the end of
    a slot are replicated into the next one so that `lag` works across the boundary. A duplicate delivery sorts
    next to its original and has the same keyword, so it produces no transition.
    """
    event_slot = floor_time("createdat", _SLOT_MINUTES)
    overlap_slot = floor_time(
        col("createdat") + interval_literal(MAX_SEARCH_GAP), _SLOT_MINUTES
    )
    slot_window = Window.partitionBy("userid", "slot").orderBy("createdat", "keyword")
    is_within_gap = col("createdat") <= col("previous.createdat") + interval_literal(
        MAX_SEARCH_GAP
    )
    return (
        events.select("userid", "createdat", "keyword")
        .withColumn("slot", explode(array_distinct(array(event_slot, overlap_slot))))
        .withColumn("previous", lag(struct("createdat", "keyword")).over(slot_window))
        .filter(col("slot") == event_slot)
        .filter(is_within_gap & (col("keyword") != col("previous.keyword")))
        .select("userid", "previous.keyword", "keyword")
        .toDF("userid", *_TRANSITION_COLUMNS)
    )


def transitions(events: DataFrame) -> DataFrame:
    """Compute the count, distinct users and probability of each transition from one keyword to the next."""
    counts = materialize(
        extract_search_transitions(folded(events))
        .groupBy(*_TRANSITION_COLUMNS)
        .agg(count("*").alias("transitions"), count_distinct("userid").alias("users"))
    )
    totals = counts.groupBy("from_keyword").agg(F.sum("transitions").alias("leaving"))
    probability = col("transitions") / col("leaving")
    return lookup(counts, totals, ["from_keyword"], "inner").select(
        *counts.columns, probability.alias("probability")
    )


def _build_edges(search_transitions: DataFrame, keywords: DataFrame) -> DataFrame:
    """Aggregate transitions into weighted edges between the keywords' `node` ids.

    A salted lookup scans its fact table more than once, so it is materialized first to sort the log only once.
    """
    edges = materialize(
        search_transitions.groupBy(*_TRANSITION_COLUMNS).agg(count("*").alias("weight"))
    )
    for keyword_col, node_col in zip(_TRANSITION_COLUMNS, ("source", "target")):
        node_ids = keywords.select("keyword", "node").toDF(keyword_col, node_col)
        edges = materialize(
            lookup(edges, node_ids, [keyword_col], "inner").drop(keyword_col)
        )
    return edges


def compute_keyword_pagerank(events: DataFrame) -> DataFrame:
    """Compute each keyword's PageRank over the search transition graph. The scores sum to 1."""
    keywords = with_ids(folded(events.select("keyword").distinct()).distinct(), "node")
    scores = pagerank(
        _build_edges(extract_search_transitions(folded(events)), keywords)
    )
    return keywords.join(scores, "node").select("keyword", "score")


def propagate_categories(events: DataFrame, keyword_map: DataFrame) -> DataFrame:
    """Suggest categories for unmapped keywords by label propagation over the undirected transition graph.

    `round_no` is the number of hops from the nearest mapped keyword: 0 if mapped, null if never reached.
    """
    keywords = with_ids(events.select("keyword").dropna().distinct(), "node")
    edges = _build_edges(
        extract_search_transitions(events.dropna(subset="keyword")), keywords
    )
    undirected_edges = edges.select("source", "target", "weight").union(
        edges.select("target", "source", "weight")
    )
    seeds = keywords.join(latest_categories(keyword_map), "keyword").withColumnRenamed(
        "category", "label"
    )
    labelled = keywords.join(propagate_labels(undirected_edges, seeds), "node", "left")
    return labelled.select(
        "keyword", col("label").alias("category"), col("step").alias("round_no")
    )
