"""Title co-occurrence, frequent itemsets and user similarity. A title is a keyword in the keyword map."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    size,
    to_date,
)

from searchtrail.labels import known_titles
from searchtrail.operators.cooccurrence import collect_item_sets, count_cooccurrences
from searchtrail.operators.lookup import lookup
from searchtrail.operators.ranking import top_k
from searchtrail.operators.similar_sets import find_similar_sets
from searchtrail.sources.scratch import materialize, materialize_counted, with_ids


def build_title_catalogue(keyword_map: DataFrame) -> DataFrame:
    """Return every known title as `keyword`, with an `item` id assigned in title order."""
    return with_ids(known_titles(keyword_map).orderBy("keyword"), "item")


def collect_title_sets(
    events: DataFrame, catalogue: DataFrame, *group_cols: str
) -> DataFrame:
    """Collect the ids of the titles that each group searched for into `items`."""
    return collect_item_sets(
        lookup(events.select(*group_cols, "keyword"), catalogue, ["keyword"], "inner"),
        group_cols,
        "item",
    )


def _title_counts(title_sets: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return each title's `item` id, `keyword` and the number of `sets` that contain it."""
    counts = (
        title_sets.select(explode("items").alias("item"))
        .groupBy("item")
        .agg(count("*").alias("sets"))
    )
    return materialize(catalogue.join(counts, "item"))


def _with_titles(df: DataFrame, title_counts: DataFrame, *id_cols: str) -> DataFrame:
    """Add `title_<id_col>` and `sets_<id_col>` for each column in `id_cols`."""
    for id_col in id_cols:
        df = lookup(
            df, title_counts.toDF(id_col, f"title_{id_col}", f"sets_{id_col}"), [id_col]
        )
    return df


def find_co_searched_titles(
    events: DataFrame, keyword_map: DataFrame, k: int = 10, min_shared: int = 2
) -> DataFrame:
    """Return each title's top `k` related titles by audience Jaccard similarity, without sampling or capping users."""
    catalogue = build_title_catalogue(keyword_map)
    user_titles = materialize(
        collect_title_sets(events, catalogue, "userid").select("items")
    )
    symmetric_pairs = inline(expr("array(struct(a, b), struct(b as a, a as b))"))
    pairs = count_cooccurrences(user_titles, min_shared).select(
        symmetric_pairs, "shared"
    )
    scored_pairs = _with_titles(
        pairs, _title_counts(user_titles, catalogue), "a", "b"
    ).withColumn(
        "jaccard", col("shared") / (col("sets_a") + col("sets_b") - col("shared"))
    )
    top_pairs = top_k(scored_pairs, ["a"], [desc("jaccard"), "b"], k)
    return top_pairs.select("title_a", "position", "title_b", "shared", "jaccard").toDF(
        "title", "position", "related", "shared_users", "jaccard"
    )


def find_frequent_itemsets(
    events: DataFrame,
    keyword_map: DataFrame,
    min_baskets: int = 3,
    support_divisor: int = 2000,
) -> DataFrame:
    """Return frequent title pairs and triples with support and lift. A basket is one user's titles on one day.

    An itemset must appear in at least `min_baskets` baskets and have support of at least 1 / `support_divisor`.
    Mining is level-wise (Apriori), because FP-growth has no limit on itemset size and would enumerate every
    subset of the titles that a shared account searches for repeatedly.
    """
    catalogue = build_title_catalogue(keyword_map)
    dated_events = events.withColumn("date", to_date("createdat"))
    baskets, basket_count = materialize_counted(
        collect_title_sets(dated_events, catalogue, "userid", "date").select("items")
    )
    min_count = max(min_baskets, math.ceil(basket_count / support_divisor))
    pairs = materialize(count_cooccurrences(baskets, min_count))
    itemsets = pairs.unionByName(
        _frequent_triples(baskets, pairs, min_count), allowMissingColumns=True
    )

    support = col("shared") / basket_count
    support_a, support_b, support_c = (
        coalesce(col(f"sets_{id_col}") / basket_count, lit(1.0)) for id_col in "abc"
    )
    return (
        _with_titles(itemsets, _title_counts(baskets, catalogue), "a", "b", "c")
        .select(
            "title_a",
            "title_b",
            "title_c",
            "shared",
            support,
            support / (support_a * support_b * support_c),
        )
        .toDF("title_1", "title_2", "title_3", "baskets", "support", "lift")
    )


def _frequent_triples(
    baskets: DataFrame, frequent_pairs: DataFrame, min_count: int
) -> DataFrame:
    """Return triples in at least `min_count` baskets, counting only candidates whose three pairs are all frequent."""
    extensions = materialize(
        collect_item_sets(frequent_pairs, ["a"], "b").toDF("item", "partners")
    )
    for id_col in ("a", "b"):
        # Extend the prefix by one item, then prune candidates to higher ids that form a frequent pair with it.
        prefixes = baskets.filter(size("items") > 1).withColumn(
            id_col, explode("items")
        )
        baskets = (
            lookup(
                prefixes,
                extensions.withColumnRenamed("item", id_col),
                [id_col],
                "inner",
            )
            .withColumn("items", array_intersect("partners", "items"))
            .drop("partners")
        )
    triples = baskets.select("a", "b", explode("items").alias("c"))
    return (
        triples.groupBy("a", "b", "c")
        .agg(count("*").alias("shared"))
        .filter(col("shared") >= min_count)
    )


def find_similar_users(
    events: DataFrame,
    keyword_map: DataFrame,
    k: int = 5,
    min_jaccard: float = 0.25,
    min_titles: int = 3,
) -> DataFrame:
    """Return up to `k` similar users per user, based on searched titles. Reported Jaccard similarities are exact."""
    user_titles = collect_title_sets(
        events, build_title_catalogue(keyword_map), "userid"
    ).filter(size("items") >= min_titles)
    return find_similar_sets(user_titles, "userid", min_jaccard, k)
