"""Keyword reports: rankings, autocomplete suggestions and spelling variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    explode,
    lag,
    least,
    left,
    length,
    lit,
    sequence,
    when,
)

from searchtrail.functions.text import fold, has_words
from searchtrail.functions.times import week_start
from searchtrail.labels import (
    known_titles,
    monthly_categories,
    monthly_searches,
    with_category,
    with_location,
    with_region,
    with_report_month,
)
from searchtrail.operators.components import connected_components
from searchtrail.operators.edits import (
    find_nearest_by_edit_distance,
    build_one_edit_edges,
)
from searchtrail.operators.lookup import lookup
from searchtrail.operators.ranking import max_by_count, top_k
from searchtrail.sources.scratch import materialize, with_ids


def folded(df: DataFrame) -> DataFrame:
    """Normalize the case and whitespace of `keyword`, dropping rows where it is null or blank."""
    return df.filter(has_words("keyword")).withColumn("keyword", fold("keyword"))


def _normalized_keyword_counts(events: DataFrame) -> DataFrame:
    """Count searches per normalized keyword, pre-aggregating so that each spelling is normalized only once."""
    raw_counts = events.groupBy("keyword").agg(count("*").alias("searches"))
    return (
        folded(raw_counts).groupBy("keyword").agg(F.sum("searches").alias("searches"))
    )


def rank_keywords_by_region(
    events: DataFrame, user_map: DataFrame, region_map: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top `k` keywords by distinct users for each month and region."""
    per_user = (
        with_report_month(events.dropna(subset="keyword"))
        .groupBy("report_month", "userid", "keyword")
        .count()
    )
    counts = (
        with_region(with_location(per_user, user_map), region_map)
        .filter(col("region").isNotNull())
        .groupBy("report_month", "region", "keyword")
        .agg(count("*").alias("users"), F.sum("count").alias("searches"))
    )
    ranked = top_k(
        counts,
        ["report_month", "region"],
        [desc("users"), desc("searches"), "keyword"],
        k,
    )
    return ranked.select(
        "report_month", "region", "position", "keyword", "users", "searches"
    )


def trending(events: DataFrame, k: int = 20) -> DataFrame:
    """Return each week's top `k` keywords by week-over-week gain in distinct users."""
    keyword_window = Window.partitionBy("keyword").orderBy("week_start")
    is_consecutive_week = (
        datediff("week_start", lag("week_start").over(keyword_window)) == 7
    )
    gains = (
        folded(events)
        .groupBy(week_start("createdat").alias("week_start"), "keyword")
        .agg(count_distinct("userid").alias("users"))
        .withColumn(
            "previous_users",
            when(is_consecutive_week, lag("users").over(keyword_window)).otherwise(0),
        )
        .withColumn("gain", col("users") - col("previous_users"))
        .filter(col("gain") > 0)
    )
    ranked = top_k(gains, ["week_start"], [desc("gain"), "keyword"], k)
    return ranked.select(
        "week_start", "position", "keyword", "users", "previous_users", "gain"
    )


def build_autocomplete(
    events: DataFrame, k: int = 5, max_prefix_length: int = 10, min_users: int = 2
) -> DataFrame:
    """Build the autocomplete table: the top `k` completions for each prefix of up to `max_prefix_length` characters.

    A keyword needs at least `min_users` distinct users, so that private searches are not suggested to others.
    """
    prefix_lengths = sequence(lit(1), least(length("keyword"), lit(max_prefix_length)))
    completions = (
        folded(events)
        .groupBy("keyword")
        .agg(count_distinct("userid").alias("users"))
        .filter(col("users") >= min_users)
        .withColumn("length", explode(prefix_lengths))
        .select(left("keyword", "length").alias("typed"), "keyword", "users")
    )
    ranked = top_k(completions, ["typed"], [desc("users"), "keyword"], k)
    return ranked.select("typed", "position", "keyword", "users")


def find_unmapped_keywords(events: DataFrame, keyword_map: DataFrame) -> DataFrame:
    """Find each month's unmapped keywords, suggesting a category where only case or whitespace differs."""
    counts = (
        with_category(
            monthly_searches(events.dropna(subset="keyword")), keyword_map, "left_anti"
        )
        .groupBy("report_month", "keyword")
        .agg(count("*").alias("searches"), count_distinct("userid").alias("users"))
    )
    suggestions = monthly_categories(
        keyword_map.withColumn("most_search", fold("most_search"))
    ).toDF("report_month", "folded", "suggested_category")
    return lookup(
        counts.withColumn("folded", fold("keyword")),
        suggestions,
        ["report_month", "folded"],
    ).drop("folded")


def match_misspellings(
    events: DataFrame, keyword_map: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Match misspelt keywords to the nearest known title by edit distance, so that they can inherit its category."""
    titles = materialize(folded(known_titles(keyword_map)).distinct())
    unmatched = materialize(_normalized_keyword_counts(events)).join(
        titles, "keyword", "left_anti"
    )
    matches = find_nearest_by_edit_distance(
        unmatched, "keyword", titles.toDF("title"), "title", max_edits
    )
    return matches.select("keyword", "title", "distance", "searches")


def cluster_spellings(events: DataFrame) -> DataFrame:
    """Cluster spellings connected by chains of single edits, using the most searched as the canonical form."""
    spellings = with_ids(_normalized_keyword_counts(events), "node")
    components = connected_components(
        materialize(build_one_edit_edges(spellings, "node", "keyword"))
    )
    members = materialize(
        spellings.join(components, "node", "left")
        .withColumn("cluster", coalesce("component", "node"))
        .select("keyword", "searches", "cluster")
    )
    clusters = members.groupBy("cluster").agg(
        max_by_count(col("searches"), "keyword")["keyword"].alias("canonical"),
        count("*").alias("cluster_size"),
        F.sum("searches").alias("cluster_searches"),
    )
    return lookup(members, clusters, ["cluster"], "inner").drop("cluster")
