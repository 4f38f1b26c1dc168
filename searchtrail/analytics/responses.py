"""Search response analytics, including zero-result searches, which never reach the search log."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    posexplode,
    size,
    struct,
    when,
)

from searchtrail.functions.text import fold
from searchtrail.functions.times import interval_literal
from searchtrail.operators.ordered import (
    min_before,
    with_running_aggregates,
    with_slices,
)

RETRY_WINDOW = timedelta(minutes=5)


def _successful_responses(responses: DataFrame) -> DataFrame:
    """Return successful requests with a normalized `keyword` and a `missed` flag for zero results."""
    hit_ids = col("results.id")
    return responses.filter(hit_ids.isNotNull()).select(
        "request_id",
        "requested_at",
        "userid",
        "searchtype",
        fold("query_text").alias("keyword"),
        (size(hit_ids) == 0).alias("missed"),
    )


def zero_result_queries(responses: DataFrame) -> DataFrame:
    """Summarize the keywords that returned zero results at least once, per search type."""
    is_miss = col("missed")
    return (
        _successful_responses(responses)
        .groupBy("searchtype", "keyword")
        .agg(
            count("*").alias("requests"),
            count_if(is_miss).alias("misses"),
            (count_if(is_miss) / count("*")).alias("miss_rate"),
            count_distinct(when(is_miss, col("userid"))).alias("users_missed"),
            F.max(when(is_miss, col("requested_at"))).alias("last_miss_at"),
        )
        .filter(col("misses") > 0)
    )


def find_search_recoveries(responses: DataFrame) -> DataFrame:
    """Count did-you-mean pairs: a zero-result query and the user's next hit within `RETRY_WINDOW`, if any."""
    # In descending order, a miss sorts before hits with the same timestamp, so it only matches strictly later hits.
    order_cols = ["requested_at", "missed", "request_id"]
    hit = when(~col("missed"), struct("requested_at", "request_id", "keyword"))
    sliced = with_slices(_successful_responses(responses), ["userid"], order_cols)
    in_retry_window = col("next_hit.requested_at") <= col(
        "requested_at"
    ) + interval_literal(RETRY_WINDOW)
    return (
        with_running_aggregates(
            sliced, ["userid"], order_cols, descending=True, next_hit=min_before(hit)
        )
        .filter("missed")
        .withColumn("next_query", when(in_retry_window, col("next_hit.keyword")))
        .groupBy(col("keyword").alias("failed_query"), "next_query")
        .agg(count("*").alias("misses"), count_distinct("userid").alias("users"))
    )


def content_exposure(responses: DataFrame) -> DataFrame:
    """Compute search impressions, top hits, distinct users and mean position for each film, show or person."""
    position = col("index") + 1
    return (
        responses.select("searchtype", "userid", col("results.id").alias("ids"))
        .select("*", posexplode("ids").alias("index", "id"))
        .filter(array_position("ids", col("id")) == position)
        .groupBy("searchtype", "id")
        .agg(
            count("*").alias("responses"),
            count_if(position == 1).alias("top_hits"),
            count_distinct("userid").alias("users"),
            avg(position).alias("mean_position"),
        )
    )
