"""Approximate aggregates from mergeable sketches. Only the sketches are shuffled, so skew does not matter."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    to_date,
    trunc,
    xxhash64,
)

from searchtrail.analytics.traffic import ingest_lag
from searchtrail.functions.times import month_key, week_start
from searchtrail.labels import monthly_searches, with_category, with_report_month
from searchtrail.sources.scratch import with_dense_ids
from searchtrail.sources.versioned import VersionedTable

# 2^14 registers or hashes give a standard error under 1%, using 8 kB per day and 128 kB per category.
SKETCH_BITS = 14
# The frequent-items sketch has a maximum error of 3.5 / TRACKED_KEYWORDS of the total search count.
TRACKED_KEYWORDS = 10_000
# Quantiles have a maximum relative rank error of 1 / RANK_ACCURACY.
RANK_ACCURACY = 10_000
_MERGE_GROUPS = 256


def _merge_group() -> Column:
    """Return the salt for a two-stage merge, since one task cannot merge large sketches from a million partitions."""
    return (spark_partition_id() % _MERGE_GROUPS).alias("merge_group")


class DailySearchers:
    """Daily HyperLogLog sketches of distinct users, which roll up to longer periods without rescanning the log."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path, "event_date date, searchers binary")

    def add(self, events: DataFrame) -> None:
        """Merge search events into the daily sketches. This operation is idempotent."""
        # Hash the ids first, because the sketch ignores empty strings.
        sketches = events.groupBy(to_date("createdat")).agg(
            hll_sketch_agg(xxhash64("userid"), SKETCH_BITS)
        )
        sketches_by_date = self._table.read().union(sketches).groupBy("event_date")
        self._table.replace(
            sketches_by_date.agg(hll_union_agg("searchers").alias("searchers"))
        )

    def estimates(self) -> DataFrame:
        """Estimate distinct users per day, week and month."""
        day = col("event_date")
        periods = {"day": day, "week": week_start(day), "month": trunc(day, "month")}
        return (
            self._table.read()
            .withColumns(periods)
            .unpivot("searchers", list(periods), "grain", "period_start")
            .groupBy("grain", "period_start")
            .agg(
                hll_sketch_estimate(hll_union_agg("searchers")).alias("users_estimate")
            )
        )


def find_heavy_hitters(events: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return keywords with at least `min_share` of a month's searches. May include false positives just below it."""
    threshold = min_share - 3.5 / TRACKED_KEYWORDS
    if threshold < 1 / TRACKED_KEYWORDS:
        raise ValueError("the share is too small for the sketch to tell")
    sketch = expr(f"approx_top_k_accumulate(keyword, {TRACKED_KEYWORDS})")
    combine_sql = f"approx_top_k_combine(sketch, {TRACKED_KEYWORDS})"
    top_keywords = expr(
        f"approx_top_k_estimate({combine_sql}, {math.ceil(1.1 / threshold)})"
    )
    return (
        with_report_month(events.dropna(subset="keyword"))
        .groupBy("report_month", _merge_group())
        .agg(sketch.alias("sketch"), count("*").alias("searches"))
        .groupBy("report_month")
        .agg(top_keywords.alias("top"), F.sum("searches").alias("month_searches"))
        .select(
            "report_month",
            inline("top").alias("keyword", "searches_estimate"),
            "month_searches",
        )
        .filter(col("searches_estimate") >= threshold * col("month_searches"))
    )


def estimate_lag_quantiles(
    events: DataFrame, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate ingest lag quantiles per ingest month and search type. Values are observed lags, not interpolated."""
    lag_quantiles = percentile_approx(
        ingest_lag(), [p / 100 for p in percentiles], RANK_ACCURACY
    )
    exploded_quantiles = inline(arrays_zip(lit(list(percentiles)), "lags")).alias(
        "percent", "lag_us"
    )
    return (
        events.groupBy(
            month_key("cassandra_timestamp").alias("ingest_month"), "searchtype"
        )
        .agg(lag_quantiles.alias("lags"), count("*").alias("searches"))
        .select("ingest_month", "searchtype", exploded_quantiles, "searches")
    )


def estimate_audience_overlap(events: DataFrame, keyword_map: DataFrame) -> DataFrame:
    """Estimate audience union and intersection sizes for each category pair, using one theta sketch per category."""
    audiences = (
        with_category(monthly_searches(events), keyword_map, "inner")
        .groupBy("category", _merge_group())
        .agg(theta_sketch_agg(xxhash64("userid"), SKETCH_BITS).alias("sketch"))
        .groupBy("category")
        .agg(theta_union_agg("sketch", SKETCH_BITS).alias("audience"))
    )
    indexed = with_dense_ids(audiences.orderBy("category"), "number")
    preceding_indices = sequence(lit(0), col("number") - 1)
    replicated = indexed.filter(col("number") > 0).withColumn(
        "number", explode(preceding_indices)
    )
    union_size = theta_sketch_estimate(
        theta_union("audience_a", "audience_b", SKETCH_BITS)
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("audience_a", "audience_b")
    )
    return (
        indexed.toDF("category_a", "audience_a", "number")
        .join(replicated.toDF("category_b", "audience_b", "number"), "number")
        .withColumns(
            {
                "either_estimate": union_size,
                "both_estimate": least(intersection_size, union_size),
            }
        )
        .select("category_a", "category_b", "either_estimate", "both_estimate")
    )
