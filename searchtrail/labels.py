"""Deduplicate the manually maintained mapping tables to one row per key, so label joins do not fan out.

The mappings contain duplicates and conflicts. Each label resolves independently to its minimum non-null value per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from searchtrail.functions.times import month_key
from searchtrail.operators.lookup import lookup

USER_MONTH = ("report_month", "userid")


def with_report_month(events: DataFrame) -> DataFrame:
    """Add the event month as `report_month`, the join key for the monthly mapping snapshots."""
    return events.withColumn("report_month", month_key("createdat"))


def monthly_searches(events: DataFrame) -> DataFrame:
    """Select the `report_month`, `userid` and `keyword` of each search."""
    return with_report_month(events).select(*USER_MONTH, "keyword")


def monthly_labels(snapshots: DataFrame, key: str, *labels: str) -> DataFrame:
    """Deduplicate snapshots to one row per `report_month` and non-null key."""
    return (
        snapshots.filter(col(key).isNotNull())
        .groupBy(col("snapshot_month").alias("report_month"), key)
        .agg(*(F.min(label).alias(label) for label in labels))
    )


def monthly_categories(keyword_map: DataFrame) -> DataFrame:
    """Return `report_month`, `keyword` and `category` for keywords with a non-null category."""
    categorized = keyword_map.filter(col("category").isNotNull()).withColumnRenamed(
        "most_search", "keyword"
    )
    return monthly_labels(categorized, "keyword", "category")


def latest_categories(keyword_map: DataFrame) -> DataFrame:
    """Return `keyword` and `category` from the latest snapshot."""
    latest_month = keyword_map.agg(F.max("snapshot_month")).scalar()
    return monthly_categories(
        keyword_map.filter(col("snapshot_month") == latest_month)
    ).drop("report_month")


def known_titles(keyword_map: DataFrame) -> DataFrame:
    """Return the distinct non-null `keyword` values across all snapshots."""
    return keyword_map.select(col("most_search").alias("keyword")).dropna().distinct()


def with_category(
    df: DataFrame, keyword_map: DataFrame, how: str = "left"
) -> DataFrame:
    return lookup(df, monthly_categories(keyword_map), ["report_month", "keyword"], how)


def with_location(df: DataFrame, user_map: DataFrame) -> DataFrame:
    """Add each user's `location`, dropping rows with no match in that month's user mapping."""
    return lookup(
        df, monthly_labels(user_map, "userid", "location"), USER_MONTH, "inner"
    )


def with_region(df: DataFrame, region_map: DataFrame) -> DataFrame:
    return lookup(
        df,
        monthly_labels(region_map, "location", "region"),
        ["report_month", "location"],
    )
