"""Data quality audits that explain dropped users, duplicate users and top-keyword mismatches in the monthly report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, when

from searchtrail.functions.text import empty_to_null
from searchtrail.labels import USER_MONTH
from searchtrail.operators.lookup import lookup
from searchtrail.operators.ranking import max_by_count
from searchtrail.plans.report import as_read_from_csv, monthly_report
from searchtrail.sources.tables import LookupTables

MAP_KEYS = {
    "keyword_map": "most_search",
    "user_map": "userid",
    "region_map": "location",
}


def audit_map_keys(lookups: LookupTables) -> DataFrame:
    """Find null, duplicate and conflicting keys in each snapshot of the three lookup tables."""

    def profile_keys(name: str, df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*df.columns)
            .count()
            .groupBy(
                lit(name).alias("map_name"),
                "snapshot_month",
                col(MAP_KEYS[name]).alias("map_key"),
            )
            .agg(F.sum("count").alias("row_count"), count("*").alias("variants"))
        )

    problem = (
        when(col("map_key").isNull(), "null_key")
        .when(col("variants") > 1, "conflict")
        .when(col("row_count") > 1, "repeat")
    )
    key_stats = reduce(
        DataFrame.union,
        (profile_keys(name, df) for name, df in lookups._asdict().items()),
    )
    return key_stats.withColumn("problem", problem).dropna(subset="problem")


def find_dropped_users(
    lake_rows: DataFrame, user_map: DataFrame, region_map: DataFrame
) -> DataFrame:
    """Find users in each monthly partition who are missing from the report, with the reason and search count."""
    locations = (
        region_map.filter(col("location") != "")
        .groupBy("snapshot_month", "location")
        .count()
    )
    known_users = (
        lookup(
            user_map.select("snapshot_month", "userid", "location"),
            locations,
            ["snapshot_month", "location"],
        )
        .groupBy(col("snapshot_month").alias("report_month"), "userid")
        .agg(bool_or(col("count").isNotNull()).alias("located"))
    )
    reason = (
        when(col("userid").isNull(), "no_userid")
        .when(col("located").isNull(), "unknown_user")
        .when(~col("located"), "unknown_location")
    )
    return (
        lake_rows.groupBy(
            col("folder_month").alias("report_month"),
            empty_to_null("userid").alias("userid"),
        )
        .agg(count("*").alias("searches"))
        .join(known_users, ["report_month", "userid"], "left")
        .select("report_month", "userid", reason.alias("reason"), "searches")
        .dropna(subset="reason")
    )


def find_top_search_mismatches(
    lake_rows: DataFrame, lookups: LookupTables
) -> DataFrame:
    """Find reported user-months whose `Most_Search` has fewer searches than another keyword in the same partition."""
    searches, lookups = as_read_from_csv(lake_rows, lookups)
    reported = monthly_report(searches, lookups).select(
        *USER_MONTH, col("Most_Search").alias("keyword")
    )
    is_search = col("is_search")
    reported_top = max_by_count(when(col("is_reported"), col("searches")), "keyword")
    actual_top = max_by_count(col("searches"), "keyword")
    return (
        searches.select(*reported.columns, lit(True).alias("is_search"))
        .union(reported.withColumn("is_search", lit(False)))
        .groupBy(*USER_MONTH, "keyword")
        .agg(
            count_if(is_search).alias("searches"),
            bool_or(~is_search).alias("is_reported"),
        )
        .groupBy(*USER_MONTH)
        .agg(
            reported_top["keyword"].alias("reported_keyword"),
            reported_top["count"].alias("reported_searches"),
            actual_top["keyword"].alias("top_keyword"),
            actual_top["count"].alias("top_searches"),
        )
        .filter(col("reported_searches") < col("top_searches"))
    )
