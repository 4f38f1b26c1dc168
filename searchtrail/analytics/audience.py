"""Searches broken down by category, plan, region, age and gender."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lag, when

from searchtrail.functions.times import shift_month
from searchtrail.labels import (
    USER_MONTH,
    latest_categories,
    monthly_labels,
    monthly_searches,
    with_category,
    with_region,
    with_report_month,
)
from searchtrail.operators.lookup import lookup
from searchtrail.operators.ranking import max_by_count
from searchtrail.sources.scratch import checkpoint
from searchtrail.sources.tables import LookupTables

UNKNOWN = "unknown"
VALID_AGE_RANGE = (1, 119)


def _category_counts(events: DataFrame, keyword_map: DataFrame, how: str) -> DataFrame:
    """Count searches per month, user and category, reducing even high-volume users to a few rows."""
    categorized = with_category(monthly_searches(events), keyword_map, how)
    return categorized.groupBy(*USER_MONTH, "category").agg(
        count("*").alias("searches")
    )


def _with_previous_month(user_months: DataFrame, *columns: str) -> DataFrame:
    """Add the previous calendar month's values as `previous_<name>`, dropping user-months with no such row."""
    user_window = Window.partitionBy("userid").orderBy("report_month")
    lag_cols = {
        f"previous_{name}": lag(name).over(user_window)
        for name in ("report_month", *columns)
    }
    return user_months.withColumns(lag_cols).filter(
        col("previous_report_month") == shift_month("report_month", -1)
    )


def audience_cube(events: DataFrame, lookups: LookupTables) -> DataFrame:
    """Build a cube of monthly searches and distinct users by region, plan and category; null marks a subtotal.

    A user has one region and one plan per month, so distinct user counts are additive across those dimensions.
    Only category needs a per-user subtotal, which avoids a distinct count over all eight grouping sets.
    """
    per_user = (
        _category_counts(events, lookups.keyword_map, "left")
        .fillna({"category": UNKNOWN})
        .groupingSets([[*USER_MONTH, "category"], USER_MONTH], *USER_MONTH, "category")
        .agg(F.sum("searches").alias("searches"))
    )
    users = with_region(
        monthly_labels(lookups.user_map, "userid", "subscription_type", "location"),
        lookups.region_map,
    )
    base_cols = ["report_month", "category"]
    region = "region"
    plan = "subscription_type"
    return (
        per_user.join(users, list(USER_MONTH), "left")
        .fillna(UNKNOWN, [region, plan])
        .groupBy(*base_cols, region, plan)
        .agg(F.sum("searches").alias("searches"), count("*").alias("users"))
        .groupingSets(
            [base_cols + dims for dims in ([region, plan], [region], [plan], [])],
            *base_cols,
            region,
            plan,
        )
        .agg(F.sum("searches").alias("searches"), F.sum("users").alias("users"))
        .select("report_month", region, plan, "category", "searches", "users")
    )


def compute_category_affinity(
    events: DataFrame, keyword_map: DataFrame, user_map: DataFrame
) -> DataFrame:
    """Compute each category's share of searches per age band and gender, and its lift over the whole audience."""
    age, searches = col("age"), col("searches")
    age_band = when(age.between(*VALID_AGE_RANGE), age - age % 10)
    counts = checkpoint(
        _category_counts(events, keyword_map, "inner")
        .join(monthly_labels(user_map, "userid", "age", "gender"), list(USER_MONTH))
        .groupBy(age_band.alias("age_band"), "gender", "category")
        .agg(F.sum(searches).alias("searches"))
    )
    share = searches / F.sum(searches).over(Window.partitionBy("age_band", "gender"))
    overall_share = (
        F.sum(searches).over(Window.partitionBy("category"))
        / counts.agg(F.sum(searches)).scalar()
    )
    return counts.withColumns({"share": share, "lift": share / overall_share})


def compare_monthly_top_categories(
    events: DataFrame, keyword_map: DataFrame
) -> DataFrame:
    """Compare each user's most searched category with that of the previous calendar month."""
    top_category = max_by_count(col("searches"), "category")
    monthly_top_categories = (
        _category_counts(events, keyword_map, "inner")
        .groupBy(*USER_MONTH)
        .agg(
            top_category["category"].alias("category"),
            top_category["count"].alias("searches"),
        )
    )
    changed = (col("category") != col("previous_category")).alias("changed")
    return _with_previous_month(monthly_top_categories, "category", "searches").select(
        *USER_MONTH,
        "previous_category",
        "previous_searches",
        "category",
        "searches",
        changed,
    )


def compute_plan_change_activity(user_map: DataFrame, events: DataFrame) -> DataFrame:
    """Compare month-over-month search volume per plan transition, including users whose plan did not change."""
    plans = (
        monthly_labels(user_map, "userid", "subscription_type")
        .toDF(*USER_MONTH, "plan")
        .dropna()
    )
    search_counts = (
        with_report_month(events).groupBy(*USER_MONTH).agg(count("*").alias("searches"))
    )
    user_months = plans.join(search_counts, list(USER_MONTH), "left").fillna(
        {"searches": 0}
    )
    return (
        _with_previous_month(user_months, "plan", "searches")
        .groupBy(
            "report_month",
            col("previous_plan").alias("old_plan"),
            col("plan").alias("new_plan"),
        )
        .agg(
            count("*").alias("users"),
            F.sum("previous_searches").alias("searches_before"),
            F.sum("searches").alias("searches_after"),
            count_if((col("previous_searches") > 0) & (col("searches") == 0)).alias(
                "went_silent"
            ),
        )
    )


def compute_category_restatement(
    events: DataFrame, keyword_map: DataFrame
) -> DataFrame:
    """Compute how each month's searches would be recategorized under the latest keyword map."""
    historical = with_category(monthly_searches(events), keyword_map).withColumnRenamed(
        "category", "category_then"
    )
    return (
        lookup(
            historical,
            latest_categories(keyword_map).withColumnRenamed(
                "category", "category_now"
            ),
            ["keyword"],
        )
        .groupBy("report_month", "category_then", "category_now")
        .agg(
            count("*").alias("searches"),
            count_distinct("userid").alias("users"),
            count_distinct("keyword").alias("keywords"),
        )
    )
