"""User activity, engagement and retention reports.

Searches are first reduced to distinct days or weeks per user. This bounds each window partition by the
number of calendar periods, so the shared account does not cause skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    dayofweek,
    explode,
    hour,
    lag,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    to_date,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from searchtrail.functions.times import (
    TIME_PERIODS,
    day_bit,
    is_weekend,
    time_period,
    week_start,
    zone_label_offset,
)
from searchtrail.labels import monthly_labels, with_location, with_report_month
from searchtrail.operators.calendar import with_empty_periods
from searchtrail.operators.lookup import lookup
from searchtrail.operators.ordered import (
    sum_before,
    with_running_aggregates,
    with_slices,
)
from searchtrail.operators.ranking import max_by_count
from searchtrail.sources.schemas import SEARCH_TYPES
from searchtrail.sources.scratch import checkpoint, materialize

ROLLING_DAYS = (1, 7, 30)


def _active_periods(events: DataFrame, period: Column) -> DataFrame:
    """Return each user's distinct active periods as `start`, with the days since the previous one as `pause`."""
    previous_start = lag("start").over(Window.partitionBy("userid").orderBy("start"))
    return (
        events.select("userid", period.alias("start"))
        .distinct()
        .withColumn("pause", datediff("start", previous_start))
    )


def compute_search_habits(events: DataFrame) -> DataFrame:
    """Return one wide row per user and month, with search counts by type and time of day and the weekend share."""
    searchtype = col("searchtype")
    period = col("period")
    count_conditions = {
        **{name: searchtype == name for name in SEARCH_TYPES},
        "other_type": searchtype.isNull() | ~searchtype.isin(*SEARCH_TYPES),
        **{name.lower(): period == name for name in TIME_PERIODS},
    }
    return (
        with_report_month(events)
        .withColumn("period", time_period("createdat"))
        .groupBy("report_month", "userid")
        .agg(
            count("*").alias("searches"),
            bit_count(bit_or(day_bit("createdat"))).cast("long").alias("active_days"),
            count_distinct("keyword").alias("keywords"),
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
            avg(is_weekend("createdat").cast("int")).alias("weekend_share"),
        )
    )


def count_rolling_active_users(events: DataFrame) -> DataFrame:
    """Compute exact daily, 7-day and 30-day active users for every day, without a distinct count per window.

    A user is counted once per window, on their first active day in it: the day whose previous active day
    precedes the window. This only requires user counts grouped by date and days since the previous activity.
    """
    max_window_days = max(ROLLING_DAYS)
    users_by_gap = checkpoint(
        _active_periods(events, to_date("createdat"))
        .groupBy("start", least("pause", lit(max_window_days)).alias("pause"))
        .agg(count("*").alias("users"))
    )
    age_days = col("age")

    def count_active_users(days: int) -> Column:
        is_first_in_window = (age_days < days) & (age_days + col("pause") >= days)
        return zeroifnull(F.sum(when(is_first_in_window, col("users")))).alias(
            f"users_{days}d"
        )

    return (
        with_empty_periods(users_by_gap, "start")
        .withColumn("age", explode(sequence(lit(0), lit(max_window_days - 1))))
        .groupBy(date_add("start", age_days).alias("event_date"))
        .agg(
            *map(count_active_users, ROLLING_DAYS),
            F.min(age_days).alias("days_past_the_end"),
        )
        .filter(col("days_past_the_end") == 0)
        .drop("days_past_the_end")
        .withColumn("stickiness", try_divide("users_1d", f"users_{max_window_days}d"))
    )


def build_retention_cohorts(events: DataFrame) -> DataFrame:
    """Group users into cohorts by the week of their first search and compute each cohort's weekly retention."""
    user_weeks = events.select(
        "userid", week_start("createdat").alias("week")
    ).distinct()
    cohort_counts = checkpoint(
        user_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("userid"))
        )
        .groupBy("cohort_week", "week")
        .agg(count("*").alias("users"))
    )
    weeks_observed = (
        datediff(cohort_counts.agg(F.max("week")).scalar(), "cohort_week") / 7
    ).cast("int")
    cohort_size = try_element_at("users_by_week", "cohort_week")
    week = date_add("cohort_week", col("weeks_since") * 7)
    active_users = zeroifnull(try_element_at("users_by_week", week))
    return (
        cohort_counts.groupBy("cohort_week")
        .agg(
            map_from_entries(collect_list(struct("week", "users"))).alias(
                "users_by_week"
            )
        )
        .withColumn("weeks_followed", weeks_observed)
        .withColumn("weeks_since", explode(sequence(lit(0), "weeks_followed")))
        .select(
            "cohort_week",
            "weeks_since",
            cohort_size.alias("cohort_size"),
            active_users.alias("active_users"),
            (active_users / cohort_size).alias("retention"),
        )
    )


def user_lifecycle(events: DataFrame) -> DataFrame:
    """Count new, retained, returning and lapsed users per week for growth accounting."""
    gap_days = col("pause")
    weekly = checkpoint(
        _active_periods(events, week_start("createdat"))
        .groupBy(col("start").alias("week_start"))
        .agg(
            count("*").alias("active"),
            count_if(gap_days.isNull()).alias("new_users"),
            count_if(gap_days == 7).alias("retained"),
            count_if(gap_days > 7).alias("returned"),
        )
    )
    count_cols = weekly.columns[1:]
    prior_week = weekly.select(
        date_add("week_start", 7).alias("week_start"),
        col("active").alias("active_before"),
    )
    return (
        with_empty_periods(weekly, "week_start", step_days=7)
        .groupBy("week_start")
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in count_cols))
        .join(prior_week, "week_start", "left")
        .select(
            "week_start",
            *count_cols,
            (zeroifnull("active_before") - col("retained")).alias("lapsed"),
        )
    )


def activity_streaks(events: DataFrame) -> DataFrame:
    """Summarize each user's streaks of consecutive active days: count, longest, current and longest gap."""
    streak_id = count_if(col("pause") > 1).over(
        Window.partitionBy("userid").orderBy("start")
    )
    last_date = events.agg(to_date(F.max("createdat"))).scalar()
    return (
        _active_periods(events, to_date("createdat"))
        .withColumn("streak_no", streak_id)
        .groupBy("userid", "streak_no")
        .agg(
            count("*").cast("int").alias("days"),
            F.min("start").alias("first"),
            F.max("start").alias("last"),
            F.max("pause").alias("pause"),
        )
        .groupBy("userid")
        .agg(
            F.sum("days").alias("active_days"),
            count("*").alias("streaks"),
            max_by_count(col("days"), "first").alias("longest"),
            zeroifnull(F.max("pause") - 1).alias("longest_gap"),
            F.max(struct("last", "days")).alias("latest"),
        )
        .select(
            "userid",
            "active_days",
            "streaks",
            col("longest.count").alias("longest_streak"),
            col("longest.first").alias("longest_start"),
            "longest_gap",
            when(col("latest.last") == last_date, col("latest.days"))
            .otherwise(0)
            .alias("current_streak"),
        )
    )


def compute_search_concentration(events: DataFrame) -> DataFrame:
    """Rank all users by search count with their cumulative traffic share, avoiding a single-partition window."""
    users = materialize(events.groupBy("userid").agg(count("*").alias("searches")))
    user_count, search_count = users.agg(count("*"), F.sum("searches")).first()
    order_by = [-col("searches"), "userid"]
    ranked = with_running_aggregates(
        with_slices(users, [], order_by),
        [],
        order_by,
        users_before=sum_before(lit(1)),
        searches_before=sum_before(col("searches")),
    )
    position = col("users_before") + 1
    return ranked.select(
        "userid",
        "searches",
        position.alias("position"),
        ceil(10 * position / user_count).cast("int").alias("decile"),
        ((col("searches_before") + col("searches")) / lit(search_count)).alias(
            "cumulative_share"
        ),
    )


def local_time_habits(
    events: DataFrame, user_map: DataFrame, region_map: DataFrame
) -> DataFrame:
    """Count searches and users per region, day of week (1 is Sunday) and hour in the user's local time."""
    time_zones = (
        monthly_labels(region_map, "location", "region", "time_zone")
        .select(
            "report_month",
            "location",
            "region",
            zone_label_offset("time_zone").alias("offset"),
        )
        .dropna()
    )
    events_with_location = with_location(
        with_report_month(events.select("userid", "createdat")), user_map
    )
    local_time = col("createdat") + col("offset")
    return (
        lookup(events_with_location, time_zones, ["report_month", "location"], "inner")
        .groupBy(
            "region",
            dayofweek(local_time).alias("day_of_week"),
            hour(local_time).alias("hour_of_day"),
        )
        .agg(count("*").alias("searches"), count_distinct("userid").alias("users"))
    )
