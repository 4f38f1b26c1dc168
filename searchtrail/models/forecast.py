"""Daily search volume forecasts for capacity planning."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    explode,
    least,
    lit,
    median,
    sequence,
    to_date,
    try_divide,
    weekday,
    when,
)

from searchtrail.sources.schemas import SEARCH_TYPES
from searchtrail.sources.scratch import checkpoint

LEVEL_DAYS = 28


def forecast_volume(
    events: DataFrame, start_date: date, horizon_days: int = 14
) -> DataFrame:
    """Return daily `forecast` and `actual` counts per search type for `horizon_days` days from `start_date`.

    The forecast is the type's recent level times a day-of-week seasonal factor estimated from the full history.
    Both use medians to be robust to one-day spikes and outages. The seasonal factors are shared across types,
    which makes them more stable when traffic is low.
    """
    day = col("event_date")
    end_date = start_date + timedelta(horizon_days - 1)
    counts = (count_if(col("searchtype") == name).alias(name) for name in SEARCH_TYPES)
    dated_events = events.withColumn("event_date", to_date("createdat")).filter(
        day <= lit(end_date)
    )
    daily_counts = checkpoint(dated_events.groupBy(day).agg(*counts))

    # Zero-fill days with no events, but do not extend the history back before the log begins.
    calendar_start = least(F.min(day), lit(start_date))
    calendar = daily_counts.agg(
        sequence(calendar_start, lit(end_date)).alias("days")
    ).select(explode("days").alias("event_date"))
    series = (
        calendar.join(daily_counts, "event_date", "left")
        .fillna(0)
        .withColumn("total", sum(map(col, SEARCH_TYPES)))
    )

    is_past = day < lit(start_date)
    is_recent = is_past & (day >= lit(start_date - timedelta(LEVEL_DAYS)))
    weekday_factor = median(when(is_past, col("total"))).over(
        Window.partitionBy(weekday(day))
    )
    level = median(when(is_recent, try_divide("actual", "factor"))).over(
        Window.partitionBy("searchtype")
    )
    recent_mean = avg(when(is_recent, col("actual"))).over(
        Window.partitionBy("searchtype")
    )
    forecast = coalesce(level * col("factor"), recent_mean, lit(0.0))
    return (
        series.withColumn("factor", weekday_factor)
        .unpivot(["event_date", "factor"], list(SEARCH_TYPES), "searchtype", "actual")
        .select("searchtype", "event_date", forecast.alias("forecast"), "actual")
        .filter(~is_past)
    )
