"""Traffic health metrics: ingest lag, late events missed by scheduled exports, volume anomalies and bursts."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    date_add,
    expr,
    greatest,
    inline,
    least,
    lit,
    struct,
    to_date,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from searchtrail.functions.times import interval_literal, floor_time, micros_between
from searchtrail.operators.calendar import with_empty_periods
from searchtrail.operators.lookup import lookup
from searchtrail.operators.ordered import (
    sum_before,
    with_running_aggregates,
    with_slices,
)
from searchtrail.operators.quantiles import exact_quantiles
from searchtrail.operators.ranking import max_by_count
from searchtrail.sources.schemas import SEARCH_COLUMNS, SEARCH_TYPES
from searchtrail.sources.scratch import checkpoint, materialize

EXPORT_TIME_OF_DAY = timedelta(hours=3)
SPIKE_RATIO = 1.5
DROP_RATIO = 0.5
BURST_LOAD = 20


def ingest_lag() -> Column:
    """Return the microseconds from event time to ingest time; negative when the producer's clock is ahead."""
    return micros_between(col("createdat"), col("cassandra_timestamp"))


def summarize_daily_ingest_lag(events: DataFrame) -> DataFrame:
    """Return early and late event counts and the exact median, p99 and maximum lag per ingest date."""
    lags = events.select(
        to_date("cassandra_timestamp").alias("ingest_date"),
        "createdat",
        ingest_lag().alias("lag"),
    )
    lag = col("lag")
    daily_stats = lags.groupBy("ingest_date").agg(
        count("*").alias("searches"),
        count_if(lag < 0).alias("ahead"),
        count_if(lag > timedelta(hours=1) // timedelta(microseconds=1)).alias(
            "over_hour"
        ),
        count_if(to_date("createdat") < trunc("ingest_date", "month")).alias(
            "earlier_month"
        ),
        F.max(lag).alias("max_lag_us"),
    )
    percentiles = (50, 99)
    quantiles = (
        exact_quantiles(lags, ["ingest_date"], "lag", percentiles)
        .groupBy("ingest_date")
        .agg(
            *(
                F.max(when(col("percent") == p, lag)).alias(f"p{p}_lag_us")
                for p in percentiles
            )
        )
    )
    return daily_stats.join(quantiles, "ingest_date").select(
        *daily_stats.columns[:-1], *quantiles.columns[1:], "max_lag_us"
    )


def audit_export_schedule(events: DataFrame) -> DataFrame:
    """Count each nightly export's arrivals that are after (new), at, or before (lost) its event-time watermark."""
    shifted_ingest_time = (
        col("cassandra_timestamp")
        - interval_literal(EXPORT_TIME_OF_DAY)
        - expr("INTERVAL 1 MICROSECOND")
    )
    arrivals = events.select(
        date_add(to_date(shifted_ingest_time), 1).alias("run_date"), "createdat"
    )
    max_event_times = checkpoint(
        arrivals.groupBy("run_date").agg(F.max("createdat").alias("newest"))
    )
    # From here on there is one row per calendar day, which bounds both the unpartitioned window and the broadcast.
    prior_runs_window = Window.orderBy("run_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermarks = checkpoint(
        with_empty_periods(max_event_times, "run_date")
        .groupBy("run_date")
        .agg(F.max("newest").alias("newest"))
        .select(
            "run_date", F.max("newest").over(prior_runs_window).alias("mark_before")
        )
    )
    event_time = col("createdat")
    watermark = col("mark_before")
    return (
        arrivals.join(broadcast(watermarks), "run_date")
        .unionByName(watermarks, allowMissingColumns=True)
        .groupBy("run_date", "mark_before")
        .agg(
            count(event_time).alias("rows_arrived"),
            count(
                when(watermark.isNull() | (event_time > watermark), event_time)
            ).alias("rows_new"),
            count_if(event_time == watermark).alias("rows_on_mark"),
            count_if(event_time < watermark).alias("rows_behind"),
        )
    )


def count_daily_searches(events: DataFrame) -> DataFrame:
    """Count `searches` per known `searchtype` and `event_date`, zero-filling gaps between the first and last date."""
    count_exprs = (
        count_if(col("searchtype") == search_type).alias(search_type)
        for search_type in SEARCH_TYPES
    )
    daily_counts = checkpoint(
        events.groupBy(to_date("createdat").alias("event_date")).agg(*count_exprs)
    )
    return (
        with_empty_periods(daily_counts, "event_date")
        .unpivot("event_date", list(SEARCH_TYPES), "searchtype", "searches")
        .groupBy("searchtype", "event_date")
        .agg(zeroifnull(F.sum("searches")).alias("searches"))
    )


def detect_volume_anomalies(events: DataFrame) -> DataFrame:
    """Flag days whose volume deviates sharply from the median of the same weekday in the previous three weeks."""
    date_window = Window.partitionBy("searchtype").orderBy("event_date")
    lagged_counts = [F.lag("searches", days).over(date_window) for days in (7, 14, 21)]
    ratio = col("ratio")
    return (
        count_daily_searches(events)
        .withColumn(
            "expected",
            sum(lagged_counts) - least(*lagged_counts) - greatest(*lagged_counts),
        )
        .withColumn("ratio", try_divide("searches", "expected"))
        .withColumn(
            "flag",
            when(ratio >= SPIKE_RATIO, "spike").when(ratio <= DROP_RATIO, "drop"),
        )
    )


def search_bursts(events: DataFrame, burst_threshold: int = BURST_LOAD) -> DataFrame:
    """Return users with at least `burst_threshold` distinct searches in any 60-second sliding window.

    A window overlaps at most two one-minute buckets, so only users who reach half the threshold in one bucket
    are candidates. Each of their searches increments a running count and decrements it a minute later.
    """
    candidate_users = materialize(
        events.groupBy("userid", floor_time("createdat", 1))
        .count()
        .filter(col("count") >= math.ceil(burst_threshold / 2))
        .select("userid")
        .distinct()
    )
    event_time = col("createdat")
    increment = struct(event_time.alias("time"), lit(1).alias("change"))
    decrement = struct(
        (event_time + interval_literal(timedelta(minutes=1))).alias("time"),
        lit(-1).alias("change"),
    )
    deltas = materialize(
        lookup(events.select(*SEARCH_COLUMNS), candidate_users, ["userid"], "left_semi")
        .distinct()
        .select("userid", inline(array(increment, decrement)))
        .groupBy("userid", "time")
        .agg(
            F.sum("change").alias("change"),
            count_if(col("change") > 0).alias("searches"),
        )
    )
    sliced = with_slices(deltas, ["userid"], ["time"])
    running_count = col("load_before") + col("change")
    peak = max_by_count(running_count, "time")
    return (
        with_running_aggregates(
            sliced, ["userid"], ["time"], load_before=sum_before(col("change"))
        )
        .groupBy("userid")
        .agg(
            peak["count"].alias("peak_load"),
            peak["time"].alias("peak_at"),
            F.sum(when(running_count >= burst_threshold, col("searches"))).alias(
                "burst_searches"
            ),
            F.sum("searches").alias("searches"),
        )
        .filter(col("peak_load") >= burst_threshold)
    )
