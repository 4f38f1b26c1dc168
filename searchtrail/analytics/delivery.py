"""Delivery checks for the event table: ingest outages, duplicate deliveries, clock skew and missing events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lag,
    sequence,
    to_date,
    when,
)

from searchtrail.functions.times import interval_literal, floor_time, micros_between
from searchtrail.operators.lookup import lookup
from searchtrail.sources.schemas import SEARCH_COLUMNS, SEARCH_KEY
from searchtrail.sources.scratch import materialize
from searchtrail.website.documents import with_reject_reason

OUTAGE_MINUTES = 60


def detect_ingest_outages(events: DataFrame) -> DataFrame:
    """Find ingestion gaps longer than an hour, with the `backlog` of searches created strictly within each.

    A gap with no searches is idle time, not an outage. Gaps this long always cross an hour boundary, so one
    row per hourly bucket is enough to find them all, and each bucket overlaps at most two gaps.
    """
    one_hour = interval_literal(timedelta(minutes=OUTAGE_MINUTES))
    gaps = materialize(
        events.groupBy(floor_time("cassandra_timestamp", OUTAGE_MINUTES).alias("hour"))
        .agg(
            F.min("cassandra_timestamp").alias("resumed_at"),
            F.max("cassandra_timestamp").alias("last"),
        )
        .select(
            lag("last").over(Window.orderBy("hour")).alias("stopped_at"), "resumed_at"
        )
        .filter(col("resumed_at") > col("stopped_at") + one_hour)
        .withColumn(
            "hour",
            explode(
                sequence(
                    floor_time("stopped_at", OUTAGE_MINUTES), "resumed_at", one_hour
                )
            ),
        )
    )
    searches = events.select(
        "createdat", floor_time("createdat", OUTAGE_MINUTES).alias("hour")
    )
    return (
        lookup(searches, gaps, ["hour"], "inner")
        .filter(
            (col("createdat") > col("stopped_at"))
            & (col("createdat") < col("resumed_at"))
        )
        .groupBy("stopped_at", "resumed_at")
        .agg(count("*").alias("backlog"))
    )


def audit_resends(events: DataFrame) -> DataFrame:
    """Count duplicate deliveries per event date, with the maximum delay between a search's first and last copy."""
    return (
        events.groupBy(*SEARCH_COLUMNS)
        .agg(
            count("*").alias("copies"),
            micros_between(
                F.min("cassandra_timestamp"), F.max("cassandra_timestamp")
            ).alias("delay"),
        )
        .groupBy(to_date("createdat").alias("event_date"))
        .agg(
            count("*").alias("searches"),
            count_if(col("copies") > 1).alias("resent_searches"),
            F.sum(col("copies") - 1).alias("extra_rows"),
            F.max("delay").alias("max_delay_us"),
        )
    )


def find_fast_clock_users(events: DataFrame) -> DataFrame:
    """Find users with event times after ingestion time. These advance the watermark past other users' events."""
    is_future_dated = col("createdat") > col("cassandra_timestamp")
    clock_skew_us = micros_between(col("cassandra_timestamp"), col("createdat"))
    return (
        events.groupBy("userid")
        .agg(
            count("*").alias("searches"),
            count_if(is_future_dated).alias("ahead"),
            F.max(when(is_future_dated, clock_skew_us)).alias("max_lead_us"),
            F.max(when(is_future_dated, col("cassandra_timestamp"))).alias(
                "last_ahead_at"
            ),
        )
        .filter(col("ahead") > 0)
    )


def find_undelivered_documents(documents: DataFrame, events: DataFrame) -> DataFrame:
    """Find valid, timestamped history documents missing from the event table so that they can be replayed."""
    valid = with_reject_reason(documents).filter(
        col("reject_reason").isNull() & col("createdat").isNotNull()
    )
    # A dump covers only part of the log's time range, so filter to that range to avoid shuffling the rest.
    min_time, max_time = (
        valid.agg(agg_func("createdat")).scalar() for agg_func in (F.min, F.max)
    )
    stored = (
        events.filter(col("createdat").between(min_time, max_time))
        .select(*SEARCH_KEY)
        .distinct()
    )
    return lookup(
        valid.select("_id", *SEARCH_COLUMNS), stored, SEARCH_KEY, "left_anti"
    ).select("_id", *SEARCH_COLUMNS)
