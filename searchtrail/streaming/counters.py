"""Streaming aggregates that incorporate late-arriving searches. No watermark is used, as no search may be dropped."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from searchtrail.functions.text import fold, has_words
from searchtrail.functions.times import (
    activeness,
    day_bit,
    interval_literal,
    floor_time,
)
from searchtrail.labels import USER_MONTH, with_report_month
from searchtrail.operators.calendar import get_overlapping_dates
from searchtrail.operators.merge import MergeOnRead, upsert
from searchtrail.operators.ranking import top_k
from searchtrail.sources.scratch import cached
from searchtrail.sources.versioned import (
    Partitioning,
    VersionedTable,
    by_date,
    by_month,
)
from searchtrail.sources.writers import Batch
from searchtrail.streaming.runner import start_batches

WINDOW = timedelta(hours=24)
SLIDE = timedelta(hours=6)
TOP_KEYWORDS = 5

_HOURLY_SCHEMA = """
    hour_start timestamp_ntz, searchtype string, searches bigint, late_searches bigint,
    last_search_at timestamp_ntz"""
_PROFILES_SCHEMA = """
    report_month string, userid string, searches bigint, day_bits int,
    latest struct<createdat timestamp_ntz, cassandra_timestamp timestamp_ntz, keyword string>"""
_PANES_SCHEMA = "pane_start timestamp_ntz, keyword string, searches bigint"
_RANKING_SCHEMA = (
    "window_start timestamp_ntz, position int, keyword string, searches bigint"
)


def hourly_counts_table(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(spark, folder, _HOURLY_SCHEMA, by_month("hour_start"))


def count_hourly(
    events: DataFrame, folder: str, progress: str, every: str | None = None
) -> StreamingQuery:
    """Maintain search counts by hour and search type. The state store holds one row per group."""
    table = hourly_counts_table(events.sparkSession, folder)
    is_late = col("cassandra_timestamp") > col("createdat") + interval_literal(
        timedelta(hours=1)
    )
    hourly_counts = events.groupBy(
        floor_time("createdat", 60).alias("hour_start"), "searchtype"
    ).agg(
        count("*").alias("searches"),
        count_if(is_late).alias("late_searches"),
        F.max("createdat").alias("last_search_at"),
    )

    def upsert_counts(batch_df: DataFrame, batch: Batch) -> None:
        upsert(table, batch_df, ["hour_start", "searchtype"], batch)

    return start_batches(
        hourly_counts, upsert_counts, progress, every, output_mode="update"
    )


def track_profiles(
    events: DataFrame, folder: str, progress: str, every: str | None = None
) -> StreamingQuery:
    """Append partial aggregates per user and month: search count, 31-bit active-day bitmask and latest search.

    They can be merged in any order, so the stream is stateless and a batch's cost depends only on its size.
    """
    searches = with_report_month(events).select(
        *USER_MONTH,
        lit(1).alias("searches"),
        day_bit("createdat").alias("day_bits"),
        struct("createdat", "cassandra_timestamp", "keyword").alias("latest"),
    )
    return start_batches(
        searches, _profile_table(events.sparkSession, folder).add, progress, every
    )


def read_profiles(spark: SparkSession, folder: str) -> DataFrame:
    active_days = bit_count("day_bits").cast("long")
    profiles = _profile_table(spark, folder).read()
    return profiles.select(
        *USER_MONTH,
        "searches",
        active_days.alias("active_days"),
        activeness(active_days).alias("activeness"),
        col("latest.createdat").alias("last_search_at"),
        col("latest.keyword").alias("last_keyword"),
    )


def _profile_table(spark: SparkSession, folder: str) -> MergeOnRead:
    aggs = (
        F.sum("searches").alias("searches"),
        bit_or("day_bits").alias("day_bits"),
        F.max("latest").alias("latest"),
    )
    table = VersionedTable(
        spark, folder, _PROFILES_SCHEMA, Partitioning("event_month", "report_month")
    )
    return MergeOnRead(table, lambda df: df.groupBy(*USER_MONTH).agg(*aggs))


def keyword_ranking_table(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(
        spark, f"{folder}/ranking", _RANKING_SCHEMA, by_month("window_start")
    )


def rank_keywords(
    events: DataFrame, folder: str, progress: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the top five keywords for each 24-hour sliding window, with a six-hour slide.

    Counts are stored once per six-hour pane rather than once per window, and only the windows affected by a
    batch are re-ranked.
    """
    panes_table = VersionedTable(
        events.sparkSession, f"{folder}/panes", _PANES_SCHEMA, by_date("pane_start")
    )
    ranking_table = keyword_ranking_table(events.sparkSession, folder)
    window_starts = [
        col("pane_start") - interval_literal(SLIDE * offset)
        for offset in range(WINDOW // SLIDE)
    ]
    window_start = explode(array(*window_starts)).alias("window_start")
    overlap = interval_literal(WINDOW - SLIDE)

    def update_rankings(batch_df: DataFrame, batch: Batch) -> None:
        counts = (
            batch_df.filter(has_words("keyword"))
            .select(
                floor_time("createdat", SLIDE.seconds // 60).alias("pane_start"),
                fold("keyword").alias("keyword"),
            )
            .groupBy("pane_start", "keyword")
            .agg(count("*").alias("searches"))
        )
        with cached(counts):
            panes_table.append(counts, batch)
            # Small enough to broadcast: there are only four windows per calendar day.
            affected_windows = broadcast(counts.select(window_start).distinct())
            window_totals = (
                panes_table.read(
                    get_overlapping_dates(
                        counts, col("pane_start") - overlap, col("pane_start") + overlap
                    )
                )
                .select(window_start, "keyword", "searches")
                .join(affected_windows, "window_start", "left_semi")
                .groupBy("window_start", "keyword")
                .agg(F.sum("searches").alias("searches"))
            )
            top_keywords = top_k(
                window_totals,
                ["window_start"],
                [desc("searches"), "keyword"],
                TOP_KEYWORDS,
            )
            upsert(ranking_table, top_keywords, ["window_start", "position"], batch)

    return start_batches(
        events.select("createdat", "keyword"), update_rankings, progress, every
    )
