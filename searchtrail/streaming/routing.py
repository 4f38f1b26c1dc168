"""Streaming jobs that deduplicate searches, enrich them and route late arrivals."""

from __future__ import annotations

from datetime import timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, to_date
from pyspark.sql.streaming import StreamingQuery

from searchtrail.functions.times import (
    interval_literal,
    is_weekend,
    month_key,
    time_period,
)
from searchtrail.labels import (
    monthly_categories,
    monthly_labels,
    with_region,
    with_report_month,
)
from searchtrail.operators.lookup import lookup
from searchtrail.operators.merge import insert_new
from searchtrail.session import run_concurrently
from searchtrail.sources import folders, schemas
from searchtrail.sources.scratch import materialize
from searchtrail.sources.tables import LookupTables
from searchtrail.sources.versioned import Partitioning, VersionedTable
from searchtrail.sources.writers import Batch, append_batch
from searchtrail.streaming.runner import start_batches

LATE_AFTER = timedelta(hours=24)
BUCKETS_PER_DAY = 4

_ENRICHED_SCHEMA = f"""
    {schemas.EVENTS_SCHEMA}, is_weekend boolean, time_period string, category string, subscription_type string,
    location string, region string"""
_DAILY_WATERMARKS_SCHEMA = (
    "ingest_date date, newest timestamp_ntz, high_mark timestamp_ntz"
)


def distinct_searches_table(
    spark: SparkSession, folder: str, buckets: int = BUCKETS_PER_DAY
) -> VersionedTable:
    """Return the table with `buckets` partitions per date. Hashing the event time avoids skew from shared accounts."""
    partition_expr = (
        f"concat(to_date(createdat), '_', pmod(xxhash64(userid, createdat), {buckets}))"
    )
    return VersionedTable(
        spark,
        folder,
        schemas.SEARCHES_SCHEMA,
        Partitioning("event_date", partition_expr, many=True),
    )


def drop_resends(
    events: DataFrame,
    folder: str,
    progress: str,
    every: str | None = None,
    buckets: int = BUCKETS_PER_DAY,
) -> StreamingQuery:
    """Deduplicate and append searches, regardless of how late a duplicate arrives.

    `dropDuplicates` would keep every search in the state store indefinitely. A duplicate has the same date and
    bucket as the original, so each batch is checked against only those output partitions instead.
    """
    table = distinct_searches_table(events.sparkSession, folder, buckets)

    def insert_new_searches(batch_df: DataFrame, batch: Batch) -> None:
        if not table.has_applied(batch):
            insert_new(table, batch_df.distinct(), schemas.SEARCH_COLUMNS, batch)

    return start_batches(
        events.select(*schemas.SEARCH_COLUMNS), insert_new_searches, progress, every
    )


class SearchLabels(NamedTuple):
    """Lookup tables reduced to one row per (month, keyword) and one row per (month, user)."""

    by_keyword: DataFrame
    by_user: DataFrame

    @classmethod
    def of(cls, lookups: LookupTables) -> SearchLabels:
        """Build and materialize the lookups once to avoid recomputing them in every micro-batch."""
        user_labels = with_region(
            monthly_labels(lookups.user_map, "userid", "subscription_type", "location"),
            lookups.region_map,
        )
        tasks = [
            partial(materialize, df)
            for df in (monthly_categories(lookups.keyword_map), user_labels)
        ]
        return cls(*run_concurrently(user_labels.sparkSession, *tasks))


def enrich(events: DataFrame, labels: SearchLabels) -> DataFrame:
    """Add time features, category, subscription type, location and region without dropping or duplicating rows."""
    enriched_df = lookup(
        with_report_month(events), labels.by_keyword, ["report_month", "keyword"]
    )
    enriched_df = lookup(enriched_df, labels.by_user, ["report_month", "userid"])
    features = {
        "is_weekend": is_weekend("createdat"),
        "time_period": time_period("createdat"),
    }
    return enriched_df.withColumns(features).withColumnRenamed(
        "report_month", "event_month"
    )


def enrich_searches(
    events: DataFrame,
    labels: SearchLabels,
    folder: str,
    progress: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append enriched searches to a table partitioned by event month."""

    def append_enriched(batch_df: DataFrame, batch: Batch) -> None:
        append_batch(enrich(batch_df, labels), folder, batch.folder, ["event_month"])

    return start_batches(events, append_enriched, progress, every)


def read_enriched(spark: SparkSession, folder: str) -> DataFrame:
    return folders.read_parquet(spark, folder, _ENRICHED_SCHEMA)


def route_late_searches(
    events: DataFrame,
    folder: str,
    progress: str,
    every: str | None = None,
    late_after: timedelta = LATE_AFTER,
) -> StreamingQuery:
    """Route searches more than `late_after` behind the high-water mark to `late`, and the rest to `on_time`.

    The high-water mark is the maximum event time ingested on any earlier date. It is persisted per ingestion
    date, so it survives restarts and is independent of batch boundaries. A Spark watermark would not give these
    guarantees and would drop the late rows.
    """
    spark = events.sparkSession
    watermark_table = VersionedTable(spark, f"{folder}/marks", _DAILY_WATERMARKS_SCHEMA)
    prior_dates_window = Window.orderBy("ingest_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    is_late = coalesce(
        col("createdat") < col("high_mark") - interval_literal(late_after), lit(False)
    )

    def route_batch(batch_df: DataFrame, batch: Batch) -> None:
        dated_df = batch_df.withColumns(
            {
                "ingest_date": to_date("cassandra_timestamp"),
                "event_month": month_key("createdat"),
            }
        )
        event_times = (
            watermark_table.read()
            .select("ingest_date", "newest")
            .union(dated_df.select("ingest_date", "createdat"))
        )
        daily_max_times = event_times.groupBy("ingest_date").agg(
            F.max("newest").alias("newest")
        )
        watermark_table.replace(
            daily_max_times.withColumn(
                "high_mark", F.max("newest").over(prior_dates_window)
            )
        )

        # Small enough to broadcast: the watermark table has one narrow row per calendar day.
        joined_df = dated_df.join(
            broadcast(watermark_table.read().drop("newest")), "ingest_date"
        ).drop("ingest_date")
        append = partial(append_batch, name=batch.folder, partition_by=["event_month"])
        run_concurrently(
            spark,
            partial(
                append,
                joined_df.filter(~is_late).drop("high_mark"),
                f"{folder}/on_time",
            ),
            partial(append, joined_df.filter(is_late), f"{folder}/late"),
        )

    return start_batches(events, route_batch, progress, every)


def read_on_time(spark: SparkSession, folder: str) -> DataFrame:
    return folders.read_parquet(spark, f"{folder}/on_time", schemas.EVENTS_SCHEMA)


def read_late(spark: SparkSession, folder: str) -> DataFrame:
    return folders.read_parquet(
        spark, f"{folder}/late", f"{schemas.EVENTS_SCHEMA}, high_mark timestamp_ntz"
    )
