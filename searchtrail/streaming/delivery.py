"""Check that every search committed to the document store reaches the event table within an hour."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from searchtrail.functions.times import interval_literal
from searchtrail.operators.calendar import get_overlapping_dates
from searchtrail.operators.lookup import lookup
from searchtrail.operators.ordered import (
    min_before,
    sum_before,
    with_running_aggregates,
    with_slices,
)
from searchtrail.sources.schemas import SEARCH_KEY
from searchtrail.sources.scratch import materialize
from searchtrail.sources.versioned import VersionedTable, by_date
from searchtrail.sources.writers import Batch
from searchtrail.streaming.runner import start_batches

DEADLINE = timedelta(hours=1)

_OBSERVATIONS_SCHEMA = """
    userid string, createdat timestamp_ntz, keyword string, seen_at timestamp_ntz, change_id bigint,
    documentkey string"""
_DELIVERY_STATUS_SCHEMA = """
    change_id bigint, documentkey string, deliveries bigint, first_ingest_at timestamp_ntz, status string,
    clustertime timestamp_ntz"""
# On timestamp ties, a delivery window's start sorts first and its end last, making both bounds inclusive.
_OPENS, _DELIVERY, _CLOSES = range(3)


def union_observations(changes: DataFrame, events: DataFrame) -> DataFrame:
    """Union commits and deliveries as search keys with observation times. Only commits have a `change_id`."""
    commits = changes.filter(
        (col("operationtype") == "insert") & col("fulldocument").isNotNull()
    ).select(
        *(f"fulldocument.{name}" for name in SEARCH_KEY),
        col("clustertime").alias("seen_at"),
        "change_id",
        "documentkey",
    )
    deliveries = events.select(
        *SEARCH_KEY, col("cassandra_timestamp").alias("seen_at")
    ).dropna()
    return commits.unionByName(deliveries, allowMissingColumns=True)


def compute_delivery_status(observations: DataFrame) -> DataFrame:
    """Return the delivery status of each commit, given deduplicated observations.

    A sweep line over each search's observations counts the deliveries after each window's start and subtracts
    those after its end. Unlike a range join, this stays linear when one search has many commits and deliveries.
    """

    def make_point(kind: int, timestamp: Column) -> Column:
        return struct(timestamp.alias("time"), lit(kind).alias("kind"))

    seen_at, kind = col("seen_at"), col("kind")
    window_bounds = array(
        make_point(_OPENS, seen_at),
        make_point(_CLOSES, seen_at + interval_literal(DEADLINE)),
    )
    sweep_points = when(
        col("change_id").isNull(), array(make_point(_DELIVERY, seen_at))
    ).otherwise(window_bounds)
    running_totals = with_running_aggregates(
        with_slices(
            observations.select("*", inline(sweep_points)),
            SEARCH_KEY,
            ["time", "kind", "change_id"],
        ),
        SEARCH_KEY,
        ["time", "kind", "change_id"],
        descending=True,
        later=sum_before((kind == _DELIVERY).cast("int")),
        next_delivery=min_before(when(kind == _DELIVERY, seen_at)),
    )
    delivery_count = F.sum(when(kind == _OPENS, col("later")).otherwise(-col("later")))
    return (
        running_totals.filter(kind != _DELIVERY)
        .groupBy("change_id", "documentkey", seen_at.alias("clustertime"))
        .agg(
            delivery_count.alias("deliveries"),
            when(delivery_count > 0, F.min("next_delivery")).alias("first_ingest_at"),
            when(delivery_count == 0, "missing")
            .when(delivery_count == 1, "delivered")
            .otherwise("repeated")
            .alias("status"),
        )
    )


def _filter_to_committed_searches(observations: DataFrame) -> DataFrame:
    """Drop the many deliveries with no matching commit and deduplicate the remaining observations."""
    hashed_df = observations.withColumn("search_hash", xxhash64(*SEARCH_KEY))
    committed_hashes = (
        hashed_df.filter(col("change_id").isNotNull()).select("search_hash").distinct()
    )
    return (
        lookup(hashed_df, committed_hashes, ["search_hash"], "left_semi")
        .drop("search_hash")
        .distinct()
    )


def delivery_status_table(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(
        spark, f"{folder}/verdicts", _DELIVERY_STATUS_SCHEMA, by_date("clustertime")
    )


def match_deliveries(
    changes: DataFrame,
    events: DataFrame,
    folder: str,
    progress: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each commit's delivery status, initially `missing` and updated as deliveries arrive.

    A stream-stream join would need watermarks, so its results would change when one stream lags. Instead, both
    sides are persisted and each batch recomputes only the commit dates it can affect.
    """
    observations_table = VersionedTable(
        events.sparkSession,
        f"{folder}/sightings",
        _OBSERVATIONS_SCHEMA,
        by_date("seen_at"),
    )
    status_table = delivery_status_table(events.sparkSession, folder)

    def update_statuses(batch_df: DataFrame, batch: Batch) -> None:
        observations_table.append(batch_df, batch)
        earliest_commit = col("seen_at") - interval_literal(DEADLINE)
        affected_dates = get_overlapping_dates(
            batch_df, earliest_commit, col("seen_at")
        )
        observations = observations_table.read(
            get_overlapping_dates(batch_df, earliest_commit, date_add("seen_at", 1))
        )
        statuses = compute_delivery_status(
            materialize(_filter_to_committed_searches(observations))
        )
        status_table.replace(
            statuses.filter(status_table.partition_of_row.isin(affected_dates)),
            affected_dates,
            batch,
        )

    return start_batches(
        union_observations(changes, events), update_statuses, progress, every
    )
