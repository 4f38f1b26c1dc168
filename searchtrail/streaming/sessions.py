"""Sessionize each user's searches, starting a new session after more than 30 minutes of inactivity."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from searchtrail.functions.times import interval_literal, floor_time
from searchtrail.operators.calendar import get_overlapping_dates
from searchtrail.sources.scratch import materialize
from searchtrail.sources.versioned import Partitioning, VersionedTable
from searchtrail.sources.writers import Batch
from searchtrail.streaming.runner import start_batches

GAP_MINUTES = 30
_GAP = timedelta(minutes=GAP_MINUTES)
_SESSIONS_SCHEMA = "userid string, first_search_at timestamp_ntz, last_search_at timestamp_ntz, searches bigint"
_LONG_SESSION_PARTITION = "long"
_PARTITION_EXPR = f"if(datediff(last_search_at, first_search_at) > 1, '{_LONG_SESSION_PARTITION}', string(to_date(last_search_at)))"


def session_table(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(
        spark,
        folder,
        _SESSIONS_SCHEMA,
        Partitioning("event_date", _PARTITION_EXPR, many=True),
    )


def _merge_spans(spans: DataFrame, group_key: Column) -> DataFrame:
    return (
        spans.groupBy("userid", group_key.alias("group"))
        .agg(
            F.min("first_search_at").alias("first_search_at"),
            F.max("last_search_at").alias("last_search_at"),
            F.sum("searches").alias("searches"),
        )
        .drop("group")
    )


def _search_spans(events: DataFrame) -> DataFrame:
    """Pre-aggregate each user's searches into 30-minute tumbling windows, each belonging to a single session.

    This produces at most 48 rows per user per day, regardless of search volume.
    """
    event_time = col("createdat")
    spans = events.withColumns(
        {
            "first_search_at": event_time,
            "last_search_at": event_time,
            "searches": lit(1),
        }
    )
    return _merge_spans(spans, floor_time(event_time, GAP_MINUTES))


def _assign_spans_to_sessions(
    existing_sessions: DataFrame, spans: DataFrame
) -> DataFrame:
    """Return the new spans and the existing sessions they merge with, labeled with a per-user `session` number."""
    user_window = Window.partitionBy("userid").orderBy(
        "first_search_at", "last_search_at"
    )
    session_expiry = F.max("last_search_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    ) + interval_literal(_GAP)
    return (
        existing_sessions.join(spans.select("userid").distinct(), "userid", "left_semi")
        .withColumn("is_new", lit(False))
        .unionByName(spans.withColumn("is_new", lit(True)))
        .withColumn("starts_session", col("first_search_at") > session_expiry)
        .withColumn("session", count_if("starts_session").over(user_window))
        .withColumn(
            "changed", bool_or("is_new").over(Window.partitionBy("userid", "session"))
        )
        .filter("changed")
    )


def track_sessions(
    events: DataFrame, folder: str, progress: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally update the session table. A late search can extend an existing session or merge two.

    Sessions are partitioned by end date, with a separate partition for the few that span more than two dates. A
    search can only affect those long sessions and sessions on nearby dates, so a batch reads only those
    partitions. It rewrites only the partitions containing a session that is replaced by a merged one.
    """
    table = session_table(events.sparkSession, folder)

    def merge_batch(batch_df: DataFrame, batch: Batch) -> None:
        if table.has_applied(batch):
            return
        spans = materialize(_search_spans(batch_df))
        scan_bounds = col("first_search_at") - interval_literal(_GAP), col(
            "last_search_at"
        ) + interval_literal(_GAP + timedelta(days=1))
        session_spans = materialize(
            _assign_spans_to_sessions(
                table.read(
                    [
                        _LONG_SESSION_PARTITION,
                        *get_overlapping_dates(spans, *scan_bounds),
                    ]
                ),
                spans,
            )
        )
        replaced_df = session_spans.filter(~col("is_new"))
        affected_partitions = table.partitions_of(replaced_df)
        unchanged_df = table.read(affected_partitions).join(
            replaced_df, ["userid", "first_search_at"], "left_anti"
        )
        table.replace(
            unchanged_df.unionByName(_merge_spans(session_spans, col("session"))),
            affected_partitions,
            batch,
        )

    return start_batches(
        events.select("userid", "createdat"), merge_batch, progress, every
    )
