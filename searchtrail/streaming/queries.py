"""Queries that replay stored tables through the streaming jobs, restarting each job between batches."""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from searchtrail.session import repartition_to_cores
from searchtrail.sources import folders, schemas
from searchtrail.sources.endpoints import Endpoint, normalize_broker_records
from searchtrail.sources.scratch import materialize, scratch_folder
from searchtrail.sources.tables import read_lookup_tables, read_table
from searchtrail.sources.writers import Batch
from searchtrail.streaming import counters, delivery, routing, sessions
from searchtrail.streaming.repair import replay_quarantine
from searchtrail.streaming.replay import ReplayFeed, replay, split_evenly
from searchtrail.streaming.replica import HistoryReplica

_ARRIVAL_TIME_COLUMNS = {
    "search_log": "cassandra_timestamp",
    "search_changes": "clustertime",
    "topic_messages": "sent_at",
}


def stream_dedupe_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return searches with resent duplicates removed."""
    return routing.distinct_searches_table(
        spark, _replay_events(spark, data_dir, routing.drop_resends)
    ).read()


def stream_enrich_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all searches enriched with time features, category, subscription type and region."""
    labels = routing.SearchLabels.of(read_lookup_tables(spark, data_dir))
    output_dir = _replay_events(
        spark,
        data_dir,
        lambda events, *paths: routing.enrich_searches(events, labels, *paths),
    )
    return routing.read_enriched(spark, output_dir)


def stream_late_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return searches that arrived more than a day behind the stream's high-water mark."""
    return routing.read_late(
        spark, _replay_events(spark, data_dir, routing.route_late_searches)
    )


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts by search type, including late-arriving searches."""
    return counters.hourly_counts_table(
        spark, _replay_events(spark, data_dir, counters.count_hourly)
    ).read()


def stream_running_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's activity score and latest search per month."""
    return counters.read_profiles(
        spark, _replay_events(spark, data_dir, counters.track_profiles)
    )


def stream_sliding_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most searched keywords in each 24-hour sliding window."""
    return counters.keyword_ranking_table(
        spark, _replay_events(spark, data_dir, counters.rank_keywords)
    ).read()


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's search sessions."""
    return sessions.session_table(
        spark, _replay_events(spark, data_dir, sessions.track_sessions)
    ).read()


def stream_history_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search history after applying the change feed to the initial snapshot."""
    feed, (output_dir, checkpoint_dir) = _create_feed(
        spark, data_dir, "search_changes"
    ), _output_and_checkpoint_paths(spark)
    HistoryReplica(spark, output_dir).load_dump(
        read_table(spark, data_dir, "search_history")
    )
    replay(
        lambda: HistoryReplica(spark, output_dir).follow(feed.stream(), checkpoint_dir),
        feed,
    )
    return HistoryReplica(spark, output_dir).read()


def stream_delivery_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each inserted document's search reached the event table within an hour."""
    changes = _create_feed(spark, data_dir, "search_changes")
    events = _create_feed(spark, data_dir, "search_log")
    output_dir, checkpoint_dir = _output_and_checkpoint_paths(spark)
    replay(
        lambda: delivery.match_deliveries(
            changes.stream(), events.stream(), output_dir, checkpoint_dir
        ),
        changes,
        events,
    )
    return delivery.delivery_status_table(spark, output_dir).read().drop("clustertime")


def _create_feed(spark: SparkSession, data_dir: str, table: str) -> ReplayFeed:
    return ReplayFeed(
        spark,
        schemas.TABLE_SCHEMAS[table],
        split_evenly(read_table(spark, data_dir, table), _ARRIVAL_TIME_COLUMNS[table]),
    )


def _output_and_checkpoint_paths(spark: SparkSession) -> tuple[str, str]:
    root = scratch_folder(spark, "stream")
    return f"{root}/output", f"{root}/progress"


def _replay_events(
    spark: SparkSession,
    data_dir: str,
    job: Callable[[DataFrame, str, str], StreamingQuery],
) -> str:
    """Replay events in ingestion order through `job(events, output_dir, checkpoint_dir)` and return `output_dir`."""
    feed, (output_dir, checkpoint_dir) = _create_feed(
        spark, data_dir, "search_log"
    ), _output_and_checkpoint_paths(spark)
    replay(lambda: job(feed.stream(), output_dir, checkpoint_dir), feed)
    return output_dir
