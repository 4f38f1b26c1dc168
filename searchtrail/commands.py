"""Run one job. A source or sink is a Parquet directory, or a connector given as `format?option=value&option=value`.

Streaming jobs process the available data and stop, unless `--every` sets a trigger interval such as "1 minute".
"""

from __future__ import annotations

import json
from datetime import UTC, date, datetime
from functools import partial
from pathlib import Path
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from searchtrail.catalogue import discover_queries
from searchtrail.lake import layout, migration, purge, repair, retention
from searchtrail.plans import exports
from searchtrail.plans.editions import ReportVersions
from searchtrail.plans.marks import CONTROL_TABLE, SqlControlTable
from searchtrail.plans.pipeline import Pipeline
from searchtrail.plans.report import write_monthly_report
from searchtrail.plans.summaries import MonthlySummary, UserHistory
from searchtrail.plans.warehouse import (
    LOADED_REPORTS_TABLE,
    REPORT_TABLE,
    CatchUp,
    LoadAudit,
    load_report,
)
from searchtrail.session import create_local_dataframe
from searchtrail.sources import folders, schemas
from searchtrail.sources.csv_lake import CsvLake, read_all_map_snapshots
from searchtrail.sources.endpoints import Endpoint
from searchtrail.sources.folder_table import open_table
from searchtrail.sources.jdbc import SqlTable
from searchtrail.sources.tables import read_lookup_tables
from searchtrail.sources.versioned import DEFAULT_BUCKETS
from searchtrail.streaming import counters, delivery, routing, sessions
from searchtrail.streaming import repair as message_repair
from searchtrail.streaming.ingest import ingest_messages, publish_changes
from searchtrail.streaming.replica import HistoryReplica
from searchtrail.streaming.versions import DocumentVersions
from searchtrail.website import accounts, documents, erasure, takeout
from searchtrail.website.history import SearchHistory

_EVENT_STREAMS = {
    "late": routing.route_late_searches,
    "hourly": counters.count_hourly,
    "profiles": counters.track_profiles,
    "trending": counters.rank_keywords,
    "sessions": sessions.track_sessions,
}


def publish(
    spark: SparkSession,
    changes: Endpoint,
    topic: Endpoint,
    progress: str,
    every: str | None = None,
) -> None:
    """Stream the document store's change feed to the topic."""
    publish_changes(spark, changes, topic, progress, every).awaitTermination()


def ingest(
    spark: SparkSession,
    topic: Endpoint,
    events: Endpoint,
    quarantine: str,
    progress: str,
    every: str | None = None,
) -> None:
    """Stream the topic into the event table, quarantining invalid messages."""
    ingest_messages(
        spark, topic, events, quarantine, progress, every
    ).awaitTermination()


def replay_quarantine(spark: SparkSession, quarantine: str, events: str) -> str:
    """Repair quarantined messages with misnamed fields or numeric timestamps, and ingest each of them once."""
    return f"{message_repair.replay_quarantine(spark, quarantine, events, _utc_now())} messages replayed"


def export_full(
    spark: SparkSession, source: Endpoint, lake: str, run_date: date
) -> str:
    """Export the whole event table as a CSV snapshot."""
    return f"{exports.export_snapshot(source.read(spark, schemas.EVENTS_SCHEMA), lake, run_date)} rows exported"


def export_csv(
    spark: SparkSession,
    source: Endpoint,
    lake: str,
    run_time: datetime | None = None,
    control: str | None = None,
) -> exports.ExportRun:
    """Export searches after the stored event-time watermark to the CSV lake."""
    events = exports.ingested_by(source.read_events(spark), run_time)
    return exports.csv_export(spark, lake, control).run(events)


def export_parquet(
    spark: SparkSession, source: Endpoint, lake: str, control: str
) -> exports.ExportRun:
    """Export searches at or after the stored event-time watermark to a Parquet lake."""
    return exports.parquet_export(spark, lake, control).run(source.read_events(spark))


def export_by_ingest_time(
    spark: SparkSession,
    source: Endpoint,
    lake: str,
    control: str,
    run_time: datetime | None = None,
) -> exports.ExportRun:
    """Export to a Parquet lake using an ingest-time watermark, so late-arriving searches are not lost."""
    events = exports.ingested_by(source.read_events(spark), run_time)
    return exports.ingest_time_export(spark, lake, control).run(events)


def report(
    spark: SparkSession, year: int, month: int, lake: str, maps: str, reports: str
) -> str:
    """Build one month's report from the CSV lake and that month's lookup tables."""
    return f"{write_monthly_report(spark, year, month, lake, maps, reports)} report rows written"


def load(
    spark: SparkSession,
    report_folder: str,
    url: str,
    table: str = REPORT_TABLE,
    properties_file: Path | None = None,
    month: str | None = None,
    replace: bool = False,
) -> LoadAudit:
    """Append one month's report to a SQL table. Credentials go in a JSON properties file."""
    target = _sql_table(spark, url, table, properties_file)
    return load_report(report_folder, target, report_month=month, replace=replace)


def catch_up(
    spark: SparkSession,
    reports: str,
    url: str,
    table: str = REPORT_TABLE,
    control_table: str = LOADED_REPORTS_TABLE,
    properties_file: Path | None = None,
) -> list[LoadAudit]:
    """Append stored reports not yet recorded in the control table to an existing 18-column table."""
    folders.require_paths(spark, reports)
    return CatchUp(
        reports,
        *(
            _sql_table(spark, url, name, properties_file)
            for name in (table, control_table)
        ),
    ).run()


def republish(
    spark: SparkSession,
    source: Endpoint,
    maps: str,
    reports: str,
    url: str,
    control_table: str = CONTROL_TABLE,
    properties_file: Path | None = None,
) -> exports.ExportRun:
    """Publish a new version of each monthly report that has new searches, without overwriting any files."""
    control = SqlControlTable(_sql_table(spark, url, control_table, properties_file))
    return ReportVersions(spark, reports).republish(
        source.read_events(spark), read_all_map_snapshots(spark, maps), control
    )


def run_all(
    spark: SparkSession,
    changes: Endpoint,
    maps: str,
    root: str,
    url: str,
    table: str = REPORT_TABLE,
    properties_file: Path | None = None,
) -> list[LoadAudit]:
    """Run every stage from the change feed to the warehouse. Safe to rerun after a failure."""
    return Pipeline(
        spark, changes, maps, root, _sql_table(spark, url, table, properties_file)
    ).run()


def refresh_summary(
    spark: SparkSession, source: Endpoint, summary: str, batch_no: int
) -> None:
    """Apply a numbered batch of searches to the per-user monthly summary."""
    MonthlySummary(spark, summary).apply(
        source.read(spark, schemas.EVENTS_SCHEMA), batch_no
    )


def merge_user_snapshots(spark: SparkSession, user_map: Endpoint, history: str) -> None:
    """Merge new monthly user snapshots into the history of plans and locations."""
    UserHistory(spark, history).merge_all(
        user_map.read(spark, schemas.TABLE_SCHEMAS["user_map"])
    )


def migrate_lake(spark: SparkSession, lake: str, output: str) -> None:
    """Convert the CSV lake to typed, deduplicated Parquet, quarantining invalid rows."""
    migration.migrate_to_parquet(CsvLake(spark, lake), output)


def backfill(
    spark: SparkSession,
    source: Endpoint,
    table: str,
    quarantine: str,
    lake: str | None = None,
) -> str:
    """Reconcile a versioned table with the event table. A new table is seeded from the CSV lake, if one is given."""
    typed_lake = repair.TypedLake(spark, table)
    if lake and not typed_lake.table.version:
        typed_lake.load(CsvLake(spark, lake).read_all())
    return f"{len(typed_lake.backfill(source.read(spark, schemas.EVENTS_SCHEMA), quarantine))} dates repaired"


def purge_deleted(
    spark: SparkSession, table: str, dump: Endpoint, changes: Endpoint
) -> str:
    """Purge user-deleted searches from the event table or a lake."""
    inputs = dump.read(spark, schemas.DOCUMENTS_SCHEMA), changes.read(
        spark, schemas.CHANGES_SCHEMA
    )
    return f"{purge.purge_deleted(table, *inputs)} rows removed"


def expire(
    spark: SparkSession,
    events: str,
    archive: str,
    run_date: date,
    days: int = retention.RETENTION_DAYS,
) -> str:
    """Replace searches past the event table's retention period with daily counts that have no user ids."""
    return f"{retention.expire_searches(spark, events, archive, run_date, days)} searches expired"


def compact(
    spark: SparkSession, table: str, target_bytes: int = layout.TARGET_FILE_BYTES
) -> list[layout.CompactionResult]:
    """Compact the event table or a lake into files near the target size. Let its streams catch up first."""
    return layout.compact(open_table(spark, table, schemas.EVENTS_SCHEMA), target_bytes)


def superseded(spark: SparkSession, table: str) -> str:
    """List the directories that a table no longer references, so the storage owner can delete them."""
    return "\n".join(
        open_table(spark, table, schemas.EVENTS_SCHEMA).superseded_folders()
    )


def build_timeline(
    spark: SparkSession, source: Endpoint, timeline: str, buckets: int = DEFAULT_BUCKETS
) -> None:
    """Write the event table bucketed by user and sorted newest first."""
    layout.write_timeline(source.read(spark, schemas.EVENTS_SCHEMA), timeline, buckets)


def log_searches(
    spark: SparkSession,
    responses: Endpoint,
    history: str,
    buckets: int = DEFAULT_BUCKETS,
) -> None:
    """Add a history document for every search that returned results."""
    history_docs = documents.from_responses(
        responses.read(spark, schemas.RESPONSES_SCHEMA)
    )
    SearchHistory(spark, history, buckets).add(history_docs, _utc_now())


def validate_documents(
    spark: SparkSession,
    dump: Endpoint,
    history: str,
    run_time: datetime | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> None:
    """Add a dump's valid documents to the history and quarantine the invalid ones."""
    SearchHistory(spark, history, buckets).add(
        dump.read(spark, schemas.DOCUMENTS_SCHEMA), run_time or _utc_now()
    )


def migrate_accounts(
    spark: SparkSession,
    source: Endpoint,
    history: str,
    account_table: str,
    run_time: datetime | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> None:
    """Load an account dump, moving its embedded search lists into the history."""
    dump = source.read(spark, schemas.ACCOUNTS_SCHEMA)
    table = accounts.account_table(spark, account_table)
    SearchHistory(spark, history, buckets).migrate_embedded(
        dump, table, run_time or _utc_now()
    )


def remove_history(spark: SparkSession, requests: Endpoint, history: str) -> str:
    """Apply pending delete requests to the search history."""
    return f"{SearchHistory(spark, history).remove(requests.read(spark, schemas.DELETE_REQUESTS_SCHEMA))} documents removed"


def export_user_data(
    spark: SparkSession,
    history: str,
    timeline: str,
    account_dump: Endpoint,
    output: str,
    requests: Endpoint | None = None,
    user: str | None = None,
) -> str:
    """Export all searches for the requesting users, or a single user, to one directory per user."""
    folders.require_paths(spark, history, timeline)
    users = erasure.requested_users(_load_requests(spark, requests, user))
    known_accounts = account_dump.read(spark, schemas.ACCOUNTS_SCHEMA)
    records = takeout.user_records(
        users,
        SearchHistory(spark, history),
        layout.timeline_table(spark, timeline),
        known_accounts,
    )
    return f"{takeout.write_takeout(records, output)} records exported"


def erase(
    spark: SparkSession,
    locations: Path,
    receipts: str,
    requests: Endpoint | None = None,
    user: str | None = None,
) -> str:
    """Delete rows for the requesting users, or a single user, from the paths listed by table type in a JSON file."""
    result = erasure.erase_users(
        _load_requests(spark, requests, user),
        json.loads(locations.read_text()),
        receipts,
    )
    removed_counts = dict(
        sorted(result.receipt.groupBy("table_name").sum("rows_removed").collect())
    )
    return "\n".join(
        [
            f"rows removed: {removed_counts}",
            "delete these folders to complete the erasure:",
            *result.leftovers,
        ]
    )


def register(
    spark: SparkSession,
    signups: Endpoint,
    account_table: str,
    outcomes: str,
    batch_no: int,
) -> dict[str, int]:
    """Process a numbered batch of signups in arrival order, storing passwords as scrypt hashes."""
    table = accounts.account_table(spark, account_table)
    results = accounts.register(
        signups.read(spark, schemas.SIGNUPS_SCHEMA),
        table,
        outcomes,
        batch_no,
        accounts.scrypt_hash,
    )
    return dict(sorted(results.groupBy("outcome").count().collect()))


def follow_events(
    spark: SparkSession,
    job: Literal["dedupe", "late", "hourly", "profiles", "trending", "sessions"],
    source: Endpoint,
    output: str,
    progress: str,
    every: str | None = None,
    buckets: int = routing.BUCKETS_PER_DAY,
) -> None:
    """Update one of the live tables from the search event stream. `--buckets` is per day and only used by `dedupe`."""
    start_stream = (
        partial(routing.drop_resends, buckets=buckets)
        if job == "dedupe"
        else _EVENT_STREAMS[job]
    )
    start_stream(
        source.read_stream(spark, schemas.EVENTS_SCHEMA), output, progress, every
    ).awaitTermination()


def enrich(
    spark: SparkSession,
    source: Endpoint,
    data: str,
    output: str,
    progress: str,
    every: str | None = None,
) -> None:
    """Enrich the search event stream with labels from the lookup tables in the data directory."""
    events = source.read_stream(spark, schemas.EVENTS_SCHEMA)
    labels = routing.SearchLabels.of(read_lookup_tables(spark, data))
    routing.enrich_searches(events, labels, output, progress, every).awaitTermination()


def replicate(
    spark: SparkSession,
    dump: Endpoint,
    changes: Endpoint,
    output: str,
    progress: str,
    every: str | None = None,
) -> None:
    """Maintain a replica of the search history from its dump and change feed."""
    replica = HistoryReplica(spark, output)
    replica.load_dump(dump.read(spark, schemas.DOCUMENTS_SCHEMA))
    replica.follow(changes.read_changes(spark), progress, every).awaitTermination()


def track_versions(
    spark: SparkSession,
    changes: Endpoint,
    output: str,
    progress: str,
    every: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> None:
    """Keep an audit trail of every version of every history document."""
    DocumentVersions(spark, output, buckets).follow(
        changes.read_changes(spark), progress, every
    ).awaitTermination()


def match_deliveries(
    spark: SparkSession,
    changes: Endpoint,
    events: Endpoint,
    output: str,
    progress: str,
    every: str | None = None,
) -> None:
    """Flag the stored documents whose search does not reach the event table within an hour."""
    streams = changes.read_changes(spark), events.read_stream(
        spark, schemas.EVENTS_SCHEMA
    )
    delivery.match_deliveries(*streams, output, progress, every).awaitTermination()


def query(spark: SparkSession, name: str, data: str, output: str | None = None) -> None:
    """Run a named query on a data directory, and write the result to a new Parquet directory or show its first rows."""
    if name not in (queries := discover_queries()):
        raise SystemExit(f"unknown query {name!r}; see list-queries")
    result = queries[name](spark, data)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=40)


def list_queries() -> str:
    """List the named queries with their descriptions."""
    return "\n".join(
        f"{name}: {query_fn.__doc__}" for name, query_fn in discover_queries().items()
    )


def _sql_table(
    spark: SparkSession, url: str, name: str, properties_file: Path | None
) -> SqlTable:
    return SqlTable(
        spark,
        url,
        name,
        json.loads(properties_file.read_text()) if properties_file else None,
    )


def _load_requests(
    spark: SparkSession, requests: Endpoint | None, user: str | None
) -> DataFrame:
    if (requests is None) == (user is None):
        raise SystemExit("give either --requests or --user")
    return (
        requests.read(spark, "userid string")
        if requests
        else create_local_dataframe(spark, [(user,)], "userid string")
    )


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)
