"""Retention policy for the event table: expired searches are rolled up into daily counts without user IDs."""

from __future__ import annotations

from datetime import date, timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, to_date, zeroifnull

from searchtrail.sources import folders, schemas
from searchtrail.sources.folder_table import FILE_COLUMN, FolderTable
from searchtrail.sources.writers import write_new

RETENTION_DAYS = 30
_GRAIN = ("event_date", "searchtype", "keyword")
_ARCHIVE_SCHEMA = "event_date date, searchtype string, keyword string, archived bigint"


def expire_searches(
    spark: SparkSession,
    events_dir: str,
    archive_dir: str,
    run_date: date,
    retention_days: int = RETENTION_DAYS,
) -> int:
    """Replace searches more than `retention_days` old at `run_date` with archived counts; return the number expired.

    Each run appends a folder of counts, so late-arriving searches can add to an already archived day. The counts
    are committed in the same step that deletes the searches. Fully expired files are dropped without a rewrite.
    """
    table = FolderTable(spark, events_dir, schemas.EVENTS_SCHEMA)
    is_expired = to_date("createdat") < lit(run_date - timedelta(retention_days))
    expired_counts = dict(
        table.read().filter(is_expired).groupBy(FILE_COLUMN).count().collect()
    )
    if expired_counts:
        events = table.read(expired_counts)
        run_partition = f"run={run_date}-{uuid4().hex[:8]}"
        write_new(
            _daily_counts(events.filter(is_expired), "archived"),
            staging_dir := f"{archive_dir}/_staged/{run_partition}",
        )
        table.keep_only(
            events.filter(~is_expired),
            expired_counts,
            along_with={staging_dir: f"{archive_dir}/{run_partition}"},
        )
    return sum(expired_counts.values())


def daily_totals(spark: SparkSession, events_dir: str, archive_dir: str) -> DataFrame:
    """Return the `archived` and `live` search counts per day, search type and keyword."""
    live_counts = _daily_counts(
        folders.read_parquet(spark, events_dir, schemas.EVENTS_SCHEMA), "live"
    )
    all_counts = folders.read_parquet(spark, archive_dir, _ARCHIVE_SCHEMA).unionByName(
        live_counts, allowMissingColumns=True
    )
    return all_counts.groupBy(*_GRAIN).agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in ("archived", "live"))
    )


def _daily_counts(events: DataFrame, name: str) -> DataFrame:
    return (
        events.withColumn("event_date", to_date("createdat"))
        .groupBy(*_GRAIN)
        .agg(count("*").alias(name))
    )
