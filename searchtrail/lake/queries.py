"""Queries that run the lake maintenance jobs on scratch copies of the input tables."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, regexp_extract, to_date

from searchtrail.lake import layout, migration, purge, repair, retention
from searchtrail.sources import folders, schemas
from searchtrail.sources.folder_table import FolderTable
from searchtrail.sources.scratch import create_sandbox, scratch_folder
from searchtrail.sources.tables import read_table, read_tables
from searchtrail.sources.versioned import VersionedTable, by_month
from searchtrail.sources.writers import Batch
from searchtrail.streaming.replay import split_at

logger = logging.getLogger(__name__)

# The last run sees all searches, regardless of ingestion time.
EXPIRY_TIMES = (
    datetime(2024, 11, 1, 3),
    datetime(2024, 12, 1, 3),
    datetime(2025, 1, 3, 3),
)


def lake_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, duplicate and unmatched searches in the CSV lake per event date."""
    return repair.reconcile(*read_tables(spark, data_dir, "search_log", "lake_rows"))


def lake_backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the lake from the event table and return the merged rows."""
    root = scratch_folder(spark, "backfill")
    lake = repair.TypedLake(spark, f"{root}/lake")
    lake.load(read_table(spark, data_dir, "lake_rows"))
    lake.backfill(read_table(spark, data_dir, "search_log"), f"{root}/quarantine")
    return lake.table.read()


def lake_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a lake with one file per ingest date, compact it, and return its daily metrics."""
    table = VersionedTable(
        spark,
        scratch_folder(spark, "lake"),
        schemas.EVENTS_SCHEMA,
        by_month("createdat"),
    )
    daily_loads = read_table(spark, data_dir, "search_log").withColumn(
        "ingest_date", to_date("cassandra_timestamp")
    )
    table.commit(table.stage(daily_loads, split_by=["ingest_date"]))
    for result in layout.compact(table):
        logger.info("%s: %d files before, %d after", *result)

    partition_month = regexp_extract(
        "_metadata.file_path", r".*/event_month=([^/]+)/", 1
    )
    return (
        table.read()
        .groupBy(
            to_date("createdat").alias("event_date"),
            partition_month.alias("event_month"),
        )
        .agg(
            count("*").alias("searches"),
            count_distinct("userid").alias("users"),
            count_distinct("keyword").alias("keywords"),
            F.min("cassandra_timestamp").alias("first_ingest"),
            F.max("cassandra_timestamp").alias("last_ingest"),
        )
    )


def user_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the timeline table and read back each user's searches, numbered newest first."""
    folder = scratch_folder(spark, "timeline")
    layout.write_timeline(read_table(spark, data_dir, "search_log"), folder)
    return layout.timeline_table(spark, folder).read()
