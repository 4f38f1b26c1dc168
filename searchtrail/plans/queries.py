"""End-to-end batch jobs that read tables from a data directory and write only to scratch storage."""

from __future__ import annotations

import logging
from datetime import date, datetime
from functools import partial, reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchtrail.functions.times import time_literal
from searchtrail.plans.editions import ReportVersions, export_by_month
from searchtrail.plans.summaries import MonthlySummary, UserHistory
from searchtrail.session import (
    run_concurrently,
    is_single_machine,
    create_local_dataframe,
    task_count,
)
from searchtrail.sources import folders, schemas
from searchtrail.sources.scratch import scratch_folder
from searchtrail.sources.tables import read_lookup_tables, read_table, read_tables
from searchtrail.sources.writers import write_new
from searchtrail.streaming.replay import ReplayFeed, split_at

logger = logging.getLogger(__name__)

WAREHOUSE_URL_SETTING = "spark.searchtrail.warehouse.url"

# Three nightly runs a month apart, then two runs with no cutoff.
EXPORT_TIMES = (
    datetime(2024, 10, 1, 3),
    datetime(2024, 11, 1, 3),
    datetime(2024, 12, 1, 3),
    None,
    None,
)
SNAPSHOT_DATE = date(2025, 1, 3)
REFRESH_TIMES = (datetime(2024, 10, 1), datetime(2024, 11, 1), datetime(2024, 12, 1))
RECOVERY_MONTHS = ("2024-08", "2024-09", "2024-10", "2024-11", "2024-12", "2025-01")

_EXPORTED_CSV_SCHEMA = "userid string, createdat string, cassandra_timestamp timestamp_ntz, keyword string, searchtype string"


def report_refresh_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert four batches of ingested searches into the per-user monthly summary and return it."""
    summary = MonthlySummary(spark, scratch_folder(spark, "summary"))
    batches = split_at(
        read_table(spark, data_dir, "search_log"), "cassandra_timestamp", REFRESH_TIMES
    )
    for batch_no, events in enumerate(batches, start=1):
        summary.apply(events, batch_no)
    return summary.read()


def user_map_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of subscription type and location from the monthly user snapshots."""
    history = UserHistory(spark, scratch_folder(spark, "user_history"))
    history.merge_all(read_table(spark, data_dir, "user_map"))
    return history.read()
