"""Summary and history tables that are updated incrementally, one batch at a time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    count,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from searchtrail.functions.times import day_bit, parse_month
from searchtrail.labels import USER_MONTH, monthly_labels, with_report_month
from searchtrail.operators.lookup import lookup
from searchtrail.operators.ranking import max_by_count
from searchtrail.sources.versioned import Partitioning, VersionedTable
from searchtrail.sources.writers import Batch

_BY_REPORT_MONTH = Partitioning("month", "report_month")
_KEYWORD_COUNTS_SCHEMA = "report_month string, userid string, keyword string, searches bigint, day_bits int, batch_no int"
_SUMMARY_SCHEMA = """
    report_month string, userid string, searches bigint, active_days bigint, top_keyword string,
    first_batch int, last_batch int"""

_CURRENT_PARTITION = "current"
_USER_STATE_COLUMNS = ("subscription_type", "location")
_USER_HISTORY_SCHEMA = """
    userid string, version int, subscription_type string, location string, valid_from string, valid_to string"""


class MonthlySummary:
    """Search count, active days and top keyword per user and month.

    The top keyword cannot be updated from the summary alone, so each batch's keyword counts are stored
    in a separate table. Events from earlier batches are never reread.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._tallies = VersionedTable(
            spark, f"{path}/tallies", _KEYWORD_COUNTS_SCHEMA, _BY_REPORT_MONTH
        )
        self._summary = VersionedTable(
            spark, f"{path}/summary", _SUMMARY_SCHEMA, _BY_REPORT_MONTH
        )

    def read(self) -> DataFrame:
        return self._summary.read()

    def apply(self, events: DataFrame, batch_no: int) -> None:
        """Upsert the user-months affected by the batch. Batch numbers start at 1; replayed batches are skipped."""
        batch = Batch("events", batch_no)
        if self._summary.has_applied(batch):
            return
        if batch_no != (expected := (self._summary.last_batch(batch.writer) or 0) + 1):
            raise ValueError(
                f"batch {expected} has to be applied before batch {batch_no}"
            )

        keyword_counts = (
            with_report_month(events)
            .groupBy(*USER_MONTH, "keyword")
            .agg(
                count("*").alias("searches"),
                bit_or(day_bit("createdat")).alias("day_bits"),
            )
            .withColumn("batch_no", lit(batch_no))
        )
        months = self._tallies.append(keyword_counts, batch)
        stored_counts = self._tallies.read(months)
        affected_keys = (
            stored_counts.filter(col("batch_no") == batch_no)
            .select(*USER_MONTH)
            .distinct()
        )
        unchanged_df = self._summary.read(months).join(
            affected_keys, list(USER_MONTH), "left_anti"
        )
        updated_df = _summarize(
            lookup(stored_counts, affected_keys, USER_MONTH, "left_semi")
        )
        self._summary.replace(unchanged_df.unionByName(updated_df), months, batch)


def _summarize(keyword_counts: DataFrame) -> DataFrame:
    searches_with_keyword = when(col("keyword").isNotNull(), col("searches"))
    return (
        keyword_counts.groupBy(*USER_MONTH, "keyword")
        .agg(
            F.sum("searches").alias("searches"),
            bit_or("day_bits").alias("day_bits"),
            F.min("batch_no").alias("first_batch"),
            F.max("batch_no").alias("last_batch"),
        )
        .groupBy(*USER_MONTH)
        .agg(
            F.sum("searches").alias("searches"),
            bit_count(bit_or("day_bits")).cast("long").alias("active_days"),
            max_by_count(searches_with_keyword, "keyword")["keyword"].alias(
                "top_keyword"
            ),
            F.min("first_batch").alias("first_batch"),
            F.max("last_batch").alias("last_batch"),
        )
    )


class UserHistory:
    """SCD Type 2 history of each user's subscription type and location, with one row per validity period.

    Current rows are stored in their own partition, so a merge never rewrites closed rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        partitioning = Partitioning(
            "until", f"coalesce(valid_to, '{_CURRENT_PARTITION}')"
        )
        self._table = VersionedTable(spark, path, _USER_HISTORY_SCHEMA, partitioning)

    def read(self) -> DataFrame:
        return self._table.read().withColumn("is_current", col("valid_to").isNull())

    def merge_all(self, user_map: DataFrame) -> None:
        for (month,) in sorted(user_map.select("snapshot_month").distinct().collect()):
            self.merge(user_map, month)

    def merge(self, user_map: DataFrame, snapshot_month: str) -> None:
        """Close the rows of changed or removed users and insert new versions. Older snapshots are skipped."""
        year, month = parse_month(snapshot_month)
        batch = Batch("user_map", year * 100 + month)
        if self._table.has_applied(batch):
            return

        snapshot = monthly_labels(
            user_map.filter(col("snapshot_month") == snapshot_month),
            "userid",
            *_USER_STATE_COLUMNS,
        )
        current_row = when(
            col("valid_to").isNull(),
            struct("valid_from", struct(*_USER_STATE_COLUMNS).alias("state")),
        )
        existing_users = (
            self._table.read()
            .groupBy("userid")
            .agg(F.max("version").alias("last"), F.max(current_row).alias("open"))
        )
        users = existing_users.join(
            snapshot.select("userid", struct(*_USER_STATE_COLUMNS).alias("listed")),
            "userid",
            "full",
        )

        effective_month = lit(snapshot_month)
        null_month = lit(None).cast("string")
        has_changed = ~col("open.state").eqNullSafe(col("listed"))
        existing_period = _validity_period(
            col("last"),
            col("open.state"),
            col("open.valid_from"),
            when(has_changed, effective_month),
        )
        new_period = _validity_period(
            zeroifnull("last") + 1,
            when(has_changed, col("listed")),
            effective_month,
            null_month,
        )
        merged_df = (
            users.select("userid", inline(array(existing_period, new_period)))
            .filter(col("state").isNotNull())
            .select("userid", "version", "state.*", "valid_from", "valid_to")
        )
        self._table.replace(merged_df, [_CURRENT_PARTITION], batch)


def _validity_period(
    version: Column, state: Column, valid_from: Column, valid_to: Column
) -> Column:
    return struct(
        version.alias("version"),
        state.alias("state"),
        valid_from.alias("valid_from"),
        valid_to.alias("valid_to"),
    )
