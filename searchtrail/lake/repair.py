"""Reconcile the lake against the event table and backfill the differences."""

from __future__ import annotations

import operator
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    to_date,
    when,
    xxhash64,
)

from searchtrail.lake.migration import with_typed_times
from searchtrail.operators.lookup import lookup
from searchtrail.session import run_concurrently
from searchtrail.sources.schemas import EVENTS_SCHEMA, EVENT_COLUMNS, EVENT_KEY
from searchtrail.sources.scratch import materialize
from searchtrail.sources.versioned import VersionedTable, by_date
from searchtrail.sources.writers import Batch, replace_folder

_UNMATCHED = "unmatched"


def reconcile(events: DataFrame, lake_rows: DataFrame) -> DataFrame:
    """Count stored and exported searches per event date, and the lake's matched, missing, duplicate and unmatched rows.

    Both sides are unioned and counted by key, which avoids a join and pre-aggregates duplicates before the shuffle.
    """
    stored = events.select(*EVENT_KEY, lit(1).alias("stored"), lit(0).alias("exported"))
    exported = with_typed_times(lake_rows).select(*EVENT_KEY, lit(0), lit(1))
    in_event_table = col("stored") > 0
    exported_count = col("exported")
    matched_count = least("stored", exported_count)
    return (
        stored.union(exported)
        .groupBy(*EVENT_KEY)
        .agg(F.sum("stored").alias("stored"), F.sum("exported").alias("exported"))
        .groupBy(to_date("createdat").alias("event_date"))
        .agg(
            F.sum("stored").alias("stored_rows"),
            F.sum(exported_count).alias("exported_rows"),
            F.sum(matched_count).alias("matched_rows"),
            F.sum(col("stored") - matched_count).alias("missing_rows"),
            F.sum(
                when(in_event_table, exported_count - matched_count).otherwise(0)
            ).alias("doubled_rows"),
            F.sum(when(in_event_table, 0).otherwise(exported_count)).alias(
                "stray_rows"
            ),
        )
    )


class TypedLake:
    """A lake table partitioned by event date. `action` records each row's merge action: kept, inserted or repaired."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = VersionedTable(
            spark, folder, f"{EVENTS_SCHEMA}, action string", by_date("createdat")
        )

    def load(self, lake_rows: DataFrame) -> None:
        self.table.replace(
            with_typed_times(lake_rows).select(
                *EVENT_COLUMNS, lit("kept").alias("action")
            )
        )

    def backfill(self, events: DataFrame, quarantine_dir: str) -> list[str]:
        """Sync the lake to match the event table exactly, and return the dates that were rewritten.

        Unmatched lake rows are quarantined before the lake is updated. The update is a single commit,
        so an interrupted merge is safe to rerun.
        """
        has_null_keys_by_date = self._differing_dates(events)
        if not has_null_keys_by_date:
            return []
        spark = events.sparkSession
        dates = sorted(has_null_keys_by_date)
        events = events.filter(self.table.partition_of_row.isin(dates))
        lake_rows = self.table.read(dates)
        quarantine_path = (
            f"{quarantine_dir}/{Batch('merge', self.table.version + 1).folder}"
        )
        staging_table = _MergeStagingTable(
            spark, self.table.path, self.table.schema, self.table.partitioning
        )
        date_has_null_keys = self.table.partition_of_row.isin(
            [date for date in dates if has_null_keys_by_date[date]]
        )
        staged, null_keys = run_concurrently(
            spark,
            partial(staging_table.stage, _classify_merge_actions(events, lake_rows)),
            partial(
                materialize,
                events.filter(date_has_null_keys & _has_null_key())
                .select(*EVENT_KEY)
                .distinct(),
            ),
        )
        unmatched = staging_table.read_staged(
            {_UNMATCHED: staged.pop(_UNMATCHED)} if _UNMATCHED in staged else {}
        )
        replace_folder(
            _find_unmatched_rows(lake_rows, unmatched, null_keys), quarantine_path
        )
        self.table.commit(staged, replaces=dates)
        return dates

    def _differing_dates(self, events: DataFrame) -> dict[str, bool]:
        """Map each date with a checksum mismatch to whether any of its events has a null key column.

        Checksums only need a scan of each side, so rows from matching dates are never shuffled.
        """
        row_hash = _row_hash(*EVENT_COLUMNS).cast("decimal(20,0)")
        date = self.table.partition_of_row.alias("date")
        event_hashes = events.select(
            date, row_hash.alias("hash"), _has_null_key().alias("nulls")
        )
        signed_hashes = event_hashes.union(
            self.table.read().select(date, -row_hash, lit(False))
        )
        checksum_diffs = signed_hashes.groupBy("date").agg(
            F.sum("hash").alias("balance"), bool_or("nulls").alias("nulls")
        )
        return dict(
            checksum_diffs.filter(col("balance") != 0).select("date", "nulls").collect()
        )


class _MergeStagingTable(VersionedTable):
    """A merge staging table that routes rows with a null action to a separate partition, which is not committed."""

    @property
    def partition_of_row(self) -> Column:
        return when(isnull("action"), _UNMATCHED).otherwise(super().partition_of_row)


def _has_null_key() -> Column:
    return reduce(operator.or_, map(isnull, EVENT_KEY))


def _row_hash(*columns: str) -> Column:
    """Hash the columns with their null flags, since xxhash64 skips nulls and (a, null) would collide with (null, a)."""
    return xxhash64(*columns, *map(isnull, columns))


def _classify_merge_actions(events: DataFrame, lake_rows: DataFrame) -> DataFrame:
    """Label each event with the merge action needed to sync the lake rows that share its key.

    The full outer join also returns one row with a null action for each lake key that matches no event.
    """
    value_hash = _row_hash("keyword", "searchtype")
    action = col("action")
    lake_by_key = lake_rows.groupBy(*EVENT_KEY).agg(
        count("*").alias("copies"),
        F.min(value_hash).alias("held_values"),
        bool_or(action == "inserted").alias("was_inserted"),
        bool_or(action == "repaired").alias("was_repaired"),
    )
    new_action = (
        when(
            (col("copies") > 1)
            | (col("held_values") != value_hash)
            | col("was_repaired"),
            "repaired",
        )
        .when(col("copies").isNull() | col("was_inserted"), "inserted")
        .otherwise("kept")
    )
    in_event_table = isnotnull("search.userid") | isnull("copies")
    joined = events.alias("search").join(lake_by_key, list(EVENT_KEY), "full")
    return joined.select(
        *EVENT_COLUMNS, when(in_event_table, new_action).alias("action")
    )


def _find_unmatched_rows(
    lake_rows: DataFrame, unmatched: DataFrame, null_keys: DataFrame
) -> DataFrame:
    """Return the lake rows whose key matches no event.

    A key containing a null appears in `unmatched` even if an event has the same key, so `null_keys` are excluded.
    """
    key = struct(*EVENT_KEY).alias("key")
    unmatched_keys = unmatched.select(key).join(
        null_keys.select(key), "key", "left_anti"
    )
    return lookup(
        lake_rows.select(*EVENT_COLUMNS, key), unmatched_keys, ["key"], "left_semi"
    ).drop("key")
