"""Propagate search history deletes to the event table, since the message stream does not."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, struct

from searchtrail.functions.times import parse_iso
from searchtrail.operators.lookup import Lookup, lookup
from searchtrail.session import fits_broadcast
from searchtrail.sources.csv_files import CSV
from searchtrail.sources.folder_table import FolderTable, StoredTable, open_table
from searchtrail.sources.schemas import EVENTS_SCHEMA, LAKE_FILE_SCHEMA, SEARCH_KEY
from searchtrail.sources.scratch import materialize

# Temporary join key column, named so that it does not collide with any table column.
PURGE_KEY = "_doomed"


def find_deleted_searches(documents: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the distinct (user, time, keyword) keys of all versions of documents whose latest change is a delete."""
    is_write = col("operationtype").isin("insert", "update", "replace", "delete")
    deleted = (
        changes.filter(is_write & col("documentkey").isNotNull())
        .groupBy(col("documentkey").alias("_id"))
        .agg(max_by(col("operationtype") == "delete", "change_id").alias("deleted"))
        .filter("deleted")
    )
    cdc_versions = changes.select(
        "documentkey", *(f"fulldocument.{name}" for name in SEARCH_KEY)
    )
    versions = documents.select("_id", *SEARCH_KEY).union(cdc_versions).dropna()
    return (
        lookup(versions, deleted.select("_id"), ["_id"], "left_semi")
        .select(*SEARCH_KEY)
        .distinct()
    )


def purge_deleted(path: str, documents: DataFrame, changes: DataFrame) -> int:
    """Purge deleted searches and their resent duplicates from the event table or a lake.

    Return the number of rows removed. The rows remain in the table's superseded folders until those are expired.
    """
    table = open_table(changes.sparkSession, path, EVENTS_SCHEMA)
    createdat = col("createdat")
    if isinstance(table, FolderTable) and table.file_format == CSV:
        table = FolderTable(table.spark, path, LAKE_FILE_SCHEMA)
        createdat = parse_iso(createdat).alias("createdat")
    purge_keys = materialize(
        find_deleted_searches(documents, changes).select(
            struct(*SEARCH_KEY).alias("key")
        )
    )
    return remove_rows(table, struct("userid", createdat, "keyword"), purge_keys)


def remove_rows(
    table: StoredTable,
    key: Column,
    purge_keys: DataFrame,
    match_counts: Mapping[str, int] | None = None,
    join: Lookup = lookup,
) -> int:
    """Delete the rows whose `key` is in `purge_keys` and return the number deleted.

    Only files or partitions with matching rows are rewritten, in one atomic step.
    A caller that has already scanned the table can pass `match_counts` per file or partition, along with the `join`
    it used on `PURGE_KEY`. The table is then read only for the rewrite.
    """
    keys = purge_keys.select("key").toDF(PURGE_KEY)

    def filter_by_keys(df: DataFrame, how: str) -> DataFrame:
        return join(df, keys, [PURGE_KEY], how).drop(PURGE_KEY)

    if match_counts is None:
        match_counts = dict(
            filter_by_keys(get_key_locations(table, key), "left_semi")
            .groupBy("place")
            .count()
            .collect()
        )
    if match_counts:
        rewrite = (
            table.keep_only
            if isinstance(table, FolderTable) and fits_broadcast(keys)
            else table.replace
        )
        rewrite(
            filter_by_keys(
                table.read(match_counts).withColumn(PURGE_KEY, key), "left_anti"
            ),
            match_counts,
        )
    return sum(match_counts.values())


def get_key_locations(table: StoredTable, key: Column) -> DataFrame:
    """Return each row's file or partition as `place` and its key as `PURGE_KEY`."""
    return table.read().select(
        table.partition_of_row.alias("place"), key.alias(PURGE_KEY)
    )
