"""User data export: give a user a complete copy of their stored search data."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, isnull, lit, posexplode, sha2

from searchtrail.operators.lookup import lookup
from searchtrail.operators.merge import read_matching
from searchtrail.operators.ordered import with_row_numbers
from searchtrail.session import task_count
from searchtrail.sources import schemas
from searchtrail.sources.endpoints import conform_to_schema
from searchtrail.sources.scratch import materialize
from searchtrail.sources.versioned import VersionedTable
from searchtrail.sources.writers import FileFormat, write_new
from searchtrail.website.history import SearchHistory

RECORDS_PER_FILE = 1_000_000
_RECORDS_SCHEMA = f"""
    userid string, source string, position bigint, document_id string, {schemas.HISTORY_ENTRY_SCHEMA},
    cassandra_timestamp timestamp_ntz"""
_JSON_FORMAT = FileFormat(
    "json", {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
)


def user_records(
    users: DataFrame,
    history: SearchHistory,
    timeline: VersionedTable,
    accounts: DataFrame,
) -> DataFrame:
    """Return each user's events, history documents and legacy entries, with their `position` within each `source`.

    Events and documents are numbered newest first, and legacy entries in array order. Only these users'
    buckets are scanned, and passwords are never read.
    """
    documents = materialize(
        history.of_users(users).withColumnRenamed("_id", "document_id")
    )
    age = lit("9999-12-31").cast("timestamp_ntz") - col("createdat")
    newest_first = [isnull("createdat"), age.cast("decimal(18,6)"), "document_id"]
    legacy_history = lookup(
        accounts.select(col("_id").alias("userid"), "searchhistory"),
        users,
        ["userid"],
        "left_semi",
    )
    legacy_entries = legacy_history.select("userid", posexplode("searchhistory"))
    records_by_source = {
        "event": read_matching(timeline, users),
        "history": with_row_numbers(documents, ["userid"], newest_first, "position"),
        "legacy": legacy_entries.select(
            "userid", (col("pos") + 1).alias("position"), "col.*"
        ),
    }
    source_dfs = (
        df.withColumn("source", lit(source)) for source, df in records_by_source.items()
    )
    return conform_to_schema(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), source_dfs),
        _RECORDS_SCHEMA,
    )


def write_takeout(records: DataFrame, export_dir: str) -> int:
    """Write the records to a new directory as JSON Lines partitioned by user, and return the record count.

    Partitions are named `recipient=<SHA-256 of the id>`, so any user id yields a path that is safe on any file system.
    """
    with_recipient = records.withColumn("recipient", sha2("userid", 256))
    repartitioned = with_recipient.repartition(
        task_count(records.sparkSession),
        "recipient",
        floor(col("position") / RECORDS_PER_FILE),
    )
    return write_new(repartitioned, export_dir, ["recipient"], _JSON_FORMAT)


def read_takeout(spark: SparkSession, export_dir: str) -> DataFrame:
    return (
        spark.read.schema(_RECORDS_SCHEMA)
        .options(**_JSON_FORMAT.options, recursiveFileLookup=True)
        .json(export_dir)
    )
