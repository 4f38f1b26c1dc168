"""History and account queries that read a directory of tables and write only to scratch storage."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, substring_index

from searchtrail.lake.layout import timeline_table, write_timeline
from searchtrail.session import run_concurrently
from searchtrail.sources import schemas
from searchtrail.sources.schemas import DOCUMENT_FIELDS
from searchtrail.sources.scratch import create_sandbox, scratch_folder
from searchtrail.sources.tables import read_lookup_tables, read_table, read_tables
from searchtrail.sources.versioned import VersionedTable
from searchtrail.sources.writers import Batch, write_new
from searchtrail.website import accounts, documents, erasure, takeout
from searchtrail.website.history import SearchHistory, request_outcomes

# Default timestamp for documents without one. It is fixed so that query results are deterministic.
RUN_TIME = datetime(2025, 1, 3, 3)
USER_BUCKETS = 32


def log_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the history documents for searches with at least one result."""
    history = SearchHistory(spark, scratch_folder(spark, "history"))
    history.add(
        documents.from_responses(read_table(spark, data_dir, "search_responses")),
        RUN_TIME,
    )
    return history.documents.read().select(
        col("_id").cast("long").alias("request_id"), *DOCUMENT_FIELDS
    )


def validate_search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every document in the dump and read the results back from the document and quarantine tables."""
    history = SearchHistory(spark, scratch_folder(spark, "history"))
    history.add(read_table(spark, data_dir, "search_history"), RUN_TIME)
    return history.read_with_rejected().select(
        "_id", "reject_reason", "createdat", "time_defaulted"
    )


def legacy_history_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the history embedded in legacy accounts and read back the resulting documents."""
    root = scratch_folder(spark, "legacy_history")
    history = SearchHistory(spark, f"{root}/history")
    account_table = accounts.account_table(spark, f"{root}/accounts")
    history.migrate_embedded(
        read_table(spark, data_dir, "accounts"), account_table, RUN_TIME
    )
    user_col, *entry_cols = DOCUMENT_FIELDS
    position = substring_index("_id", ":", -1).cast("int").alias("position")
    return history.read_with_rejected().select(
        user_col, position, *entry_cols, isnull("reject_reason").alias("valid")
    )


def remove_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the pending delete requests and return the remaining documents."""
    history = SearchHistory(spark, scratch_folder(spark, "history"))
    history.load_dump(read_table(spark, data_dir, "search_history"))
    history.remove(read_table(spark, data_dir, "delete_requests"))
    return history.documents.read().select("_id", *DOCUMENT_FIELDS)


def delete_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document each pending delete request would remove, or the reason it would have no effect."""
    return request_outcomes(
        *read_tables(spark, data_dir, "search_history", "delete_requests")
    )


def user_history_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every account's search history, formatted for the history page."""
    return documents.build_history_page(
        *read_tables(spark, data_dir, "search_history", "accounts")
    )


def user_data_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all searches of the users who requested erasure and read back the exported records."""
    root = scratch_folder(spark, "takeout")
    history = SearchHistory(spark, f"{root}/history", USER_BUCKETS)
    timeline_dir = f"{root}/timeline"
    run_concurrently(
        spark,
        partial(history.load_dump, read_table(spark, data_dir, "search_history")),
        partial(
            write_timeline,
            read_table(spark, data_dir, "search_log"),
            timeline_dir,
            USER_BUCKETS,
        ),
    )
    requests, accounts_df = read_tables(spark, data_dir, "erasure_requests", "accounts")
    records = takeout.user_records(
        erasure.requested_users(requests),
        history,
        timeline_table(spark, timeline_dir),
        accounts_df,
    )
    takeout.write_takeout(records, f"{root}/export")
    return takeout.read_takeout(spark, f"{root}/export")


def register_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pending signup's outcome. New accounts get no password, as the scratch copy serves no logins."""
    root = scratch_folder(spark, "registration")
    table = accounts.account_table(spark, f"{root}/accounts")
    table.append(read_table(spark, data_dir, "accounts").drop("searchhistory"))
    return accounts.register(
        read_table(spark, data_dir, "signups"), table, f"{root}/outcomes", batch_no=1
    )


def resolve_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up accounts by search log user id and by signup email, excluding passwords."""
    accounts_df, events, signups = read_tables(
        spark, data_dir, "accounts", "search_log", "signups"
    )
    by_id = accounts.lookup_accounts(accounts_df, "_id", events.select("userid"))
    by_email = accounts.lookup_accounts(accounts_df, "email", signups.select("email"))
    return by_id.select(lit("id").alias("key_kind"), "*").union(
        by_email.select(lit("email"), "*")
    )


def account_case_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with case-insensitive duplicate emails or usernames."""
    return accounts.find_case_conflicts(read_table(spark, data_dir, "accounts"))


def linked_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group signup attempts by shared emails and usernames, for investigating retries and abuse."""
    return accounts.group_linked_signups(read_table(spark, data_dir, "signups"))
