"""Search history storage, with validated inserts and delete request processing."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from searchtrail.operators.lookup import lookup
from searchtrail.operators.merge import insert_new, read_matching
from searchtrail.operators.ordered import with_row_numbers
from searchtrail.session import run_concurrently
from searchtrail.sources import folders, schemas
from searchtrail.sources.scratch import materialize
from searchtrail.sources.versioned import DEFAULT_BUCKETS, VersionedTable, by_hash
from searchtrail.sources.writers import Batch, replace_folder
from searchtrail.website.documents import (
    from_embedded_history,
    with_default_time,
    with_reject_reason,
)

_DELETIONS = "delete_requests"
_ENTRY_KEY = ("userid", "id")


class SearchHistory:
    """A document table, a quarantine for rejected documents and a ledger of applied delete requests.

    Documents are hash-partitioned by user, so reading or updating one user's history touches a single bucket.
    `buckets` is fixed when the history is created; aim for a few hundred megabytes per bucket.
    """

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int = DEFAULT_BUCKETS
    ):
        self.spark = spark
        schema = f"{schemas.DOCUMENTS_SCHEMA}, time_defaulted boolean"
        self.documents = VersionedTable(
            spark, f"{folder}/documents", schema, by_hash("userid", buckets)
        )
        self.quarantine = VersionedTable(
            spark, f"{folder}/quarantine", f"{schema}, reject_reason string"
        )
        self._ledger = f"{folder}/applied_requests"

    def load_dump(self, documents: DataFrame) -> None:
        """Overwrite the document table with a dump of the document store, without validation."""
        self.documents.replace(documents)

    def add(
        self, documents: DataFrame, run_time: datetime, *, check_user: bool = True
    ) -> None:
        """Insert valid documents and quarantine invalid ones, skipping any `_id` already in the target table."""
        validated = with_reject_reason(
            with_default_time(documents, run_time), check_user=check_user
        )
        is_valid = col("reject_reason").isNull()
        run_concurrently(
            self.spark,
            partial(
                insert_new,
                self.documents,
                validated.filter(is_valid).drop("reject_reason"),
                ["_id"],
            ),
            partial(insert_new, self.quarantine, validated.filter(~is_valid), ["_id"]),
        )

    def read_with_rejected(self) -> DataFrame:
        return self.documents.read().unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )

    def of_users(self, users: DataFrame) -> DataFrame:
        """Return all documents for each `userid`, including quarantined ones."""
        stored, rejected = (
            read_matching(table, users) for table in (self.documents, self.quarantine)
        )
        return stored.unionByName(rejected, allowMissingColumns=True)

    def migrate_embedded(
        self, accounts: DataFrame, account_table: VersionedTable, run_time: datetime
    ) -> None:
        """Migrate legacy embedded history to documents before storing the accounts without it.

        User validation is skipped because each entry takes its user id from the parent account.
        """
        self.add(from_embedded_history(accounts), run_time, check_user=False)
        insert_new(account_table, accounts.drop("searchhistory"), ["_id"])

    def remove(self, requests: DataFrame) -> int:
        """Apply pending delete requests and return the number of documents deleted.

        Requests are written to the ledger first, but count as applied only once their batch is committed to
        the document table. A retry after an interruption therefore applies each request exactly once.
        """
        batch = Batch(_DELETIONS, (self.documents.last_batch(_DELETIONS) or 0) + 1)
        batch_dir = f"{self._ledger}/batch={batch.number}"
        ledger = folders.read_parquet(
            self.spark, self._ledger, "delete_id bigint, batch int"
        )
        applied = ledger.filter(col("batch") < batch.number)
        replace_folder(requests.join(applied, "delete_id", "left_anti"), batch_dir)
        pending = folders.read_parquet(
            self.spark, batch_dir, schemas.DELETE_REQUESTS_SCHEMA
        )

        candidates = self.documents.read(self.documents.partitions_of(pending))
        to_delete = materialize(
            _find_documents_to_delete(candidates, pending).select("userid", "_id")
        )
        counts_by_bucket = dict(
            to_delete.groupBy(self.documents.partition_of_row).count().collect()
        )
        self.documents.replace(
            self.documents.read(counts_by_bucket).join(to_delete, "_id", "left_anti"),
            counts_by_bucket,
            batch,
        )
        return sum(counts_by_bucket.values())


def _find_documents_to_delete(documents: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the n oldest documents for each user and content id with n delete requests."""
    request_counts = requests.groupBy(*_ENTRY_KEY).agg(count("*").alias("requests"))
    document_keys = documents.select(
        *_ENTRY_KEY, col("createdat").isNull().alias("undated"), "createdat", "_id"
    )
    matches = materialize(lookup(document_keys, request_counts, _ENTRY_KEY, "inner"))
    ranked_matches = with_row_numbers(
        matches, _ENTRY_KEY, ["undated", "createdat", "_id"], "age_rank"
    )
    return ranked_matches.filter(col("age_rank") <= col("requests")).select(
        *_ENTRY_KEY, "age_rank", "_id"
    )


def request_outcomes(documents: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each delete request's outcome without applying it. The earliest request matches the oldest document.

    The `outcome` is `removed` (with `removed_id`), `surplus` if earlier requests consumed all matches, or `no_match`.
    """
    to_delete = materialize(_find_documents_to_delete(documents, requests))
    matched_keys = to_delete.filter(col("age_rank") == 1).select(
        *_ENTRY_KEY, lit(True).alias("has_documents")
    )
    ranked_requests = with_row_numbers(
        requests, _ENTRY_KEY, ["requested_at", "delete_id"], "age_rank"
    )
    joined = materialize(
        ranked_requests.join(
            to_delete.withColumnRenamed("_id", "removed_id"),
            [*_ENTRY_KEY, "age_rank"],
            "left",
        )
    )
    outcome = when(col("removed_id").isNotNull(), "removed").when(
        col("has_documents"), "surplus"
    )
    return lookup(joined, matched_keys, _ENTRY_KEY).select(
        "delete_id",
        *_ENTRY_KEY,
        outcome.otherwise("no_match").alias("outcome"),
        "removed_id",
    )
