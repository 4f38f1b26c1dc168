"""Replicate the search history from the document store's change data capture (CDC) feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc_nulls_last, lit, when
from pyspark.sql.streaming import StreamingQuery

from searchtrail.operators.merge import MergeOnRead
from searchtrail.operators.ranking import top_k
from searchtrail.sources import schemas
from searchtrail.sources.versioned import DEFAULT_BUCKETS, VersionedTable, by_hash
from searchtrail.sources.writers import Batch
from searchtrail.streaming.runner import start_batches

_REPLICA_SCHEMA = f"{schemas.DOCUMENTS_SCHEMA}, last_change_id bigint, deleted boolean"
_DUMP_BATCH = Batch("dump", 1)


def effective_changes(changes: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert deletes and full-document writes to document states, passing through `extra_cols`."""
    is_delete = col("operationtype") == "delete"
    is_write = (
        col("operationtype").isin("insert", "update", "replace")
        & col("fulldocument").isNotNull()
    )
    return changes.filter(
        col("documentkey").isNotNull() & (is_delete | is_write)
    ).select(
        col("documentkey").alias("_id"),
        *(
            when(is_write, col("fulldocument")[name]).alias(name)
            for name in schemas.DOCUMENT_FIELDS
        ),
        col("change_id").alias("last_change_id"),
        is_delete.alias("deleted"),
        *extra_cols,
    )


def _get_latest_states(states: DataFrame) -> DataFrame:
    return top_k(states, ["_id"], [desc_nulls_last("last_change_id")], 1).drop(
        "position"
    )


class HistoryReplica:
    """A replica that keeps the highest `change_id` per document, tolerating duplicate and out-of-order changes.

    Deletes leave a tombstone with the key and change ID, so an older change cannot restore the document.
    """

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int = DEFAULT_BUCKETS
    ):
        self.table = VersionedTable(
            spark, folder, _REPLICA_SCHEMA, by_hash("_id", buckets)
        )
        self._states = MergeOnRead(self.table, _get_latest_states)

    def read(self) -> DataFrame:
        return self._states.read().filter(~col("deleted")).drop("deleted")

    def load_dump(self, documents: DataFrame) -> None:
        """Load the document store's initial snapshot, which is treated as older than any change."""
        cdc_defaults = {"last_change_id": lit(None).cast("long"), "deleted": lit(False)}
        if not self.table.has_applied(_DUMP_BATCH):
            self.table.append(documents.withColumns(cdc_defaults), _DUMP_BATCH)

    def follow(
        self, changes: DataFrame, progress: str, every: str | None = None
    ) -> StreamingQuery:
        return start_batches(
            effective_changes(changes), self._states.add, progress, every
        )
