"""An audit trail of all history document versions, maintained from the CDC feed."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc_nulls_last, isnull, lit, struct
from pyspark.sql.streaming import StreamingQuery

from searchtrail.operators.lookup import lookup
from searchtrail.operators.merge import MergeOnRead, read_matching
from searchtrail.operators.ordered import (
    min_before,
    sum_before,
    with_running_aggregates,
    with_slices,
)
from searchtrail.operators.ranking import top_k
from searchtrail.sources import folders, schemas
from searchtrail.sources.scratch import cached, materialize
from searchtrail.sources.versioned import DEFAULT_BUCKETS, VersionedTable, by_hash
from searchtrail.sources.writers import Batch, append_batch
from searchtrail.streaming.replica import effective_changes
from searchtrail.streaming.runner import start_batches

logger = logging.getLogger(__name__)

_VERSIONS_SCHEMA = f"""
    change_id bigint, documentkey string, version int, operationtype string, valid_from timestamp_ntz,
    valid_to timestamp_ntz, userid string, {schemas.HISTORY_ENTRY_SCHEMA}, revision int"""
_STATE_TO_VERSION_COLUMNS = {
    "last_change_id": "change_id",
    "_id": "documentkey",
    "clustertime": "valid_from",
}


class DocumentVersions:
    """An SCD Type 2 table with one row per delete or full-document write, versioned in `change_id` order.

    Changes may arrive out of order or more than once. Each batch reads the buckets of its documents and
    appends only new rows and corrections caused by late-arriving changes. Events without an operation type
    cannot be applied, so they are logged and quarantined next to the table.
    """

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int = DEFAULT_BUCKETS
    ):
        self.table = VersionedTable(
            spark,
            f"{folder}/versions",
            _VERSIONS_SCHEMA,
            by_hash("documentkey", buckets),
        )
        self._current = MergeOnRead(self.table, _get_latest_revisions)
        self._unreadable = f"{folder}/unreadable"

    def read(self) -> DataFrame:
        return self._current.read().drop("revision")

    def read_unreadable(self) -> DataFrame:
        return folders.read_parquet(
            self.table.spark, self._unreadable, schemas.CHANGES_SCHEMA
        )

    def follow(
        self,
        changes: DataFrame,
        checkpoint_dir: str,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        return start_batches(changes, self._apply, checkpoint_dir, trigger_interval)

    def _apply(self, changes: DataFrame, batch: Batch) -> None:
        if self.table.has_applied(batch):
            return
        with cached(changes):
            if not (
                invalid_changes := changes.filter(isnull("operationtype"))
            ).isEmpty():
                invalid_count = append_batch(
                    invalid_changes, self._unreadable, batch.folder
                )
                logger.warning(
                    "%d change events have no operationType; see %s",
                    invalid_count,
                    self._unreadable,
                )
            states = effective_changes(changes, "operationtype", "clustertime").drop(
                "deleted"
            )
            incoming = states.withColumnsRenamed(_STATE_TO_VERSION_COLUMNS)
            existing = read_matching(
                self.table, incoming.select("documentkey").distinct()
            )
            versions = materialize(
                _get_latest_revisions(
                    existing.unionByName(incoming, allowMissingColumns=True)
                )
            )
        self._current.add(
            _get_corrected_versions(versions).withColumn(
                "revision", lit(self.table.version + 1)
            ),
            batch,
        )


def _get_latest_revisions(versions: DataFrame) -> DataFrame:
    return top_k(
        versions, ["documentkey", "change_id"], [desc_nulls_last("revision")], 1
    ).drop("position")


def _get_corrected_versions(versions: DataFrame) -> DataFrame:
    """Given all versions of each document, recompute `version` and `valid_to` and return the rows that changed."""
    key_cols = ["documentkey"]
    order_cols = ["change_id"]
    aggregates = {
        "later": sum_before(lit(1)),
        "next": min_before(struct("change_id", "valid_from")),
    }
    with_counts = lookup(
        versions, versions.groupBy(key_cols).count(), key_cols, "inner"
    )
    version_number = (col("count") - col("later")).cast("int")
    valid_to = col("next.valid_from")
    return (
        with_running_aggregates(
            with_slices(with_counts, key_cols, order_cols),
            key_cols,
            order_cols,
            descending=True,
            **aggregates,
        )
        .filter(
            ~(
                version_number.eqNullSafe(col("version"))
                & valid_to.eqNullSafe(col("valid_to"))
            )
        )
        .withColumns({"version": version_number, "valid_to": valid_to})
        .select(versions.columns)
    )
