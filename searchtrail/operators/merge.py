"""Key-based merge operations on a versioned table that read and write only the affected partitions.

Keys are unique and use null-safe equality. A key always maps to the same partition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from searchtrail.operators.lookup import lookup
from searchtrail.session import fits_broadcast
from searchtrail.sources import folders
from searchtrail.sources.scratch import cached
from searchtrail.sources.versioned import VersionedTable
from searchtrail.sources.writers import Batch

# Compact a partition when its pending changes reach this fraction of its base size, or span this many batches.
COMPACTION_RATIO = 0.1
COMPACTION_BATCHES = 100


class MergeOnRead:
    """A table that appends changes and merges them on read. `merge` reduces any subset of its rows to one per key.

    Even a small batch can affect every partition, so compacting on each write would rewrite the whole table.
    Instead, a partition is compacted only when its pending changes reach a compaction threshold.
    """

    def __init__(self, table: VersionedTable, merge: Callable[[DataFrame], DataFrame]):
        self.table = table
        self.merge = merge

    def read(self) -> DataFrame:
        uncompacted = {
            name
            for name in self.table.partitions
            if len(self.table.live_folders([name])) > 1
        }
        return self.table.read(set(self.table.partitions) - uncompacted).unionByName(
            self.merge(self.table.read(uncompacted))
        )

    def add(self, changes_df: DataFrame, batch: Batch) -> None:
        if partitions_to_compact := list(
            filter(
                self._is_worth_rewriting,
                self.table.append(self.merge(changes_df), batch),
            )
        ):
            self.table.replace(
                self.merge(self.table.read(partitions_to_compact)),
                partitions_to_compact,
            )

    def _is_worth_rewriting(self, name: str) -> bool:
        base_size, *delta_sizes = (
            folders.get_storage_usage(self.table.spark, folder).size
            for folder in self.table.live_folders([name])
        )
        return (
            sum(delta_sizes) >= COMPACTION_RATIO * base_size
            or len(delta_sizes) >= COMPACTION_BATCHES
        )


def read_matching(table: VersionedTable, keys: DataFrame) -> DataFrame:
    """Return rows matching `keys`, reading only their partitions. The key columns must determine the partition."""
    return lookup(
        table.read(table.partitions_of(keys)), keys, keys.columns, "left_semi"
    )


def upsert(
    table: VersionedTable,
    rows: DataFrame,
    keys: Sequence[str],
    batch: Batch | None = None,
) -> None:
    """Insert the rows, overwriting existing rows that have the same key."""
    with cached(rows):
        affected_partitions = table.partitions_of(rows)
        unchanged_df = _filter_by_keys(
            table.read(affected_partitions), rows, keys, "left_anti"
        )
        table.replace(unchanged_df.unionByName(rows), affected_partitions, batch)


def insert_new(
    table: VersionedTable,
    rows: DataFrame,
    keys: Sequence[str],
    batch: Batch | None = None,
) -> None:
    """Append the rows whose key is not yet in the table, without rewriting existing files."""
    if not table.partitions:
        table.append(rows, batch)
        return
    with cached(rows):
        existing_df = table.read(table.partitions_of(rows))
        if fits_broadcast(rows.select(*keys)):
            # For a small batch, prefilter the existing rows with a broadcast semi join to avoid shuffling them.
            existing_df = _filter_by_keys(existing_df, rows, keys, "left_semi")
        table.append(_filter_by_keys(rows, existing_df, keys, "left_anti"), batch)


def _filter_by_keys(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    other_keys_df = other_df.select(*(col(key).alias(f"_other_{key}") for key in keys))
    return rows.join(
        other_keys_df, [col(key).eqNullSafe(col(f"_other_{key}")) for key in keys], how
    )
