"""Item co-occurrence counts, computed as a distributed sparse matrix product.

A self-join of the memberships would shuffle one row per pair and group, which is quadratic in the group
size. Instead, each task aggregates its groups into one sparse count vector per item, and only those vectors
are shuffled and summed (the "stripes" method of Lin and Dyer, 2010).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, sort_array

from searchtrail.session import task_count

# Per-task limits: memberships aggregated per chunk, and vector entries buffered before emitting a batch.
_CHUNK_MEMBERSHIPS = 4_000_000
_BUFFERED_ENTRIES = 1_000_000


def collect_item_sets(
    memberships_df: DataFrame, group_cols: Sequence[str], item: str
) -> DataFrame:
    """Collect each group's distinct `items` in ascending order. Items are catalogue ids, which bounds the set size.

    Deduplication runs in a separate shuffle, so the task for a skewed group receives each item only once.
    """
    distinct_df = memberships_df.select(*group_cols, item).distinct()
    return distinct_df.groupBy(*group_cols).agg(
        sort_array(collect_list(item)).alias("items")
    )


def count_cooccurrences(sets_df: DataFrame, at_least: int) -> DataFrame:
    """Return item pairs (`a` < `b`) that co-occur in `at_least` or more sets, with the count in `shared`."""
    num_partitions = task_count(sets_df.sparkSession)
    return (
        sets_df.filter(F.size("items") > 1)
        .select("items")
        .mapInArrow(
            _compute_partial_vectors,
            "item long, partners array<long>, counts array<int>",
        )
        .repartition(num_partitions, "item")
        .sortWithinPartitions("item")
        .mapInArrow(
            partial(_merge_partial_vectors, at_least=at_least),
            "a long, b long, shared long",
        )
    )


def concatenated_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the half-open ranges [start, end)."""
    lengths = ends - starts
    return np.arange(lengths.sum()) + np.repeat(ends - np.cumsum(lengths), lengths)


def _chunk_by_size(elements: Iterator, size, target_size: int) -> Iterator[list]:
    chunk, chunk_size = [], 0
    for element in elements:
        chunk.append(element)
        chunk_size += size(element)
        if chunk_size >= target_size:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def _compute_partial_vectors(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    columns = (batch["items"] for batch in batches)
    for item_sets in _chunk_by_size(
        columns, lambda column: len(column.values), _CHUNK_MEMBERSHIPS
    ):
        vectors = _count_item_pairs(pa.concat_arrays(item_sets))
        for chunk in _chunk_by_size(
            vectors, lambda vector: len(vector[1]), _BUFFERED_ENTRIES
        ):
            yield pa.record_batch(
                [pa.array(column) for column in zip(*chunk)],
                ["item", "partners", "counts"],
            )


def _count_item_pairs(item_sets: pa.ListArray) -> Iterator[tuple]:
    """Yield each item with the higher-id items it co-occurs with and their co-occurrence counts."""
    items, item_indices = np.unique(item_sets.flatten().to_numpy(), return_inverse=True)
    set_sizes = item_sets.value_lengths().to_numpy()
    set_ends = np.repeat(np.cumsum(set_sizes), set_sizes)
    positions_by_item = np.split(
        np.argsort(item_indices, kind="stable"),
        np.cumsum(np.bincount(item_indices))[:-1],
    )
    for item, positions in zip(items, positions_by_item):
        partner_indices, counts = np.unique(
            item_indices[concatenated_ranges(positions + 1, set_ends[positions])],
            return_counts=True,
        )
        if len(partner_indices):
            yield item, items[partner_indices], counts.astype(np.int32)


def _merge_partial_vectors(
    batches: Iterator[pa.RecordBatch], at_least: int
) -> Iterator[pa.RecordBatch]:
    vectors = (
        vector
        for batch in batches
        for vector in zip(*(column.to_numpy(zero_copy_only=False) for column in batch))
    )
    totals = (
        _sum_item_vectors(item, partial_vectors, at_least)
        for item, partial_vectors in groupby(vectors, itemgetter(0))
    )
    for chunk in _chunk_by_size(
        totals, lambda total: total.shape[1], _BUFFERED_ENTRIES
    ):
        yield pa.record_batch(list(np.hstack(chunk)), ["a", "b", "shared"])


def _sum_item_vectors(item: int, vectors: Iterator[tuple], at_least: int) -> np.ndarray:
    partners = counts = np.empty(0, np.int64)
    for chunk in _chunk_by_size(
        vectors, lambda vector: len(vector[1]), _BUFFERED_ENTRIES
    ):
        _, chunk_partners, chunk_counts = zip(*chunk)
        partners, partner_indices = np.unique(
            np.concatenate([partners, *chunk_partners]), return_inverse=True
        )
        counts = np.bincount(
            partner_indices, np.concatenate([counts, *chunk_counts])
        ).astype(np.int64)
    return np.stack([np.full(len(partners), item), partners, counts])[
        :, counts >= at_least
    ]
