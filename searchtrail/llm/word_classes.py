"""Distributed exchange clustering of a full vocabulary (Uszkoreit and Brants 2008).

A word's id is `rank * shards + shard`, and its bigram counts are stored with its shard. Shards are processed in
rounds: all words in a round are assigned their best class in parallel against the same class bigram table, which
is then updated exactly. Word bigrams are never collected to the driver. The table and the class assignments
(one byte per word for up to 256 classes) are broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from searchtrail.llm.corpus import stored_briefly
from searchtrail.llm.exchange import best_classes, log_likelihood
from searchtrail.llm.integers import pack, unpack
from searchtrail.session import task_count

ROUNDS_PER_SWEEP = 4
BIGRAM_CHUNK_SCHEMA = "shard int, keys binary, counts binary"
_WORDS_PER_BATCH = 2048
# Key layout, high to low bits: the word's rank, a flag set if the neighbour precedes the word, the neighbour's id.
_ID_BITS = 36
_RANK_SHIFT = _ID_BITS + 1


class _Bigrams(NamedTuple):
    """Bigram counts for the words at `ranks` in a shard. `before` flags the `neighbours` that precede their word."""

    shard: int
    ranks: np.ndarray
    before: np.ndarray
    neighbours: np.ndarray
    counts: np.ndarray


def shard_bigrams(
    left: np.ndarray, right: np.ndarray, counts: np.ndarray, shards: int
) -> pa.Table:
    """Encode bigram counts as `BIGRAM_CHUNK_SCHEMA` rows, assigning each bigram to the shards of both its words."""
    words_differ = left != right
    ranks, shard_ids = np.divmod(np.append(left, right[words_differ]), shards)
    keys = ranks << _RANK_SHIFT | np.append(right, left[words_differ] | 1 << _ID_BITS)
    counts = np.append(counts, counts[words_differ])
    shard_order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shards)), kind="stable"
    )
    groups = (
        group[np.argsort(keys[group])]
        for group in np.split(shard_order, np.cumsum(np.bincount(shard_ids)))
    )
    return _encode_chunks(
        (shard, keys[group], counts[group]) for shard, group in enumerate(groups)
    )


def exchange_words(
    pieces: DataFrame,
    shards: int,
    classes: np.ndarray,
    table: np.ndarray,
    max_sweeps: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Optimize `classes` (indexed by word id) and their bigram `table`. Each sweep evaluates a move for every word."""
    with ExitStack() as stack:
        with stored_briefly(pieces) as chunks:
            round_bigrams = [
                stack.enter_context(stored_briefly(_bigrams_for_round(chunks, i)))
                for i in range(ROUNDS_PER_SWEEP)
            ]
        for _ in range(max_sweeps):
            previous_classes = classes
            for bigrams in round_bigrams:
                classes, table = _run_exchange_round(bigrams, shards, classes, table)
            if classes is previous_classes:
                break
    return classes, table


def _bigrams_for_round(pieces: DataFrame, round_index: int) -> DataFrame:
    chunks = pieces.filter(col("shard") % ROUNDS_PER_SWEEP == round_index).withColumn(
        "place", (col("shard") / ROUNDS_PER_SWEEP).cast("int")
    )
    return (
        chunks.repartitionById(task_count(chunks.sparkSession), "place")
        .groupBy("place")
        .applyInArrow(_merge_bigram_chunks, BIGRAM_CHUNK_SCHEMA)
    )


def _merge_bigram_chunks(pieces: pa.Table) -> pa.Table:
    """Merge a shard's chunks and re-split them so that all of a word's bigrams are in one row."""
    keys = np.concatenate([np.cumsum(unpack(deltas)) for deltas in pieces["keys"]])
    counts = np.concatenate(list(map(unpack, pieces["counts"])))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    run_starts = np.flatnonzero(np.diff(keys, prepend=-1))
    keys, counts = keys[run_starts], np.add.reduceat(counts[order], run_starts)
    boundaries = np.flatnonzero(
        np.diff((keys >> _RANK_SHIFT) // _WORDS_PER_BATCH, prepend=-1, append=-1)
    )
    return _encode_chunks(
        (pieces["shard"][0].as_py(), keys[start:stop], counts[start:stop])
        for start, stop in pairwise(boundaries)
    )


def _run_exchange_round(
    bigrams: DataFrame, shards: int, classes: np.ndarray, table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run one exchange round and return the updated classes and table.

    Moves that improve the log-likelihood individually can reduce it when combined. Half of the remaining moves
    are repeatedly deferred to the next sweep until the rest improve it.
    """
    proposed = classes.copy()
    proposals = _map_and_collect(
        bigrams,
        partial(_propose_moves, shards=shards, table=table),
        "first long, classes binary",
        classes,
    )
    for first_id, packed in zip(proposals["first"].to_pylist(), proposals["classes"]):
        targets = unpack(packed)
        proposed[first_id::shards][: len(targets)] = targets
    while len(moved_ids := np.flatnonzero(proposed != classes)):
        compute_delta = partial(_table_delta, shards=shards, class_count=len(table))
        deltas = _map_and_collect(
            bigrams, compute_delta, "change binary", classes, proposed
        )["change"]
        updated_table = table + sum(
            unpack(delta).reshape(table.shape) for delta in deltas
        )
        if log_likelihood(updated_table) > log_likelihood(table):
            return proposed, updated_table
        proposed[moved_ids[::2]] = classes[moved_ids[::2]]
    return classes, table


def _map_and_collect(
    bigrams: DataFrame, func: Callable, schema: str, *arrays: np.ndarray
) -> pa.Table:
    broadcast = bigrams.sparkSession.sparkContext.broadcast(arrays)
    try:
        return bigrams.mapInArrow(
            lambda batches: func(_decode_chunks(batches), *broadcast.value), schema
        ).toArrow()
    finally:
        broadcast.destroy()


def _propose_moves(
    rows: Iterator[_Bigrams], classes: np.ndarray, shards: int, table: np.ndarray
) -> Iterator[pa.RecordBatch]:
    class_count = len(table)
    for shard, ranks, before, neighbours, counts in rows:
        word_ids = np.arange(ranks[0], ranks[-1] + 1) * shards + shard
        offsets = ranks - ranks[0]
        columns = np.where(
            neighbours == word_ids[offsets],
            2 * class_count,
            before * class_count + classes[neighbours],
        )
        contexts = np.bincount(
            offsets * (2 * class_count + 1) + columns,
            counts,
            len(word_ids) * (2 * class_count + 1),
        )
        following, preceding, self_loops = np.hsplit(
            contexts.reshape(len(word_ids), -1), [class_count, 2 * class_count]
        )
        targets = best_classes(
            table, classes[word_ids], following, preceding, self_loops[:, 0]
        )
        yield pa.record_batch({"first": word_ids[:1], "classes": [pack(targets)]})


def _table_delta(
    rows: Iterator[_Bigrams],
    old: np.ndarray,
    new: np.ndarray,
    shards: int,
    class_count: int,
) -> Iterator[pa.RecordBatch]:
    delta = np.zeros(class_count**2)
    for shard, ranks, before, neighbours, counts in rows:
        chunk_word_ids = np.arange(ranks[0], ranks[-1] + 1) * shards + shard
        indices = np.flatnonzero(
            (old[chunk_word_ids] != new[chunk_word_ids])[ranks - ranks[0]]
        )
        # If both words moved, count the bigram only under the first to avoid double counting.
        indices = indices[
            ~before[indices] | (old[neighbours[indices]] == new[neighbours[indices]])
        ]
        word_ids = ranks[indices] * shards + shard
        neighbour_ids = neighbours[indices]
        left, right = np.where(
            before[indices], [neighbour_ids, word_ids], [word_ids, neighbour_ids]
        )
        for classes, weights in ((new, counts[indices]), (old, -counts[indices])):
            delta += np.bincount(
                classes[left].astype(np.int64) * class_count + classes[right],
                weights,
                len(delta),
            )
    yield pa.record_batch({"change": [pack(delta)]})


def _encode_chunks(chunks: Iterator[tuple[int, np.ndarray, np.ndarray]]) -> pa.Table:
    """Serialize non-empty chunks, delta-encoding the sorted keys to keep the stored values small."""
    rows = [
        {"shard": shard, "keys": pack(np.diff(keys, prepend=0)), "counts": pack(counts)}
        for shard, keys, counts in chunks
        if len(keys)
    ]
    return pa.Table.from_pylist(
        rows,
        pa.schema({"shard": pa.int32(), "keys": pa.binary(), "counts": pa.binary()}),
    )


def _decode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Bigrams]:
    for batch in batches:
        for shard, deltas, counts in zip(
            batch["shard"].to_pylist(), batch["keys"], batch["counts"]
        ):
            keys = np.cumsum(unpack(deltas))
            before = keys & 1 << _ID_BITS != 0
            neighbours = keys & (1 << _ID_BITS) - 1
            yield _Bigrams(
                shard, keys >> _RANK_SHIFT, before, neighbours, unpack(counts)
            )
