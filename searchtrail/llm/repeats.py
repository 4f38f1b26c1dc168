"""Exact substring deduplication across a corpus (Lee et al. 2022), using sharded suffix arrays.

A *window* is a substring of the minimum match length. Sharding by document would require merging every
pair of shards, so the data is partitioned by content instead:

1. A window's *anchor* (its minimizer) is the minimum hash of its fixed-size substrings, so equal windows have
   equal anchors. Consecutive windows usually share an anchor and form a *segment*. A window with a unique
   anchor cannot be a duplicate, so its bytes are never sent to a shard.
2. Segments are sharded by anchor. Within each shard, a suffix array and its LCP array identify equal windows.
3. Frequent anchors are salted to spread their segments over as many shards as needed. Each of those shards emits
   its distinct windows for that anchor in suffix order, and these sorted runs are merged by binary search.

Hashes only determine partitioning. Every duplicate is confirmed by comparing the actual bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_set,
    isnotnull,
    isnull,
    lit,
    pmod,
    size,
    spark_partition_id,
    struct,
    xxhash64,
)

from searchtrail.llm.corpus import (
    KEY,
    with_document_key,
    concat_ranges,
    store,
    materialize_and_count,
    utf8,
    with_text,
)
from searchtrail.llm.suffix_array import compute_lcp_array, merge_runs, suffix_array
from searchtrail.operators.lookup import lookup
from searchtrail.session import repartition_to_cores, task_count

WINDOW_BYTES = 200
# A segment is shorter than two windows, so a shard's text is about 0.5 MB and can be sorted in the CPU cache.
SEGMENTS_PER_SHARD = 2048
# Target number of segments per shard for a single anchor.
SEGMENTS_PER_ANCHOR = 256
# Target number of windows per merge group. An anchor's windows are assigned to groups in much smaller parts.
_MERGE_WINDOWS = 1 << 15
_PARTS_PER_SPLIT = 32
_WINDOWS_PER_BATCH = 1 << 18
# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_MATCHES_SCHEMA = "key long, variant int, start int, end int, anchor long, ways int, shard int, rank int, window binary"
_RESULT_SCHEMA = (
    "removed array<struct<start: int, end: int>>, kept binary, kept_text string"
)
_SPAN = pa.struct({"start": pa.int32(), "end": pa.int32()})


def find_repeats(
    documents: DataFrame,
    window: int = WINDOW_BYTES,
    shard_stretches: int = SEGMENTS_PER_SHARD,
    anchor_stretches: int = SEGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of `window` bytes that occurs more than once in the corpus.

    All occurrences are removed, even if they overlap or share a document; matches never span documents. Returns
    one row per input row: the original row as the struct `document`, the maximal `removed` byte spans (`start`,
    `end`), the `kept` bytes, and `kept_text`, which also omits any character split by a span boundary.

    Null text is treated as empty, and text shorter than a window is unchanged. Duplicate rows match each
    other, and `doc_id` may be null. Other columns are passed through. Empty input returns no rows.
    """
    if window < 2:
        raise ValueError("a window has at least two bytes")
    keyed_docs = with_document_key(repartition_to_cores(documents))
    texts = keyed_docs.select(*KEY, utf8("document.text").alias("bytes"))
    segments = _shard_segments(texts, window, shard_stretches, anchor_stretches)
    shard_results = segments.groupBy("shard").applyInArrow(
        lambda shard: _search_shard(shard, window), _MATCHES_SCHEMA
    )
    matches, count = materialize_and_count(shard_results)

    within_shards = matches.filter(isnull("window")).select(*KEY, "start", "end")
    num_merge_groups = max(
        task_count(documents.sparkSession), math.ceil(count / _MERGE_WINDOWS)
    )
    part = pmod(xxhash64("window"), col("ways").cast("long") * _PARTS_PER_SPLIT)
    across_shards = (
        matches.filter(isnotnull("window"))
        .withColumn("merge", pmod(F.hash("anchor", part), lit(num_merge_groups)))
        .groupBy("merge")
        .applyInArrow(_merge_shards, within_shards.schema)
    )
    spans = (
        within_shards.union(across_shards)
        .groupBy(*KEY)
        .agg(collect_set(struct("start", "end")).alias("spans"))
    )
    # Mark the UDF as nondeterministic so Spark does not evaluate it again for filters on its result.
    result = (
        arrow_udf(_remove_spans, _RESULT_SCHEMA)
        .asNondeterministic()(utf8("document.text"), "spans")
        .alias("outcome")
    )
    return (
        keyed_docs.join(store(spans), KEY, "left")
        .select("document", result)
        .select("document", "outcome.*")
    )


def remove_repeats(documents: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """Replace each document's text with `kept_text` from `find_repeats`, dropping fully duplicated documents."""
    deduplicated = find_repeats(documents, window)
    return with_text(
        deduplicated.filter((col("kept_text") != "") | (size("removed") == 0)),
        "kept_text",
    )


def _shard_segments(
    texts: DataFrame, window: int, shard_stretches: int, anchor_stretches: int
) -> DataFrame:
    """Return candidate duplicate segments with their `bytes`, `shard` and their anchor's salt bucket count (`ways`)."""
    schema = "key long, variant int, start int, windows int, anchor long, uses int"
    segments = store(
        texts.mapInArrow(partial(_extract_segments, window=window), schema)
    )
    repeated_anchors = store(
        segments.groupBy("anchor")
        .agg(
            F.sum("uses").alias("uses"),
            ceil(F.count("*") / anchor_stretches).cast("int").alias("ways"),
        )
        .filter(col("uses") > 1)
        .drop("uses")
    )
    candidates, count = materialize_and_count(
        lookup(segments.drop("uses"), repeated_anchors, ["anchor"], "inner")
    )

    num_shards = max(task_count(texts.sparkSession), math.ceil(count / shard_stretches))
    # Duplicate rows share a key. Each fetches every segment once, and only the partition id can distinguish them.
    salt = pmod(F.hash(*KEY, "start", spark_partition_id()), col("ways"))
    requests = candidates.groupBy(*KEY).agg(
        collect_set(struct("start", "windows", "anchor", "ways")).alias("wanted")
    )
    schema = "key long, variant int, start int, anchor long, ways int, bytes binary"
    fetched = texts.join(requests, KEY).mapInArrow(
        partial(_fetch_bytes, window=window), schema
    )
    return fetched.withColumn("shard", pmod(F.hash("anchor", salt), lit(num_shards)))


def _extract_segments(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_indices, segments = [], []
        for row, text in enumerate(batch["bytes"]):
            text_bytes = np.frombuffer(text.as_buffer(), np.uint8)
            for offset in range(0, len(text_bytes) - window + 1, _WINDOWS_PER_BATCH):
                starts, *rest = _find_segments(
                    text_bytes[offset : offset + _WINDOWS_PER_BATCH + window - 1],
                    window,
                )
                row_indices.append(np.full(len(starts), row))
                segments.append((starts + offset, *rest))
        if segments:
            start, windows, anchor, occurrences = map(np.concatenate, zip(*segments))
            keys = batch.select(KEY).take(np.concatenate(row_indices)).columns
            columns = [
                *keys,
                start.astype(np.int32),
                windows.astype(np.int32),
                anchor,
                occurrences.astype(np.int32),
            ]
            yield pa.record_batch(
                columns, names=[*KEY, "start", "windows", "anchor", "uses"]
            )


def _find_segments(text_bytes: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Return each segment's start offset, window count, anchor, and number of occurrences of the anchor substring.

    Two windows in the same segment can be equal only if the anchor substring occurs at least twice in it.
    """
    hashes, width = text_bytes.astype(np.uint64), 1
    while 2 * width <= window // 3:
        hashes = (
            hashes[:-width] * np.uint64(_HASH_MULTIPLIER * (2 * width + 1) % 2**64)
            + hashes[width:]
        )
        hashes ^= hashes >> np.uint64(29)
        width *= 2
    hashes = (hashes * np.uint64(_HASH_MULTIPLIER)).view(np.int64)

    anchors = hashes
    covered = 1
    hashes_per_window = window - width + 1
    while covered < hashes_per_window:
        shift = min(covered, hashes_per_window - covered)
        anchors = np.minimum(anchors[:-shift], anchors[shift:])
        covered = covered + shift

    bounds = np.flatnonzero(
        np.concatenate([[True], anchors[1:] != anchors[:-1], [True]])
    )
    starts, counts = bounds[:-1], np.diff(bounds)
    if counts.max() > window:
        # The anchor never changes in periodic text, so cap each segment at `window` windows.
        starts = np.flatnonzero(
            concat_ranges(np.zeros_like(starts), counts) % window == 0
        )
        counts = np.diff(starts, append=len(anchors))
    spans = counts + hashes_per_window - 1
    is_anchor = hashes[concat_ranges(starts, spans)] == np.repeat(
        anchors[starts], spans
    )
    return (
        starts,
        counts,
        anchors[starts],
        np.add.reduceat(is_anchor, np.cumsum(spans) - spans, dtype=np.int32),
    )


def _fetch_bytes(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [memoryview(text.as_buffer()) for text in batch["bytes"]]
        requests = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
        requests = requests.append_column(
            "owner", pc.list_parent_indices(batch["wanted"])
        )
        for offset in range(0, len(requests), SEGMENTS_PER_SHARD):
            chunk = requests.slice(offset, SEGMENTS_PER_SHARD)
            locations = zip(
                *(
                    chunk[name].to_numpy().tolist()
                    for name in ("owner", "start", "windows")
                )
            )
            segments = [
                bytes(texts[row][start : start + count + window - 1])
                for row, start, count in locations
            ]
            columns = [
                *batch.select(KEY).take(chunk["owner"]).columns,
                chunk["start"],
                chunk["anchor"],
                chunk["ways"],
            ]
            yield pa.record_batch(
                [*columns, pa.array(segments)],
                names=[*KEY, "start", "anchor", "ways", "bytes"],
            )


def _search_shard(shard: pa.Table, window: int) -> pa.Table:
    """Return the spans duplicated within the shard, and the sorted distinct windows that may occur in other shards."""
    # Dictionary-encode the segments so each distinct one appears in the text once, with an occurrence count.
    encoded = shard["bytes"].combine_chunks().dictionary_encode()
    segment_ids = encoded.indices.to_numpy()
    sizes = pc.binary_length(encoded.dictionary).to_numpy()
    text = b"".join(encoded.dictionary.to_pylist())
    segment_starts = np.cumsum(sizes) - sizes
    counts = np.zeros(len(text), np.int64)
    counts[concat_ranges(segment_starts, sizes - window + 1)] = np.repeat(
        np.bincount(segment_ids), sizes - window + 1
    )

    order = suffix_array(text)
    group_ids = np.cumsum(compute_lcp_array(text, order, window) < window)
    # Drop suffixes whose window would cross into the next segment.
    valid = np.flatnonzero(counts[order])
    order, group_ids = order[valid], group_ids[valid]
    is_duplicate = np.zeros(len(text), np.int8)
    is_duplicate[order] = np.bincount(group_ids, counts[order])[group_ids] > 1

    def build_matches(
        rows: np.ndarray, first: np.ndarray, last: np.ndarray, windows: pa.Array
    ) -> pa.Table:
        selected = shard.drop_columns("bytes").take(rows)
        shift = selected["start"].to_numpy() - segment_starts[segment_ids[rows]]
        positions = {
            "start": first + shift,
            "end": last + shift + window,
            "rank": np.arange(len(rows)),
        }
        int_columns = {
            name: values.astype(np.int32) for name, values in positions.items()
        }
        return pa.table(
            dict(zip(selected.column_names, selected.columns))
            | int_columns
            | {"window": windows}
        )

    def locate_segments(positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(segment_starts, positions, "right") - 1

    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_duplicate, prepend=0, append=0)).reshape(-1, 2).T
    )
    run_counts = np.bincount(locate_segments(run_starts), minlength=len(sizes))
    runs = concat_ranges(
        (np.cumsum(run_counts) - run_counts)[segment_ids], run_counts[segment_ids]
    )
    rows = np.repeat(np.arange(len(shard)), run_counts[segment_ids])
    spans = build_matches(
        rows, run_starts[runs], run_ends[runs] - 1, pa.nulls(len(rows), pa.binary())
    )

    segment_rows = np.unique(segment_ids, return_index=True)[1]
    is_salted = np.repeat(shard["ways"].to_numpy()[segment_rows] > 1, sizes)
    candidates = order[(np.diff(group_ids, prepend=-1) > 0) & is_salted[order]]
    strings = sliding_window_view(np.frombuffer(text, np.uint8), window)[candidates]
    windows = pa.Array.from_buffers(
        pa.binary(window), len(candidates), [None, pa.py_buffer(strings.tobytes())]
    )
    run = build_matches(
        segment_rows[locate_segments(candidates)],
        candidates,
        candidates,
        windows.cast(pa.binary()),
    )
    return pa.concat_tables([spans, run])


def _merge_shards(offers: pa.Table) -> pa.Table:
    """Return the spans of candidate windows that occur in more than one shard."""
    offers = offers.sort_by([("shard", "ascending"), ("rank", "ascending")])
    window = len(offers["window"][0].as_py())
    fixed_width = offers["window"].combine_chunks().cast(pa.binary(window))
    strings = np.frombuffer(fixed_width.buffers()[1], f"S{window}", len(offers))
    runs = np.split(
        np.arange(len(offers)), np.flatnonzero(np.diff(offers["shard"].to_numpy())) + 1
    )
    merged = merge_runs(strings, runs)
    is_equal = strings[merged[1:]] == strings[merged[:-1]]
    return offers.select([*KEY, "start", "end"]).take(
        merged[np.append(is_equal, False) | np.append(False, is_equal)]
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    all_starts, all_ends = (field.to_numpy() for field in spans.flatten().flatten())
    bounds = np.append(
        0, np.cumsum(spans.value_lengths().fill_null(0).to_numpy())
    ).tolist()
    removed, kept, kept_text = [], [], []
    for text, low, high in zip(texts.to_pylist(), bounds, bounds[1:]):
        starts, ends = (
            _merge_spans(all_starts[low:high], all_ends[low:high])
            if high > low
            else ([], [])
        )
        fragments = [
            text[begin:stop] for begin, stop in zip([0, *ends], [*starts, len(text)])
        ]
        removed.append(list(zip(starts, ends)))
        kept.append(b"".join(fragments))
        kept_text.append(
            "".join(fragment.decode(errors="ignore") for fragment in fragments)
        )
    fields = [
        pa.array(removed, pa.list_(_SPAN)),
        pa.array(kept, pa.binary()),
        pa.array(kept_text, pa.string()),
    ]
    return pa.StructArray.from_arrays(fields, names=["removed", "kept", "kept_text"])


def _merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[list[int], list[int]]:
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = starts[1:] > ends[:-1]
    return starts[np.append(True, gaps)].tolist(), ends[np.append(gaps, True)].tolist()
