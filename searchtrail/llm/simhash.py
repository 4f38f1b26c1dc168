"""Near-duplicate detection with SimHash (Charikar 2002), using exact tiled Hamming distance comparisons.

Fingerprints are grouped into tiles by popcount, and each pair of tiles is compared with one vectorised XOR
and a bit count. Fingerprints whose popcounts differ by more than the Hamming radius cannot match, so those
tile pairs are never generated.

Tiling alone would still be quadratic, so tiles are built within buckets using the pigeonhole principle
(Manku et al. 2007): when split into `radius + m` blocks, two matching fingerprints agree in at least `m`,
so they share a bucket for some combination of `m` blocks. Neither pruning step causes false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    isnull,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from searchtrail.llm.corpus import (
    KEY,
    with_document_key,
    store,
    materialize_and_count,
    utf8,
)
from searchtrail.operators.components import connected_components, find_component_roots
from searchtrail.operators.lookup import lookup
from searchtrail.operators.ranking import top_k
from searchtrail.session import repartition_to_cores, task_count

SHINGLE_WORDS = 4
RADIUS = 4
# Target fingerprints per bucket, or per slice of a skewed bucket. About 10% share the most common popcount.
BUCKET_SIZE = 4096
_BITS = 64
_HASH_SEED = 42
_HASHES_PER_BATCH = 1 << 16


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the text's 64-bit SimHash fingerprint as a long.

    Words are split on ASCII whitespace, and A-Z is lowercased. A bit is set if it is set in the XXH64 hash of
    more than half of the shingles, including duplicates. Text with fewer than `shingle_words` words forms a
    single shingle, and null or blank text has fingerprint zero.
    """

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(value.as_py(), shingle_words) for value in texts], pa.int64()
        )

    return compute_fingerprints(utf8(text))


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the minimum `doc_id` in its connected component).

    Documents are connected when their fingerprints differ in at most `radius` bits. Duplicate rows are connected,
    as are all null and blank texts. `component_id` is null only if every `doc_id` in the component is null. Other
    columns are ignored, and empty input returns no rows.
    """
    groups = _with_representatives(documents, shingle_words, radius)
    return groups.select(
        "doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep exactly one unchanged row per group in `near_duplicate_groups`: the lowest `doc_id`, nulls last."""
    representatives = _with_representatives(documents, shingle_words, radius).filter(
        col("leader") == _representative_sort_key()
    )
    distinct_rows = top_k(with_document_key(documents), KEY, ["key"], 1)
    return distinct_rows.join(representatives, KEY, "left_semi").select("document.*")


def find_hamming_edges(
    fingerprints: DataFrame,
    count: int,
    radius: int = RADIUS,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return edges (`a`, `b`) that span each component of the Hamming `radius` graph of `count` distinct fingerprints.

    Cliques are emitted as star graphs, so dense groups of near-duplicates do not produce every pair.
    """
    tiles = _build_tiles(fingerprints, count, radius, bucket_size)
    join_keys = ["bucket", "ones", "slice"]
    probe_tiles = (
        tiles.withColumn("excess", explode(sequence(lit(0), lit(radius))))
        .withColumn("host", explode(sequence(lit(0), col("slices") - 1)))
        .filter((col("excess") > 0) | (col("host") >= col("slice")))
        .select("bucket", col("ones") + col("excess"), "host", "tile")
        .toDF(*join_keys, "visitor")
    )
    num_tasks = task_count(fingerprints.sparkSession)
    pairs = probe_tiles.repartition(num_tasks, *join_keys).join(
        tiles.repartition(num_tasks, *join_keys), join_keys
    )
    return pairs.select("visitor", "tile").mapInArrow(
        partial(_compare_tiles, radius=radius), "a long, b long"
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64)
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def _representative_sort_key() -> Column:
    return struct(isnull("doc_id").alias("unnamed"), "doc_id", "variant")


def _with_representatives(
    documents: DataFrame, shingle_words: int, radius: int
) -> DataFrame:
    fingerprint = simhash("document.text", shingle_words).alias("fingerprint")
    hashed_docs = store(
        with_document_key(repartition_to_cores(documents)).select(
            *KEY, "document.doc_id", fingerprint
        )
    )
    # Deduplicate by fingerprint so later steps process each one only once.
    distinct, count = materialize_and_count(
        hashed_docs.groupBy("fingerprint").agg(
            F.min(_representative_sort_key()).alias("senior")
        )
    )
    # Materialize the edges; otherwise each task runs two Python workers, which both live as long as the executor.
    components = connected_components(
        store(find_hamming_edges(distinct, count, radius))
    ).toDF("fingerprint", "component")
    members = store(distinct.join(components, "fingerprint"))
    representatives = store(
        members.groupBy("component").agg(F.min("senior").alias("leader"))
    )
    matched = lookup(members, representatives, ["component"], "inner").select(
        "fingerprint", "leader"
    )
    assignments = distinct.join(matched, "fingerprint", "left").select(
        "fingerprint", coalesce("leader", "senior")
    )
    return lookup(
        hashed_docs,
        store(assignments.toDF("fingerprint", "leader")),
        ["fingerprint"],
        "inner",
    )


def _block_masks(radius: int, buckets: int) -> list[int]:
    """Return a bitmask per combination of `m` of `radius + m` blocks, for the smallest `m` that can index `buckets`."""
    num_matching = next(
        (m for m in range(1, _BITS) if 2 ** (_BITS * m // (radius + m)) >= buckets),
        _BITS,
    )
    bounds = [
        _BITS * i // (radius + num_matching) for i in range(radius + num_matching + 1)
    ]
    blocks = [(1 << high) - (1 << low) for low, high in zip(bounds, bounds[1:])]
    return (
        np.array(
            [sum(subset) for subset in combinations(blocks, num_matching)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _build_tiles(
    fingerprints: DataFrame, count: int, radius: int, bucket_size: int
) -> DataFrame:
    """Group fingerprints into one `tile` per `bucket`, popcount (`ones`) and `slice` (out of the bucket's `slices`)."""
    num_buckets = max(1, math.ceil(count / bucket_size))
    masks = array(
        *(lit(mask).cast("long") for mask in _block_masks(radius, num_buckets))
    )
    bucket_offset = pmod(
        xxhash64(col("fingerprint").bitwiseAND(col("mask"))), lit(num_buckets)
    )
    bucketed = fingerprints.select(
        "fingerprint", posexplode(masks).alias("choice", "mask")
    ).select(
        "fingerprint",
        (col("choice").cast("long") * num_buckets + bucket_offset).alias("bucket"),
    )
    num_slices = greatest(lit(1), floor(F.count("*") / bucket_size)).alias("slices")
    sliced = lookup(
        bucketed, store(bucketed.groupBy("bucket").agg(num_slices)), ["bucket"], "inner"
    ).withColumns(
        {
            "ones": bit_count("fingerprint"),
            "slice": pmod(xxhash64("fingerprint"), col("slices")),
        }
    )
    return sliced.groupBy("bucket", "slices", "ones", "slice").agg(
        collect_list("fingerprint").alias("tile")
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = []
        for probe, tile in zip(
            _unsigned_lists(batch["visitor"]), _unsigned_lists(batch["tile"])
        ):
            rows, columns = np.divmod(
                np.flatnonzero(np.bitwise_count(probe[:, None] ^ tile) <= radius),
                len(tile),
            )
            is_distinct = probe[rows] != tile[columns]
            if is_distinct.any():
                nodes = np.concatenate([probe, tile])
                roots = nodes[
                    find_component_roots(
                        np.stack([rows, len(probe) + columns])[:, is_distinct],
                        len(nodes),
                    )
                ]
                edges.append(np.stack([nodes, roots])[:, nodes != roots])
        if edges:
            a, b = np.ascontiguousarray(np.hstack(edges)).view(np.int64)
            yield pa.record_batch({"a": a, "b": b})


def _unsigned_lists(lists: pa.ListArray) -> list[np.ndarray]:
    return np.split(
        lists.flatten().to_numpy().view(np.uint64),
        np.cumsum(lists.value_lengths().to_numpy()),
    )[:-1]
