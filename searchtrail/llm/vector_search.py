"""Exact top-k inner product search using a vector-approximation file (VA-file; Weber, Schek and Blott 1998).

Each integer vector is quantized to one byte per component, using 256 cells between the vector's minimum and
maximum component. Scanning the quantized vectors gives a lower and an upper bound for every score. Candidates
are then scored exactly in descending order of upper bound, until the k-th best score exceeds the next bound.
Queries and vectors are processed in block pairs, so neither side has to fit in one executor's memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    desc,
    floor,
    forall,
    isnotnull,
    lit,
    size,
    transform,
    when,
)

from searchtrail.llm.corpus import store, materialize_and_count
from searchtrail.operators.ranking import top_k
from searchtrail.operators.scoring import as_matrix, apply_to_block_pairs

# Components per query or vector block: 8 MB of exact vectors, or 16,384 vectors of 64 dimensions.
BLOCK_COMPONENTS = 1 << 20
_QUANTIZATION_LEVELS = 256
_BOUNDS_PER_BATCH = 1 << 20
# Relative tolerance that widens the bounds, set well above floating-point rounding error.
_BOUND_TOLERANCE = 1e-9
_LONG = np.iinfo(np.int64)
_VA_FILE_SCHEMA = (
    "id long, vector array<long>, cells binary, origin double, width double"
)
_MATCHES_SCHEMA = "query_id long, vec_id long, score long"


def fixed_point(vector: Column | str, scale: int) -> Column:
    """Return `floor(scale * x)` per component, or null if the vector is null or has a null or non-finite value."""
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return the top `k` vectors per query as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and an integer array `vector`; other columns are ignored. Self-matches are excluded
    and ties go to the smaller id. Rows with a null id, vector or component are dropped. Short vectors are
    zero-padded, and scores are clamped to the int64 range. Duplicate vectors remain separate candidates; queries
    are deduplicated by id, keeping the smallest vector. The result is empty if either input is empty.
    """
    vectors = _filter_valid_vectors(vectors)
    queries, query_count = materialize_and_count(
        _filter_valid_vectors(queries)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )
    vector_count, max_length = vectors.agg(F.count("*"), F.max(size("vector"))).first()
    dimensions = max_length or 1
    zeros = array_repeat(lit(0).cast("long"), dimensions)
    padded = F.slice(concat("vector", zeros), 1, dimensions).alias("vector")
    quantized = store(
        vectors.select("id", padded).mapInArrow(_quantize, _VA_FILE_SCHEMA)
    )

    block_counts = [
        math.ceil(count * dimensions / block_components)
        for count in (query_count, vector_count)
    ]
    matches = apply_to_block_pairs(
        queries.select("id", padded),
        quantized,
        block_counts,
        partial(_search_block, k=k),
        _MATCHES_SCHEMA,
    )
    top_matches = top_k(matches, ["query_id"], [desc("score"), "vec_id"], k)
    return top_matches.select(
        "query_id", col("position").alias("rank"), "vec_id", "score"
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vectors = df.select(
        col("vec_id").cast("long").alias("id"), col("vector").cast("array<long>")
    )
    return vectors.filter(isnotnull("id") & forall("vector", lambda x: x.isNotNull()))


def _quantize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        vectors = as_matrix(batch["vector"]).astype(np.float64)
        origin = vectors.min(axis=1)
        width = np.ptp(vectors, axis=1) / _QUANTIZATION_LEVELS
        cells = np.minimum(
            (vectors - origin[:, None]) // np.where(width > 0, width, 1)[:, None],
            _QUANTIZATION_LEVELS - 1,
        )
        encoded = pa.array(map(bytes, cells.astype(np.uint8)), pa.binary())
        yield pa.record_batch(
            [*batch.columns, encoded, origin, width],
            ["id", "vector", "cells", "origin", "width"],
        )


def _search_block(queries: pa.Table, block: pa.Table, k: int) -> pa.Table:
    matches = [np.empty((3, 0), np.int64)]
    if len(queries) and len(block):
        ids = block["id"].to_numpy()
        vectors = as_matrix(block["vector"])
        query_vectors = as_matrix(queries["vector"])
        for query_id, query, (lower_bounds, upper_bounds) in zip(
            queries["id"].to_numpy(), query_vectors, _score_bounds(query_vectors, block)
        ):
            not_self = ids != query_id
            threshold = (
                np.partition(lower_bounds[not_self], -k)[-k]
                if not_self.sum() >= k
                else -np.inf
            )
            candidates = np.flatnonzero(not_self & (upper_bounds >= threshold))
            top_ids, scores = _refine_top_k(
                candidates[np.argsort(-upper_bounds[candidates])],
                upper_bounds,
                vectors,
                ids,
                query,
                k,
            )
            matches.append(np.stack([np.full(len(top_ids), query_id), top_ids, scores]))
    return pa.table(dict(zip(("query_id", "vec_id", "score"), np.hstack(matches))))


def _score_bounds(
    queries: np.ndarray, block: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query, yield the lower and upper score bounds of every quantized vector in the block."""
    cells = np.frombuffer(b"".join(block["cells"].to_pylist()), np.uint8).reshape(
        len(block), -1
    )
    origin = block["origin"].to_numpy()
    width = block["width"].to_numpy()
    centres = origin[:, None] + width[:, None] * (cells + 0.5)
    max_error = width / 2 + _BOUND_TOLERANCE * (
        np.abs(origin) + _QUANTIZATION_LEVELS * width
    )
    batch_size = max(1, _BOUNDS_PER_BATCH // len(block))
    for start in range(0, len(queries), batch_size):
        batch = queries[start : start + batch_size].astype(np.float64)
        for estimates, norm in zip(batch @ centres.T, np.abs(batch).sum(axis=1)):
            yield np.minimum(estimates - norm * max_error, _LONG.max), np.maximum(
                estimates + norm * max_error, _LONG.min
            )


def _refine_top_k(
    order: np.ndarray,
    upper_bounds: np.ndarray,
    vectors: np.ndarray,
    ids: np.ndarray,
    query: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top `k` ids and exact scores. Possible ties with the k-th are scored too, as ids break ties."""
    top_ids = np.empty(0, np.int64)
    scores = np.empty(0, np.int64)
    offset = 0
    while offset < len(order) and (
        len(top_ids) < k or upper_bounds[order[offset]] >= scores[-1]
    ):
        rows = order[offset : offset + max(k, offset // 2)]
        top_ids = np.append(top_ids, ids[rows])
        scores = np.append(scores, _inner_products(vectors[rows], query))
        top_indices = np.lexsort((top_ids, ~scores))[:k]
        top_ids = top_ids[top_indices]
        scores = scores[top_indices]
        offset = offset + len(rows)
    return top_ids, scores


def _inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    if (
        np.abs(vectors.astype(np.float64)) @ np.abs(query.astype(np.float64))
    ).max() < _LONG.max / 2:
        return vectors @ query
    return np.clip(
        vectors.astype(object) @ query.astype(object), _LONG.min, _LONG.max
    ).astype(np.int64)
