"""Find the top-k catalogue items by dot product for every row of a large table."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, explode, lit, pmod, sequence

from searchtrail.operators.ranking import top_k

# A few megabytes per side for vectors with about a dozen dimensions.
BLOCK_ROWS = 50_000
_MAX_SCORES_PER_CHUNK = 4_000_000
_TOP_ITEMS_SCHEMA = pa.schema(
    {"id": pa.int64(), "item": pa.int64(), "score": pa.float64()}
)


def find_top_k_items(
    queries_df: DataFrame, items_df: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Find the exact top `k` items (`id`, `vector`) for each query (`id`, `vector`, `excluded` item ids).

    Returns `id`, `item`, `score` and `position`. The score matrix stays local to each task, which emits `k` rows
    per query and item block. Both inputs are counted before scoring, so materialize them first.
    """
    block_counts = [math.ceil(df.count() / block_rows) for df in (queries_df, items_df)]
    scored_df = apply_to_block_pairs(
        queries_df,
        items_df,
        block_counts,
        lambda *pair: _score_block(*pair, k),
        "id long, item long, score double",
    )
    return top_k(scored_df, ["id"], [desc("score"), "item"], k)


def apply_to_block_pairs(
    left_df: DataFrame,
    right_df: DataFrame,
    block_counts: list[int],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Hash-partition each side into blocks by `id` and apply `func` to every (left, right) pair of blocks.

    `block_counts` gives the number of blocks per side. Blocks may be empty. Neither side is collected or broadcast.
    """

    def group_by_block_pair(df: DataFrame, side: int) -> GroupedData:
        block_ids = [
            explode(sequence(lit(0), lit(max(count, 1) - 1))) for count in block_counts
        ]
        block_ids[side] = pmod(F.hash("id"), lit(max(block_counts[side], 1)))
        # Re-alias the columns to avoid ambiguous references when both sides come from the same table.
        return (
            df.toDF(*df.columns)
            .withColumns(dict(zip(("_left", "_right"), block_ids)))
            .groupBy("_left", "_right")
        )

    return (
        group_by_block_pair(left_df, 0)
        .cogroup(group_by_block_pair(right_df, 1))
        .applyInArrow(lambda left, right: func(left, right), schema)
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def _score_block(query_block: pa.Table, item_block: pa.Table, k: int) -> pa.Table:
    if not len(item_block):
        return _TOP_ITEMS_SCHEMA.empty_table()
    item_block = item_block.sort_by("id")
    item_ids = item_block["id"].to_numpy()
    item_vectors = as_matrix(item_block["vector"])
    result_batches = []
    k = min(k, len(item_ids))
    batch_size = max(1, _MAX_SCORES_PER_CHUNK // len(item_ids))
    for queries in filter(len, query_block.to_batches(batch_size)):
        scores = as_matrix(queries["vector"]) @ item_vectors.T

        excluded_ids = queries["excluded"].flatten().to_numpy()
        query_indices = np.repeat(
            np.arange(len(queries)), queries["excluded"].value_lengths().to_numpy()
        )
        is_in_block = np.isin(excluded_ids, item_ids)
        scores[
            query_indices[is_in_block],
            np.searchsorted(item_ids, excluded_ids[is_in_block]),
        ] = -np.inf

        rows = np.repeat(np.arange(len(queries)), k)
        columns = np.argpartition(scores, -k, axis=1)[:, -k:].ravel()
        top_items = pa.record_batch(
            [queries["id"].take(rows), item_ids[columns], scores[rows, columns]],
            names=_TOP_ITEMS_SCHEMA.names,
        )
        result_batches.append(
            top_items.filter(np.isfinite(scores[rows, columns])).cast(_TOP_ITEMS_SCHEMA)
        )
    return pa.Table.from_batches(result_batches, _TOP_ITEMS_SCHEMA)
