"""Approximate Jaccard similarity search using MinHash LSH, with cost linear in the number of sets."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    isnull,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from searchtrail.operators.lookup import lookup
from searchtrail.operators.ranking import top_k
from searchtrail.session import task_count
from searchtrail.sources.scratch import materialize

# Two sets with Jaccard similarity 0.25 have a 99% chance of sharing a MinHash in at least one of 16 bands.
BANDS = 16
BUCKET_SETS = 512
_EXTRA_HASHES = 2


def find_similar_sets(
    sets_df: DataFrame,
    owner_col: str,
    min_jaccard: float,
    k: int,
    num_bands: int = BANDS,
    bucket_sets: int = BUCKET_SETS,
) -> DataFrame:
    """Return up to `k` `neighbour` rows per owner, with an exact `jaccard` over `items` of at least `min_jaccard`.

    In each band, sets with the same MinHash form a bucket, which is scored with one small matrix product.
    Buckets larger than `bucket_sets` are split by additional MinHashes, which keeps the most similar sets
    together, and finally by owner if the sets are near-duplicates. Bucket assignment depends only on the data,
    so the result is independent of partitioning. False negatives are possible but false positives are not;
    increasing `num_bands` improves recall.
    """

    def compute_min_hash(seed: int) -> Column:
        return array_min(
            transform("items", lambda item: F.hash(item, "band", lit(seed)))
        )

    num_partitions = task_count(sets_df.sparkSession)
    materialized_df = materialize(
        sets_df.select(col(owner_col).alias("owner"), "items").repartition(
            num_partitions, "owner"
        )
    )
    banded_df = materialized_df.withColumn("band", explode(lit(list(range(num_bands)))))
    banded_df = banded_df.withColumn("bucket", xxhash64("band", compute_min_hash(0)))
    for split_key in [
        *map(compute_min_hash, range(1, _EXTRA_HASHES + 1)),
        pmod(F.hash("owner", "band"), col("ways")),
    ]:
        split_counts_df = banded_df.groupBy("bucket").agg(
            ceil(count("*") / bucket_sets).alias("ways")
        )
        new_bucket = when(isnull("ways"), col("bucket")).otherwise(
            xxhash64("bucket", split_key)
        )
        banded_df = lookup(
            banded_df, materialize(split_counts_df.filter(col("ways") > 1)), ["bucket"]
        )
        banded_df = banded_df.withColumn("bucket", new_bucket).drop("ways")

    owner_type = sets_df.schema[owner_col].dataType.simpleString()
    scored_pairs_df = (
        banded_df.repartition(num_partitions, "bucket")
        .groupBy("bucket")
        .agg(sort_array(collect_list(struct("owner", "items"))).alias("members"))
        .filter(size("members") > 1)
        .mapInArrow(
            partial(_score_buckets, min_jaccard=min_jaccard, k=k),
            f"owner {owner_type}, neighbour {owner_type}, jaccard double",
        )
    )
    top_neighbours_df = top_k(
        scored_pairs_df.distinct(), ["owner"], [desc("jaccard"), "neighbour"], k
    )
    return top_neighbours_df.select(
        col("owner").alias(owner_col), "neighbour", "jaccard"
    )


def _score_buckets(
    batches: Iterator[pa.RecordBatch], min_jaccard: float, k: int
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        result_batches = []
        for members in batch["members"]:
            owners, item_sets = members.values.flatten()
            jaccard = _jaccard_matrix(item_sets)
            rows, columns = np.nonzero(jaccard >= min_jaccard)
            columns = columns[np.lexsort((-jaccard[rows, columns], rows))]
            is_top_k = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
            rows, columns = rows[is_top_k], columns[is_top_k]
            pairs = {
                "owner": owners.take(rows),
                "neighbour": owners.take(columns),
                "jaccard": jaccard[rows, columns],
            }
            result_batches.append(pa.record_batch(pairs))
        yield pa.concat_batches(result_batches)


def _jaccard_matrix(item_sets: pa.ListArray) -> np.ndarray:
    set_sizes = item_sets.value_lengths().to_numpy()
    _, item_indices, item_counts = np.unique(
        item_sets.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    is_shared_item = item_counts > 1
    shared_mask = is_shared_item[item_indices]
    membership = np.zeros((len(item_sets), is_shared_item.sum()), np.float32)
    membership[
        np.repeat(np.arange(len(item_sets)), set_sizes)[shared_mask],
        (np.cumsum(is_shared_item) - 1)[item_indices[shared_mask]],
    ] = 1
    intersection_sizes = (membership @ membership.T).astype(np.float64)
    jaccard = intersection_sizes / (set_sizes[:, None] + set_sizes - intersection_sizes)
    np.fill_diagonal(jaccard, -1)
    return jaccard
