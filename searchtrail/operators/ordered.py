"""Exact running aggregates per key, without sending all of a skewed key's rows to one task.

A window over `partitionBy(userid)` sends a shared account's billions of rows to one core. Instead,
`with_slices` range-partitions the rows into slices of similar size, and `with_running_aggregates` computes
each slice independently and combines it with the carry-over from the key's preceding slices. Row numbers,
running totals, lag and as-of joins can all be expressed as running sums, maxima or minima.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    desc,
    from_json,
    get,
    greatest,
    least,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from searchtrail.session import task_count

MAX_BOUNDARIES = 1 << 15
_SLICES_PER_TASK = 16
_SAMPLES_PER_BOUNDARY = 8
_SLICE, _IS_CUT = "_slice", "_is_cut"
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


class RunningAggregate(NamedTuple):
    """A value expression, its aggregate function, and a function that combines two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_before(value: Column) -> RunningAggregate:
    """Define a running sum over preceding rows, which is 0 for the first row."""
    return RunningAggregate(
        value, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
    )


def max_before(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, greatest)


def min_before(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.min, least)


def with_slices(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add a slice number that is non-decreasing in `order` within each key. Most keys stay in one slice.

    Boundaries are quantiles of a small random sample, as in range partitioning, so each key gets boundaries in
    proportion to its row count, regardless of how its rows cluster in time. Boundaries affect only how work
    is distributed, never the result.
    """
    key_hash = xxhash64(lit(0), *keys)
    sort_key = struct(key_hash.alias("key"), struct(*order).alias("place")).alias(
        "_point"
    )
    sort_keys_df = df.select(sort_key)
    sample_size = _SAMPLES_PER_BOUNDARY * min(
        _SLICES_PER_TASK * task_count(df.sparkSession), MAX_BOUNDARIES // 2
    )
    sample_df = (
        sort_keys_df.sample(min(1.0, sample_size / max(df.count(), 1)), seed=0)
        .orderBy("_point")
        .limit(2 * sample_size)
    )
    boundaries = sample_df.select(
        "_point.key", to_json("_point", _JSON_OPTIONS)
    ).collect()[_SAMPLES_PER_BOUNDARY::_SAMPLES_PER_BOUNDARY]
    # A key with one boundary is smaller than two slices and need not be split. Unsplit keys need no carry-over.
    boundaries_per_key = Counter(boundary.key for boundary in boundaries)
    boundaries = [
        boundary for boundary in boundaries if boundaries_per_key[boundary.key] > 1
    ]

    # Binary search, with one projection per level of the search tree so that it runs as generated code.
    sliced_df = df.select(
        "*",
        sort_key,
        key_hash.isin(list({boundary.key for boundary in boundaries})).alias(_IS_CUT),
        lit(0).alias(_SLICE),
    )
    for level in reversed(range(len(boundaries).bit_length())):
        pivots_json = ",".join(
            boundary_json
            for _, boundary_json in boundaries[(1 << level) - 1 :: 2 << level]
        )
        pivots = from_json(
            lit(f"[{pivots_json}]"),
            ArrayType(sort_keys_df.schema[0].dataType),
            _JSON_OPTIONS,
        )
        is_at_or_after_pivot = col(_IS_CUT) & (
            get(pivots, col(_SLICE)) <= col("_point")
        )
        sliced_df = sliced_df.withColumn(
            _SLICE, 2 * col(_SLICE) + when(is_at_or_after_pivot, 1).otherwise(0)
        )
    return sliced_df.drop("_point")


def with_running_aggregates(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    *,
    descending: bool = False,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add a column for each of `aggregates`, computed over the strictly preceding rows with the same key.

    `order` must start with the ordering passed to `with_slices`. Rows may have been filtered or
    merged since slicing.
    """
    direction = desc if descending else asc
    preceding_frame = (Window.unboundedPreceding, -1)
    within_slice_window = (
        Window.partitionBy(*keys, _SLICE)
        .orderBy(*map(direction, order))
        .rowsBetween(*preceding_frame)
    )
    cross_slice_window = (
        Window.partitionBy(*keys)
        .orderBy(direction(_SLICE))
        .rowsBetween(*preceding_frame)
    )
    slice_key = struct(*keys, _SLICE).alias("_piece")

    # Each boundary adds at most two (key, slice) pairs, so this table has at most 2 * MAX_BOUNDARIES rows.
    carry_over_df = (
        sliced_df.filter(_IS_CUT)
        .groupBy(*keys, _SLICE)
        .agg(
            *(
                spec.aggregate(spec.value).alias(f"_total_{name}")
                for name, spec in aggregates.items()
            )
        )
        .select(
            slice_key,
            *(
                spec.aggregate(col(f"_total_{name}"))
                .over(cross_slice_window)
                .alias(f"_carried_{name}")
                for name, spec in aggregates.items()
            ),
        )
    )
    partial_df = sliced_df.withColumns(
        {
            name: spec.aggregate(spec.value).over(within_slice_window)
            for name, spec in aggregates.items()
        }
    )
    return (
        partial_df.withColumn("_piece", slice_key)
        .join(broadcast(carry_over_df), "_piece", "left")
        .withColumns(
            {
                name: spec.combine(col(name), col(f"_carried_{name}"))
                for name, spec in aggregates.items()
            }
        )
        .drop(_SLICE, _IS_CUT, *carry_over_df.columns)
    )


def with_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    name: str,
    *,
    descending: bool = False,
) -> DataFrame:
    """Add a 1-based, 64-bit row number within each key."""
    sliced_df = with_slices(df, keys, order)
    numbered_df = with_running_aggregates(
        sliced_df, keys, order, descending=descending, **{name: sum_before(lit(1))}
    )
    return numbered_df.withColumn(name, col(name) + 1)
