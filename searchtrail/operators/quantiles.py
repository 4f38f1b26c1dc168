"""Exact quantiles of large groups without a full sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, floor, lit, log1p, signum

from searchtrail.operators.lookup import lookup
from searchtrail.operators.ordered import (
    sum_before,
    with_running_aggregates,
    with_slices,
)
from searchtrail.sources.scratch import materialize

# Log-scale bins are about 3% wide, so fewer than 3,000 of them cover the 64-bit range.
_BINS_PER_LOG_UNIT = 32


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return, per group and `percent`, the smallest value whose cumulative frequency reaches that percentage.

    The first scan builds a small histogram per group and finds the bin containing each target rank. The second
    scan filters to those bins, so only their values are sorted. Keys and values must be non-null.
    """
    bin_index = signum(value_col) * floor(log1p(F.abs(value_col)) * _BINS_PER_LOG_UNIT)
    binned_df = df.select(*keys, value_col, bin_index.cast("int").alias("band"))

    group_window = Window.partitionBy(*keys)
    rank_in_group = expr("(group_rows * percent + 99) div 100")
    target_bins_df = (
        binned_df.groupBy(*keys, "band")
        .agg(count("*").alias("rows"))
        .withColumn("group_rows", F.sum("rows").over(group_window))
        .withColumn(
            "rows_before",
            F.sum("rows").over(group_window.orderBy("band")) - col("rows"),
        )
        .withColumn("percent", explode(lit(list(percentiles))))
        .withColumn("rank", rank_in_group - col("rows_before"))
        .filter(col("rank").between(1, col("rows")))
        .select(*keys, "band", "percent", "rank")
    )
    candidates_df = materialize(
        lookup(binned_df, materialize(target_bins_df), [*keys, "band"], "inner")
        .groupBy(*keys, "percent", "rank", value_col)
        .agg(count("*").alias("rows"))
    )
    quantile_keys = [*keys, "percent"]
    sliced_df = with_slices(candidates_df, quantile_keys, [value_col])
    return (
        with_running_aggregates(
            sliced_df, quantile_keys, [value_col], rows_before=sum_before(col("rows"))
        )
        .filter((col("rank") - col("rows_before")).between(1, col("rows")))
        .select(*quantile_keys, value_col)
    )
