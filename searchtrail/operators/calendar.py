"""Gap-free date ranges, so that days and weeks without activity still get a row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, sequence, to_date


def with_empty_periods(df: DataFrame, date_col: str, step_days: int = 1) -> DataFrame:
    """Append a date spine from the minimum to the maximum of `date_col`, with all other columns null.

    Grouping by `date_col` afterwards yields a row for every period. The input is scanned twice, so materialize it first.
    """
    dates = sequence(
        F.min(date_col), F.max(date_col), expr(f"INTERVAL {step_days} DAY")
    )
    date_spine_df = df.agg(dates.alias("dates")).select(
        explode("dates").alias(date_col)
    )
    return df.unionByName(date_spine_df, allowMissingColumns=True)


def get_overlapping_dates(
    df: DataFrame, start_time: Column, end_time: Column
) -> list[str]:
    """Return the distinct dates that overlap any row's time range, formatted as date partition names.

    A late-arriving row adds only the dates in its own range.
    """
    dates_df = df.select(
        explode(sequence(to_date(start_time), to_date(end_time))).alias("date")
    ).distinct()
    return [
        date_str
        for (date_str,) in dates_df.select(col("date").cast("string")).collect()
    ]
