"""Select the top-ranked rows in each group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct, when


def top_k(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows per group with their 1-based `position`.

    Spark also applies the limit before the shuffle, so a group's task receives at most `k` rows from
    each upstream task, regardless of the group's size.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).filter(col("position") <= k)


def max_by_count(count: Column, *columns: str) -> Column:
    """Build an aggregate that returns the row with the highest count, as a struct of `count` and `columns`.

    Ties are broken by `columns` in ascending order, nulls last. Rows with a null count are ignored.
    """
    tie_breakers = [
        expr for name in columns for expr in (col(name).isNull(), col(name))
    ]
    return F.min(
        when(count.isNotNull(), struct(-count, *tie_breakers, count.alias("count")))
    )
