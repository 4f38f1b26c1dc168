"""Join a large, skewed fact table to a dimension table of any size."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from searchtrail.session import fits_broadcast, task_count
from searchtrail.sources.scratch import materialize

SALT_COLUMN = "_salt"
_SPLITS_PER_TASK = 4

Lookup = Callable[[DataFrame, DataFrame, Sequence[str], str], DataFrame]


def lookup(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a skew-aware `facts.join(dimension, keys, how)`. Supports inner, left, semi and anti joins.

    Spark broadcasts a dimension under the session's broadcast threshold, so the facts are not shuffled.
    If both sides exceed the threshold, the join is salted to spread each hot key across multiple tasks.
    The salt hashes every column of `facts`, so prune unneeded columns first.
    """
    if fits_broadcast(dimension) or fits_broadcast(facts):
        return facts.join(dimension, list(keys), how)
    hot_keys = HotKeys(facts, keys)
    return (
        hot_keys.spread(facts)
        .join(hot_keys.replicate(dimension), [*keys, SALT_COLUMN], how)
        .drop(SALT_COLUMN)
    )


def make_reusable_lookup(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str]
) -> Lookup:
    """Return a `lookup` for repeated joins of `facts` or its subsets, computing key frequencies only once."""
    return (
        lookup
        if fits_broadcast(dimension) or fits_broadcast(facts)
        else HotKeys(facts, keys).lookup
    )


class HotKeys:
    """Join keys that exceed a quarter of an average task's rows, with the number of salt buckets for each.

    There are fewer than four hot keys per task regardless of the fact table's size, so they can always be broadcast.
    """

    def __init__(self, facts: DataFrame, keys: Sequence[str]):
        # Equal numbers of different widths hash differently, so cast both sides to the fact table's key types.
        self._key = xxhash64(
            *(col(key).try_cast(facts.select(key).schema[0].dataType) for key in keys)
        )
        key_counts_df = facts.groupBy(self._key.alias("_key")).agg(
            count("*").alias("rows")
        )
        num_splits = _SPLITS_PER_TASK * task_count(facts.sparkSession)
        num_salts = ceil(
            col("rows") * num_splits / key_counts_df.agg(F.sum("rows")).scalar()
        )
        self._ways = materialize(
            key_counts_df.select("_key", num_salts.alias("_ways")).filter(
                col("_ways") > 1
            )
        )

    def lookup(
        self, facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str
    ) -> DataFrame:
        """Join the original facts or a subset of them. The precomputed key counts are upper bounds for any subset."""
        if fits_broadcast(dimension) or fits_broadcast(facts):
            return lookup(facts, dimension, keys, how)
        return (
            self.spread(facts)
            .join(self.replicate(dimension), [*keys, SALT_COLUMN], how)
            .drop(SALT_COLUMN)
        )

    def spread(self, facts: DataFrame) -> DataFrame:
        """Salt each fact row with a hash of its values and input partition id.

        This spreads exact duplicates from different partitions while staying deterministic across task retries.
        """
        salt = pmod(xxhash64(spark_partition_id(), *facts.columns), col("_ways"))
        return self._with_ways(facts).select(*facts.columns, salt.alias(SALT_COLUMN))

    def replicate(self, dimension: DataFrame) -> DataFrame:
        """Replicate each hot key's dimension rows once per salt value."""
        salts = explode(sequence(lit(0), col("_ways") - 1))
        return self._with_ways(dimension).select(
            *dimension.columns, salts.alias(SALT_COLUMN)
        )

    def _with_ways(self, df: DataFrame) -> DataFrame:
        keyed_df = df.withColumn("_key", self._key)
        return keyed_df.join(broadcast(self._ways), "_key", "left").fillna({"_ways": 1})
