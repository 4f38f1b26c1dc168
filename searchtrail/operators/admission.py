"""First-come, first-served deduplication across multiple unique keys."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, least, lit, when
from pyspark.sql.types import BooleanType, StructField, StructType

from searchtrail.operators.lookup import lookup
from searchtrail.session import task_count
from searchtrail.sources.scratch import materialize, materialize_counted

# Number of rows that fit comfortably in one task's memory.
BLOCK_ROWS = 1_000_000
# Only conflict chains that span blocks stay unresolved, so each pass merges this many blocks into one.
_FAN_IN = 16


def resolve_claims_in_order(
    claims_df: DataFrame, order: str, keys: Sequence[str], block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return the claims that would be accepted if processed sequentially with a unique constraint on each key.

    A claim is accepted if no earlier *accepted* claim holds any of its keys. Rejected claims reserve no keys,
    so ranking each key independently would be incorrect. `order` must be unique and keys must be non-null.

    Claims without conflicts are accepted using aggregation alone. The rest are range-partitioned by `order`
    into blocks, initially one per task. Each block resolves the claims that do not depend on an earlier block,
    including conflict chains of any length. Claims that conflict with an accepted claim are then dropped from
    all blocks, and unresolved claims are reprocessed in fewer blocks of at most `block_rows` rows.
    """
    pending_df, pending_count = materialize_counted(claims_df.select(order, *keys))
    decision_schema = StructType(
        [*pending_df.schema, StructField("won", BooleanType())]
    )
    accepted_df = pending_df.limit(0)
    num_blocks = task_count(claims_df.sparkSession)
    while pending_count:
        num_blocks = max(num_blocks, math.ceil(pending_count / block_rows))
        flagged_df = materialize(_with_key_conflicts(pending_df, order, keys))
        decisions_df = materialize(
            flagged_df.filter("contested")
            .repartitionByRange(num_blocks, order)
            .sortWithinPartitions(order)
            .mapInArrow(
                partial(_resolve_block, order=order, keys=list(keys)), decision_schema
            )
        )
        newly_accepted_df = decisions_df.filter("won").drop("won")
        pending_df = decisions_df.filter("not won").drop("won")
        accepted_df = accepted_df.unionByName(newly_accepted_df).unionByName(
            flagged_df.filter("not contested").select(order, *keys)
        )
        for key in keys:
            pending_df = lookup(
                pending_df, newly_accepted_df.select(key), [key], "left_anti"
            )
        pending_df, pending_count = materialize_counted(pending_df.select(order, *keys))
        num_blocks //= _FAN_IN
    return accepted_df


def _with_key_conflicts(
    claims_df: DataFrame, order: str, keys: Sequence[str]
) -> DataFrame:
    """Add `first_rival` (the earliest claim on any of the row's keys) and `contested` (any key is duplicated)."""
    flagged_df = claims_df.withColumns(
        {"first_rival": col(order), "contested": lit(False)}
    )
    for key in keys:
        duplicate_keys_df = (
            claims_df.groupBy(key)
            .agg(when(count("*") > 1, F.min(order)).alias("first"))
            .dropna()
        )
        conflict_cols = {
            "first_rival": least("first_rival", "first"),
            "contested": col("contested") | isnotnull("first"),
        }
        flagged_df = (
            lookup(flagged_df, duplicate_keys_df, [key])
            .withColumns(conflict_cols)
            .drop("first")
        )
    return flagged_df


def _resolve_block(
    batches: Iterator[pa.RecordBatch], order: str, keys: list[str]
) -> Iterator[pa.RecordBatch]:
    """Drop rejected claims and set `won` to true for accepted claims and false for unresolved ones."""
    accepted_keys = set()
    unresolved_keys = set()
    block_start = None
    for batch in batches:
        decisions = []
        for position, first_conflict, *key_values in zip(
            *(batch[name].to_pylist() for name in [order, "first_rival", *keys])
        ):
            if block_start is None:
                block_start = position
            claim_keys = set(enumerate(key_values))
            if claim_keys & accepted_keys:
                decisions.append(None)
            elif first_conflict < block_start or claim_keys & unresolved_keys:
                unresolved_keys |= claim_keys
                decisions.append(False)
            else:
                accepted_keys |= claim_keys
                decisions.append(True)
        is_accepted = pa.array(decisions, pa.bool_())
        yield batch.select([order, *keys]).append_column("won", is_accepted).filter(
            is_accepted.is_valid()
        )
