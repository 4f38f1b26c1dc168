"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import accumulate
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, monotonically_increasing_id, shiftright

from searchtrail.session import is_single_machine
from searchtrail.sources.folders import RunOwnedFolder
from searchtrail.sources.writers import observe_row_count

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# `monotonically_increasing_id` stores the row index in the lower bits and the partition ID in the upper bits.
_INDEX_BITS = 33


def checkpoint_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single-machine session may go without one."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not is_single_machine(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="searchtrail-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{checkpoint_root(spark)}/{spark.sparkContext.applicationId}/{prefix}-{uuid4().hex[:12]}"


def create_sandbox(spark: SparkSession, prefix: str) -> RunOwnedFolder:
    """Return a scratch folder for disposable table copies, where superseded files may also be deleted."""
    return RunOwnedFolder(spark, scratch_folder(spark, prefix))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse and unpersist it on exit. Lineage is preserved, so lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage, with lower latency than `materialize`."""
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, enabling accurate size statistics and column pruning."""
    folder = scratch_folder(rows.sparkSession, "step")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    observed_df, get_row_count = observe_row_count(rows)
    return materialize(observed_df), get_row_count()


def with_ids(rows: DataFrame, name: str) -> DataFrame:
    """Add unique, monotonically increasing IDs. They are materialized, so a retry cannot change them."""
    return materialize(rows.withColumn(name, monotonically_increasing_id()))


def with_dense_ids(rows: DataFrame, name: str) -> DataFrame:
    """Like `with_ids`, but with consecutive 32-bit IDs starting at 0."""
    indexed_df = with_ids(rows, name)
    partition_id = shiftright(name, _INDEX_BITS)
    row_index = col(name) % (1 << _INDEX_BITS)
    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=0,
    )
    return indexed_df.withColumn(
        name,
        (get(lit(list(offsets)), partition_id.cast("int")) + row_index).cast("int"),
    )
