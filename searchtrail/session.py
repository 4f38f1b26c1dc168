"""Spark session setup and helpers that depend on the session."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_CONCURRENT_ACTIONS = 8


def cluster_session(app_name: str = "searchtrail") -> SparkSession:
    """Return the session configured by `spark-submit`. No job depends on the session time zone."""
    return SparkSession.builder.appName(app_name).getOrCreate()


def local_session(
    cores: int, memory: str = "8g", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a local-mode session with one shuffle partition per core and the Spark UI disabled."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
        # Listing local files on the driver is faster than launching a listing job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("searchtrail")
    return builder.config(map={**defaults, **(overrides or {})}).getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def is_single_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame through Arrow, so reading it does not start Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def task_count(spark: SparkSession) -> int:
    """Return the task count for heavy stages: the shuffle partition count, capped at two per core in local mode."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        min(shuffle_partitions, 2 * spark.sparkContext.defaultParallelism)
        if is_single_machine(spark)
        else shuffle_partitions
    )


def repartition_to_cores(df: DataFrame) -> DataFrame:
    """Ensure at least one partition per core, to parallelize expensive per-row work."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def get_broadcast_threshold(spark: SparkSession) -> int:
    """`spark.sql.autoBroadcastJoinThreshold` in bytes."""
    return spark._jconf.autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size, as shown by `explain("cost")`, is within the broadcast threshold."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(size_bytes)) <= get_broadcast_threshold(df.sparkSession)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so straggler tasks do not leave the cluster idle."""
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [pool.submit(inherit_properties(action)) for action in actions]
        return [future.result() for future in futures]
