"""Idempotent writes to plain directories, safe to retry without losing or duplicating rows.

Data is written to a hidden staging directory and renamed into place once complete. Replaced data is archived
under `_superseded`, which readers ignore.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

from searchtrail.session import run_concurrently
from searchtrail.sources import folders


class Batch(NamedTuple):
    """A batch identifier: the writer ID and a monotonically increasing batch number for that writer."""

    writer: str
    number: int

    @property
    def folder(self) -> str:
        return f"batch={self.writer}-{self.number}"


class FileFormat(NamedTuple):
    name: str
    options: Mapping[str, object]


PARQUET = FileFormat("parquet", {})


def observe_row_count(rows: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
    """Return an observed DataFrame and a row count getter. Call the getter only after writing the DataFrame."""
    observation = Observation()
    return (
        rows.observe(observation, count("*").alias("rows")),
        lambda: observation.get["rows"],
    )


def rebalance_for_write(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance for a partitioned write: small partitions get one file and large ones are split across tasks."""
    return rows.hint("rebalance", *partition_by)


def write_new(
    rows: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    file_format: FileFormat = PARQUET,
) -> int:
    """Write a folder that does not exist yet, and return the row count."""
    observed_df, get_row_count = observe_row_count(rows)
    observed_df.write.format(file_format.name).options(
        **file_format.options
    ).partitionBy(*partition_by).save(folder)
    return get_row_count()


def replace_folder(
    rows: DataFrame, folder: str, file_format: FileFormat = PARQUET
) -> int:
    """Overwrite `folder` with `rows` and return the row count. A failed write leaves existing data intact."""
    with folders.draft(rows.sparkSession, folders.parent_path(folder)) as staging_dir:
        row_count = write_new(rows, staging_dir, file_format=file_format)
        folders.swap_in_folder(rows.sparkSession, staging_dir, folder)
    return row_count


def append_batch(
    rows: DataFrame,
    table: str,
    name: str,
    partition_by: Sequence[str] = (),
    file_format: FileFormat = PARQUET,
    *,
    supersede: bool = False,
) -> int:
    """Append `rows` to a partitioned table, in a subdirectory `name` (`column=value`) of each partition.

    A retried batch is assumed to contain the same rows and publishes only the missing partitions, so streaming
    readers see no duplicates. With `supersede`, it replaces the entire previous attempt instead.
    """
    spark = rows.sparkSession
    partition_glob = "".join(f"/{column}=*" for column in partition_by)

    def publish(source: str, target: str) -> None:
        if not folders.exists(spark, target):
            folders.rename(spark, source, target)

    with folders.draft(spark, table) as staging_dir:
        row_count = write_new(rows, staging_dir, partition_by, file_format)
        for previous_dir in (
            folders.glob_suffixes(spark, table, f"{partition_glob}/{name}")
            if supersede
            else []
        ):
            folders.archive_folder(spark, f"{table}{previous_dir}", table)
        partition_dirs = folders.glob_suffixes(spark, staging_dir, partition_glob)
        run_concurrently(
            spark,
            *(
                partial(publish, f"{staging_dir}{part}", f"{table}{part}/{name}")
                for part in partition_dirs
            ),
        )
    return row_count
