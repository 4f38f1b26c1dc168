"""Versioned Parquet tables with atomic partition updates.

Overwriting a directory in place loses rows if the job fails midway. Instead, a job writes new files alongside
the old ones and then publishes a small commit file listing the live directories. Readers use the latest
commit, so they never see a partial update, and unchanged partitions are not rewritten. Each commit also
records its batch, which makes batch replays idempotent. Only one writer per table is supported at a time.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit

from searchtrail.sources import folders
from searchtrail.sources.writers import Batch, rebalance_for_write

DEFAULT_BUCKETS = 8
# Used to disable the _SUCCESS marker, since partition directories should contain only data files.
_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class Partitioning(NamedTuple):
    """A partition column name and the SQL expression that computes its value.

    Set `many` to rebalance rows by partition before writing. With few partitions, the shuffle is not worth it.
    """

    name: str
    expression: str
    many: bool = False


UNPARTITIONED = Partitioning("part", "'all'")


def by_date(column: str) -> Partitioning:
    return Partitioning("event_date", f"to_date({column})", many=True)


def by_month(column: str) -> Partitioning:
    return Partitioning("event_month", f"left(cast(to_date({column}) as string), 7)")


def by_hash(column: str, buckets: int = DEFAULT_BUCKETS) -> Partitioning:
    return Partitioning("bucket", f"pmod(xxhash64({column}), {buckets})", many=True)


class VersionedTable:
    """A versioned table at `path`. For an existing table, stored metadata overrides `schema` and `partitioning`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partitioning: Partitioning = UNPARTITIONED,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partitioning = partitioning
        self.version = 0
        self._live: dict[str, list[str]] = {}
        self._batches: dict[str, int] = {}
        if commits := folders.names(spark, f"{path}/_commits"):
            state = json.loads(
                folders.read_text(spark, f"{path}/_commits/{commits[-1]}")
            )
            self.schema = state["schema"]
            self.partitioning = Partitioning(*state["partitioning"])
            self.version = state["version"]
            self._live = state["live"]
            self._batches = state["batches"]

    @classmethod
    def existing(cls, spark: SparkSession, path: str) -> VersionedTable:
        table = cls(spark, path, schema="")
        if not table.version:
            raise FileNotFoundError(f"{path} is not a versioned table")
        return table

    @property
    def partitions(self) -> list[str]:
        return sorted(self._live)

    @property
    def partition_of_row(self) -> Column:
        return coalesce(expr(self.partitioning.expression).cast("string"), lit("none"))

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in `df`, one per date, month or bucket."""
        return [
            value for (value,) in df.select(self.partition_of_row).distinct().collect()
        ]

    def last_batch(self, writer: str) -> int | None:
        return self._batches.get(writer)

    def has_applied(self, batch: Batch) -> bool:
        last_batch_number = self.last_batch(batch.writer)
        return last_batch_number is not None and batch.number <= last_batch_number

    def live_folders(self, partitions: Iterable[str] | None = None) -> list[str]:
        selected_partitions = self._live if partitions is None else partitions
        return [
            f"{self.path}/{folder}"
            for value in selected_partitions
            for folder in self._live.get(value, [])
        ]

    def superseded_folders(self) -> list[str]:
        """List directories that no current or future commit references. Cleanup is left to the storage owner."""
        live_paths = set(self.live_folders())
        next_prefix = self._next_write_prefix()
        write_dirs = [
            f"{self.path}/{name}"
            for name in folders.names(self.spark, self.path)
            if "v0" < name < next_prefix
        ]
        stored_paths = [
            f"{path}/{name}"
            for path in write_dirs
            for name in folders.names(self.spark, path)
        ]
        return [folder for folder in stored_paths if folder not in live_paths]

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        return self._scan(self.live_folders(partitions))

    def append(self, df: DataFrame, batch: Batch | None = None) -> list[str]:
        """Append `df` unless `batch` is already committed. Return its partition values in either case."""
        if batch and self.has_applied(batch):
            return self.partitions_of(df)
        staged = self.stage(df)
        self.commit(staged, batch=batch)
        return list(staged)

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[str] | None = None,
        batch: Batch | None = None,
    ) -> None:
        """Atomically truncate `partitions` (default: all) and append `df`, which may also span other partitions."""
        self.commit(
            self.stage(df), self.partitions if partitions is None else partitions, batch
        )

    def stage(
        self,
        df: DataFrame,
        *,
        sort_by: Sequence[str] = (),
        split_by: Sequence[str] = (),
        into: str | None = None,
    ) -> dict[str, str]:
        """Write `df` without committing it and return the staged directory for each partition.

        `sort_by` sorts rows within each task, without a shuffle. `split_by` lists extra columns that split the
        output into separate files and are not stored. If all rows belong to one existing partition, pass it as
        `into` to write them directly and avoid a full sort in each task.
        """
        write_dir = f"{self._next_write_prefix()}-{uuid4().hex[:8]}"
        if into is not None:
            folder = f"{write_dir}/{self._live[into][0].rpartition('/')[2]}"
            df.write.option(_SUCCESS_MARKER_SETTING, False).parquet(
                f"{self.path}/{folder}"
            )
            return {into: folder}
        partition_cols = [self.partitioning.name, *split_by]
        output_df = df.withColumn(self.partitioning.name, self.partition_of_row)
        if sort_by:
            output_df = output_df.sortWithinPartitions(*partition_cols, *sort_by)
        elif self.partitioning.many or split_by:
            output_df = rebalance_for_write(output_df, partition_cols)
        output_df.write.partitionBy(*partition_cols).parquet(f"{self.path}/{write_dir}")
        partition_dirs = folders.partitions(
            self.spark, f"{self.path}/{write_dir}", self.partitioning.name
        )
        return {value: f"{write_dir}/{name}" for value, name in partition_dirs.items()}

    def read_staged(self, staged: dict[str, str]) -> DataFrame:
        return self._scan([f"{self.path}/{folder}" for folder in staged.values()])

    def commit(
        self,
        staged: dict[str, str],
        replaces: Iterable[str] = (),
        batch: Batch | None = None,
    ) -> None:
        """Atomically drop the partitions in `replaces` and add the staged directories."""
        replaced_partitions = set(replaces)
        live = {
            value: paths
            for value, paths in self._live.items()
            if value not in replaced_partitions
        }
        for value, folder in staged.items():
            live[value] = [*live.get(value, []), folder]
        batches = (
            {**self._batches, batch.writer: batch.number} if batch else self._batches
        )
        version = self.version + 1
        state = dict(
            version=version,
            schema=self.schema,
            partitioning=self.partitioning,
            live=live,
            batches=batches,
        )
        folders.publish_text(
            self.spark,
            f"{self.path}/_commits",
            f"{version:012d}.json",
            json.dumps(state),
        )
        self.version, self._live, self._batches = version, live, batches

    def _next_write_prefix(self) -> str:
        return f"v{self.version + 1:09d}"

    def _scan(self, paths: list[str]) -> DataFrame:
        return (
            self.spark.read.schema(self.schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )
