"""Compaction and bucketing, which change the storage layout without adding or removing searches."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from functools import partial, reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, spark_partition_id

from searchtrail.operators.ordered import with_row_numbers
from searchtrail.session import run_concurrently
from searchtrail.sources import folders, schemas
from searchtrail.sources.csv_files import CSV
from searchtrail.sources.folder_table import FILE_COLUMN, FolderTable, StoredTable
from searchtrail.sources.scratch import materialize
from searchtrail.sources.versioned import DEFAULT_BUCKETS, VersionedTable, by_hash
from searchtrail.sources.writers import rebalance_for_write

TARGET_FILE_BYTES = 128 * 1024 * 1024
ROWS_PER_SORT = 1_000_000

_TIMELINE_SCHEMA = """
    userid string, position bigint, createdat timestamp_ntz, cassandra_timestamp timestamp_ntz,
    keyword string, searchtype string"""


class CompactionResult(NamedTuple):
    partition: str
    files_before: int
    files_after: int


def compact(
    table: StoredTable, target_bytes: int = TARGET_FILE_BYTES
) -> list[CompactionResult]:
    """Compact each partition of a search table into files near the target size, sorted by event time.

    Partitions that already have the target file count are skipped. Row counts are validated before
    the new files replace the old ones in a single commit.
    """
    if target_bytes <= 0:
        raise ValueError("the target file size has to be positive")
    if isinstance(table, FolderTable):
        return _compact_files(table, target_bytes)
    rewrites = run_concurrently(
        table.spark,
        *(
            partial(_rewrite_partition, table, name, target_bytes)
            for name in table.partitions
        ),
    )
    staged = {
        name: folder
        for _, staged_folders in rewrites
        for name, folder in staged_folders.items()
    }
    if staged:
        table.commit(staged, replaces=staged)
    return [result for result, _ in rewrites]


def _compact_files(table: FolderTable, target_bytes: int) -> list[CompactionResult]:
    """Compact each partition's files across batches or loads, merging them into the first few files.

    An export's latest load is skipped because a retry may still need to roll it back. In a CSV lake, only parts of
    the same daily file are merged, and they are read as strings to preserve file names and unparseable timestamps.
    """
    files = sorted(table.read().inputFiles())
    if table.file_format == CSV:
        table = FolderTable(table.spark, table.path, schemas.LAKE_FILE_SCHEMA)
        files = [file for file in files if "/file_name=" in file]
    latest_load = max(
        map(int, re.findall(r"/load_no=(\d+)/", " ".join(files))), default=None
    )
    files_by_partition = defaultdict(list)
    results = []
    for file in files:
        if f"/load_no={latest_load}/" not in file:
            files_by_partition[
                re.sub("(/(batch|load_no)=[^/]*)?/[^/]*$", "", file)
            ].append(file)
    for partition, old_files in files_by_partition.items():
        target_files = old_files[
            : math.ceil(
                folders.get_storage_usage(table.spark, *map(unquote, old_files)).size
                / target_bytes
            )
        ]
        if len(target_files) < len(old_files):
            source_df = table.read(old_files).drop(FILE_COLUMN)
            compacted_df = source_df.repartitionByRange(
                len(target_files), *_sort_columns(source_df)
            )
            staged = table.stage(
                compacted_df.withColumn(
                    FILE_COLUMN, lit(target_files)[spark_partition_id()]
                ),
                _sort_columns(source_df),
            )
            _require_same_count(partition, source_df, table.read_staged(staged))
            table.commit(staged, old_files)
        results.append(CompactionResult(partition, len(old_files), len(target_files)))
    return results


def _sort_columns(df: DataFrame) -> list[str]:
    """Return `createdat`, then the other columns as tiebreakers so a skewed timestamp can span several files."""
    return ["createdat", *df.drop("createdat").columns]


def _partition_and_sort_by_time(df: DataFrame, num_files: int) -> DataFrame:
    """Repartition to one partition per output file, sorted by event time within and across partitions.

    Sorting needs many times more space than the compressed data. Large files are therefore sorted in small ranges,
    which are materialized so that each write task only has to concatenate them.
    """
    sort_columns = _sort_columns(df)
    num_ranges = num_files * max(math.ceil(df.count() / num_files / ROWS_PER_SORT), 1)
    sorted_df = df.repartitionByRange(num_ranges, *sort_columns).sortWithinPartitions(
        *sort_columns
    )
    if num_ranges == num_files:
        return sorted_df
    read_parquet = df.sparkSession.read.schema(df.schema).parquet
    ranges_by_file = defaultdict(list)
    range_paths = sorted(materialize(sorted_df).inputFiles())
    for index, path in enumerate(range_paths):
        ranges_by_file[index * num_files // len(range_paths)].append(
            read_parquet(unquote(path))
        )
    # Start with an empty scan, since Spark would run a union of only single-partition inputs as one task.
    return reduce(
        DataFrame.union,
        (
            reduce(DataFrame.union, range_dfs).coalesce(1)
            for range_dfs in ranges_by_file.values()
        ),
        read_parquet(),
    )


def _require_same_count(
    partition: str, source_df: DataFrame, compacted_df: DataFrame
) -> None:
    if (actual := compacted_df.count()) != (expected := source_df.count()):
        raise RuntimeError(
            f"compacting {partition} gave {actual} rows instead of {expected}; it was not replaced"
        )


def _rewrite_partition(
    table: VersionedTable, partition: str, target_bytes: int
) -> tuple[CompactionResult, dict[str, str]]:
    usage = folders.get_storage_usage(table.spark, *table.live_folders([partition]))
    num_files = math.ceil(usage.size / target_bytes)
    if num_files == usage.files:
        return CompactionResult(partition, num_files, num_files), {}

    source_df = table.read([partition])
    staged = table.stage(
        _partition_and_sort_by_time(source_df, num_files), into=partition
    )
    compacted_df = table.read_staged(staged)
    _require_same_count(partition, source_df, compacted_df)
    return (
        CompactionResult(partition, usage.files, len(compacted_df.inputFiles())),
        staged,
    )


def timeline_table(
    spark: SparkSession, folder: str, buckets: int = DEFAULT_BUCKETS
) -> VersionedTable:
    return VersionedTable(spark, folder, _TIMELINE_SCHEMA, by_hash("userid", buckets))


def write_timeline(
    events: DataFrame, folder: str, buckets: int = DEFAULT_BUCKETS
) -> None:
    """Write each user's searches, numbered newest first and hash-partitioned by user into `buckets` folders.

    A typical user's rows are stored in one file. A very high-volume user's rows are split into contiguous ranges.
    """
    numbered = with_row_numbers(
        events,
        ["userid"],
        ["createdat", "cassandra_timestamp"],
        "position",
        descending=True,
    )
    table = timeline_table(events.sparkSession, folder, buckets)
    bucketed = rebalance_for_write(
        numbered.withColumn("bucket", table.partition_of_row), ["bucket"]
    )
    table.commit(
        table.stage(bucketed, sort_by=["userid", "position"]), replaces=table.partitions
    )
