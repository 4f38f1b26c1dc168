"""File-level rewrites of plain folder tables, such as those written by `ingest` and the exports.

New files are staged first. Publishing a manifest of file moves then commits the change: any moves left pending
by a failure are completed the next time the table is opened. A rewritten file keeps its name, so a stream
reading the folder does not reprocess its rows. Replaced files are archived in `_superseded`. Only one writer
at a time is supported, and a concurrent reader may see a partially applied commit.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from hashlib import md5
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from searchtrail.session import run_concurrently
from searchtrail.sources import folders
from searchtrail.sources.csv_files import CSV, csv_reader, read_csv
from searchtrail.sources.versioned import VersionedTable
from searchtrail.sources.writers import PARQUET, write_new

FILE_COLUMN = "_file"
_MOVES_FILE = "_moves.json"


class FolderTable:
    """A table of the CSV files under `path`, falling back to Parquet. Each file is treated as a partition."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        folders.require_paths(spark, path)
        self.spark = spark
        self.path = folders.qualify_path(spark, path)
        self.schema = schema
        self._carry_out_moves()
        self.file_format = (
            CSV if read_csv(spark, path, "line string").inputFiles() else PARQUET
        )

    @property
    def partition_of_row(self) -> Column:
        return col(FILE_COLUMN)

    def read(self, files: Iterable[str] | None = None) -> DataFrame:
        """Read rows with their source file path in `FILE_COLUMN`.

        Explicitly listed Parquet files are read with their merged schema, so a rewrite preserves all columns.
        """
        paths = [self.path] if files is None else list(map(unquote, files))
        if self.file_format == CSV:
            reader = csv_reader(self.spark, self.schema)
        else:
            reader = (
                self.spark.read.option("mergeSchema", True)
                if files
                else self.spark.read.schema(self.schema)
            )
        df = (
            reader.format(self.file_format.name)
            .option("recursiveFileLookup", True)
            .load(paths)
        )
        return df.withColumn(FILE_COLUMN, col("_metadata.file_path"))

    def replace(
        self,
        df: DataFrame,
        files: Iterable[str],
        along_with: Mapping[str, str] | None = None,
    ) -> None:
        """Rewrite each file with the rows whose `FILE_COLUMN` matches it, and archive files with no matching rows.

        `along_with` holds additional renames, from hidden paths to new paths, that are part of the same commit.
        """
        self.commit(self.stage(df), files, along_with)

    def keep_only(
        self,
        df: DataFrame,
        files: Iterable[str],
        along_with: Mapping[str, str] | None = None,
    ) -> None:
        """Like `replace`, for rows that were only filtered: each task rewrites the files it reads, without a shuffle.

        Only files split across several tasks are repartitioned, so that each remains a single file.
        """
        staging_dir = self._write(df.withColumn(FILE_COLUMN, F.md5(FILE_COLUMN)))
        part_counts = Counter(
            part.split("/")[1]
            for part in folders.glob_suffixes(
                self.spark, staging_dir, f"/{FILE_COLUMN}=*/part-*"
            )
        )
        if split_partitions := [
            name for name, count in part_counts.items() if count > 1
        ]:
            compacted_dir = self.stage(
                df.filter(
                    F.md5(FILE_COLUMN).isin(
                        *map(folders.partition_value, split_partitions)
                    )
                )
            )
            for name in split_partitions:
                folders.swap_in_folder(
                    self.spark, f"{compacted_dir}/{name}", f"{staging_dir}/{name}"
                )
        self.commit(staging_dir, files, along_with)

    def stage(self, df: DataFrame, sort_by: Sequence[str] = ()) -> str:
        """Write one file per `FILE_COLUMN` value to a hidden staging folder and return its path."""
        return self._write(
            df.withColumn(FILE_COLUMN, F.md5(FILE_COLUMN))
            .repartition(FILE_COLUMN)
            .sortWithinPartitions(FILE_COLUMN, *sort_by)
        )

    def read_staged(self, staging_dir: str) -> DataFrame:
        if self.file_format == CSV:
            return read_csv(self.spark, staging_dir, self.schema)
        return self.spark.read.schema(self.schema).parquet(staging_dir)

    def commit(
        self,
        staging_dir: str,
        files: Iterable[str],
        along_with: Mapping[str, str] | None = None,
    ) -> None:
        part_files = folders.glob_suffixes(
            self.spark, staging_dir, f"/{FILE_COLUMN}=*/part-*"
        )
        staged_by_hash = {
            folders.partition_value(part.split("/")[1]): f"{staging_dir}{part}"
            for part in part_files
        }
        moves = [
            (staged_by_hash.get(md5(file.encode()).hexdigest()), unquote(file))
            for file in files
        ]
        folders.publish_text(
            self.spark,
            self.path,
            _MOVES_FILE,
            json.dumps([*moves, *(along_with or {}).items()]),
        )
        self._carry_out_moves()

    def superseded_folders(self) -> list[str]:
        """List the folders holding replaced and orphaned files. Retention is left to the storage owner."""
        suffixes = folders.glob_suffixes(
            self.spark, self.path, "/{_superseded,_staged,_draft-*}"
        )
        return [f"{self.path}{suffix}" for suffix in suffixes]

    def _write(self, hashed_df: DataFrame) -> str:
        staging_dir = f"{self.path}/_staged/{uuid4().hex}"
        single_file_format = self.file_format._replace(
            options={**self.file_format.options, "maxRecordsPerFile": 0}
        )
        write_new(hashed_df, staging_dir, [FILE_COLUMN], single_file_format)
        return staging_dir

    def _carry_out_moves(self) -> None:
        if folders.exists(self.spark, manifest_path := f"{self.path}/{_MOVES_FILE}"):
            moves = json.loads(folders.read_text(self.spark, manifest_path))
            run_concurrently(
                self.spark, *(partial(self._move, *move) for move in moves)
            )
            folders.archive_folder(self.spark, manifest_path, self.path)

    def _move(self, staged_path: str | None, target_path: str) -> None:
        if staged_path and not folders.exists(self.spark, staged_path):
            return
        if folders.exists(self.spark, target_path):
            folders.archive_folder(
                self.spark, folders.qualify_path(self.spark, target_path), self.path
            )
        if staged_path:
            folders.rename(self.spark, staged_path, target_path)


StoredTable = FolderTable | VersionedTable


def open_table(spark: SparkSession, path: str, schema: str) -> StoredTable:
    """Open an existing table as a `VersionedTable` if it has a commit log, otherwise as a `FolderTable`."""
    if folders.exists(spark, f"{path}/_commits"):
        return VersionedTable.existing(spark, path)
    return FolderTable(spark, path, schema)
