"""Listing, renaming and small-file I/O on any file system that Spark supports (HDFS, S3A, local)."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class StorageUsage(NamedTuple):
    files: int
    size: int


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _is_data_name(name: str) -> bool:
    return not name.startswith(("_", "."))


def parent_path(path: str) -> str:
    return path.rpartition("/")[0]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that paths can be compared."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_paths(spark: SparkSession, *paths: str) -> None:
    """Fail fast on a missing path, so a mistyped input cannot overwrite valid output with an empty result."""
    for path in paths:
        if not exists(spark, path):
            raise FileNotFoundError(f"{path} does not exist")


def paths_if_exists(spark: SparkSession, path: str) -> list[str]:
    """Return `[path]` if it exists, otherwise `[]`, so that readers treat a missing folder as empty."""
    return [path] if exists(spark, path) else []


def read_parquet(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read only the schema's columns, in order, from a Parquet folder. A missing folder reads as empty."""
    struct_type = StructType.fromDDL(schema)
    return (
        spark.read.schema(struct_type)
        .parquet(*paths_if_exists(spark, folder))
        .select(struct_type.names)
    )


def create(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def names(spark: SparkSession, folder: str) -> list[str]:
    """Return the folder's sorted entry names, excluding hidden ones, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(
        filter(
            _is_data_name,
            (entry.getPath().getName() for entry in fs.listStatus(hadoop_path)),
        )
    )


def partition_value(name: str) -> str:
    """Return the decoded value of a `column=value` folder name. Other names are returned unchanged."""
    return unquote(name.partition("=")[2]) if "=" in name else name


def partitions(spark: SparkSession, folder: str, column: str) -> dict[str, str]:
    """Map partition values to their `column=value` folder names, in ascending order."""
    return {
        partition_value(name): name
        for name in names(spark, folder)
        if name.startswith(f"{column}=")
    }


def get_storage_usage(spark: SparkSession, *folders: str) -> StorageUsage:
    """Return the file count and total size in bytes of the folders."""
    resolved_paths = (_get_filesystem_and_path(spark, folder) for folder in folders)
    summaries = [
        fs.getContentSummary(hadoop_path) for fs, hadoop_path in resolved_paths
    ]
    return StorageUsage(
        sum(summary.getFileCount() for summary in summaries),
        sum(summary.getLength() for summary in summaries),
    )


def glob_suffixes(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths matching a glob such as `/year=*/month=*`, as suffixes to append to `folder`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, f"{folder}{pattern}")
    split_paths = [
        entry.getPath().toString().split("/")
        for entry in fs.globStatus(hadoop_path) or []
    ]
    return [
        "".join(f"/{name}" for name in parts[len(parts) - pattern.count("/") :])
        for parts in split_paths
    ]


class RunOwnedFolder:
    """A uniquely named folder that contains only files created by this run.

    The library never deletes files outside such a folder.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        self.spark = spark
        self.path = f"{prefix}-{uuid4().hex}"

    def discard(self, *paths: str) -> None:
        for path in paths:
            if not f"{qualify_path(self.spark, path)}/".startswith(
                f"{qualify_path(self.spark, self.path)}/"
            ):
                raise ValueError(f"{path} was not made by this run")
            fs, hadoop_path = _get_filesystem_and_path(self.spark, path)
            fs.delete(hadoop_path, True)


@contextmanager
def draft(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a hidden temporary path under `parent`, and delete anything left there on exit."""
    folder = RunOwnedFolder(spark, f"{parent}/_draft")
    try:
        yield folder.path
    finally:
        folder.discard(folder.path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, failing if the target already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, target)
    if not fs.exists(hadoop_path.getParent()):
        fs.mkdirs(hadoop_path.getParent())
    if fs.exists(hadoop_path):
        raise FileExistsError(f"{target} already exists")
    if not fs.rename(_get_filesystem_and_path(spark, source)[1], hadoop_path):
        raise OSError(f"cannot rename {source} to {target}")


def archive_folder(spark: SparkSession, path: str, table: str) -> None:
    """Move a path to the table's `_superseded` folder, hiding it from readers without deleting it."""
    rename(
        spark, path, f"{table}/_superseded/{uuid4().hex[:12]}{path.removeprefix(table)}"
    )


def swap_in_folder(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder, first archiving the target if it exists."""
    if exists(spark, target):
        archive_folder(spark, target, parent_path(target))
    rename(spark, source, target)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def publish_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Create a text file atomically, so readers never see a partial write."""
    with draft(spark, folder) as temp_path:
        fs, hadoop_path = _get_filesystem_and_path(spark, temp_path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(text.encode())
        rename(spark, temp_path, f"{folder}/{name}")
