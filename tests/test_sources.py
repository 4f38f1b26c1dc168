"""Test storage round trips and recovery from interrupted writes."""

import random
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import expr

from searchtrail.operators.merge import insert_new, upsert
from searchtrail.session import create_local_dataframe
from searchtrail.sources import folders
from searchtrail.sources.endpoints import Endpoint
from searchtrail.sources.scratch import checkpoint_root, scratch_folder
from searchtrail.sources.versioned import Partitioning, VersionedTable
from searchtrail.sources.writers import Batch, append_batch, replace_folder, write_new
from tests.support import collect_sorted_rows, stopping_at

SCHEMA = "key string, day int, value int"


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_dataframe(spark, values, SCHEMA)


@pytest.fixture
def open_table(spark, folder):
    return lambda: VersionedTable(
        spark, folder, SCHEMA, Partitioning("of_day", "day", many=True)
    )


def test_failed_overwrite_preserves_existing_data(spark, folder, rows):
    replace_folder(rows(("a", 1, 1)), f"{folder}/month=1")
    with pytest.raises(Exception, match="broken"):
        replace_folder(
            spark.range(1).select(expr("if(id = 0, raise_error('broken'), id)")),
            f"{folder}/month=1",
        )
    assert collect_sorted_rows(folders.read_parquet(spark, folder, SCHEMA)) == [
        ("a", 1, 1)
    ]

    replace_folder(rows(("b", 2, 2)), f"{folder}/month=1")
    assert collect_sorted_rows(folders.read_parquet(spark, folder, SCHEMA)) == [
        ("b", 2, 2)
    ]
    assert list(Path(folder).glob("_superseded/*/month=1/*.parquet"))


def test_retry_completes_partially_published_batch(spark, folder, rows):
    batch_df = rows(("a", 1, 1), ("b", 2, 2), ("c", None, 3))
    with stopping_at(folders, "rename", after_calls=1):
        append_batch(batch_df, folder, "batch=1", ["day"])
    published_files = set(folders.read_parquet(spark, folder, SCHEMA).inputFiles())
    append_batch(batch_df, folder, "batch=1", ["day"])
    stored_df = folders.read_parquet(spark, folder, SCHEMA)
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(batch_df)
    assert published_files and published_files < set(stored_df.inputFiles())


def test_superseding_batch_fully_replaces_previous_attempt(spark, folder, rows):
    append_batch(rows(("old", 1, 0)), folder, "load=1", ["day"])
    append_batch(rows(("a", 1, 1), ("b", 2, 2)), folder, "load=2", ["day"])
    append_batch(rows(("c", 2, 3)), folder, "load=2", ["day"], supersede=True)
    assert collect_sorted_rows(folders.read_parquet(spark, folder, SCHEMA)) == [
        ("c", 2, 3),
        ("old", 1, 0),
    ]


def test_upsert_rewrites_only_affected_partitions(open_table, rows):
    open_table().append(rows(("a", 1, 1), (None, 2, 2), ("c", 2, 3), ("d", None, 4)))
    unaffected_folders = open_table().live_folders(["1", "none"])
    upsert(open_table(), rows((None, 2, 20), ("e", 3, 5)), ["key"])
    table = open_table()
    assert collect_sorted_rows(table.read(), "key", "value") == [
        (None, 20),
        ("a", 1),
        ("c", 3),
        ("d", 4),
        ("e", 5),
    ]
    assert table.live_folders(["1", "none"]) == unaffected_folders
    table.stage(rows(("still being written", 9, 9)))
    assert [Path(path).name for path in table.superseded_folders()] == ["of_day=2"]


def test_insert_new_preserves_existing_rows(open_table, rows):
    insert_new(open_table(), rows(("a", 1, 1), (None, 1, 2)), ["key"])
    insert_new(open_table(), rows(("a", 1, 10), (None, 1, 20), ("b", 1, 30)), ["key"])
    assert collect_sorted_rows(open_table().read(), "key", "value") == [
        (None, 2),
        ("a", 1),
        ("b", 30),
    ]


def test_batch_append_is_atomic_and_idempotent(open_table, rows):
    with stopping_at(folders, "publish_text"):
        open_table().append(rows(("a", 1, 1)), Batch("loader", 0))
    assert open_table().read().isEmpty()
    for _ in range(2):
        open_table().append(rows(("a", 1, 1)), Batch("loader", 0))
    assert collect_sorted_rows(open_table().read()) == [("a", 1, 1)]


def test_stale_writer_fails_with_commit_conflict(open_table, rows):
    stale_table = open_table()
    open_table().append(rows(("a", 1, 1)))
    with pytest.raises(FileExistsError):
        stale_table.replace(rows(("b", 1, 2)))
    assert collect_sorted_rows(open_table().read()) == [("a", 1, 1)]


def test_endpoint_parsing():
    assert Endpoint.parse("/lake/day=1") == Endpoint.folder("/lake/day=1")
    assert Endpoint.parse("kafka?subscribe=log&x=a:1") == Endpoint(
        "kafka", {"subscribe": "log", "x": "a:1"}
    )


def test_scratch_folder_requires_shared_checkpoint_dir_on_cluster():
    mock_spark = Mock(conf={"spark.checkpoint.dir": "hdfs:///shared/"})
    mock_spark.sparkContext.master = "yarn"
    assert scratch_folder(mock_spark, "job").startswith("hdfs:///shared/")
    mock_spark.conf = {}
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="all executors share"):
        checkpoint_root(mock_spark)
