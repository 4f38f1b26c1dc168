"""Tests for user erasure failure handling and the resulting on-disk state. All users are synthetic."""

from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when
from searchtrail.session import create_local_dataframe, settings
from searchtrail.sources import folder_table, schemas
from searchtrail.sources.folders import RunOwnedFolder
from searchtrail.sources.tables import read_table
from searchtrail.sources.versioned import VersionedTable
from searchtrail.website import erasure
from tests.support import (
    NO_BROADCAST_CONF,
    counting_table_reads,
    create_events_df,
    get_query_plan,
    collect_sorted_rows,
)


def find_files_containing_user(root: str, userid: str) -> list[Path]:
    file_contents = {path: path.read_text() for path in Path(root).rglob("part-*.csv")}
    file_contents |= {
        path: str(pq.ParquetFile(path).read().to_pylist())
        for path in Path(root).rglob("part-*.parquet")
    }
    return [path for path, text in file_contents.items() if userid in text]


@pytest.mark.parametrize(
    "bytes_per_task, shuffles", [("128m", [False]), ("1k", [False, True])]
)
def test_shuffles_only_files_split_across_tasks(
    spark, folder, bytes_per_task, shuffles
):
    file = Path(folder, "log", "all.parquet")
    requests = create_local_dataframe(spark, [("leaver",)], "userid string")
    file.parent.mkdir()
    pq.write_table(
        pa.table({"userid": ["stayer", "leaver"] * 200, "number": range(400)}),
        file,
        row_group_size=20,
    )
    with (
        settings(spark, {"spark.sql.files.maxPartitionBytes": bytes_per_task}),
        patch.object(
            folder_table, "write_new", wraps=folder_table.write_new
        ) as write_spy,
    ):
        result = erasure.erase_users(
            requests, {"search_log": [str(file.parent)]}, f"{folder}/receipts"
        )
    assert [
        "hashpartitioning" in get_query_plan(call.args[0])
        for call in write_spy.call_args_list
    ] == shuffles
    assert result.receipt.collect() == [("leaver", "search_log", 200, 200)]
    assert sorted(pq.read_table(file)["number"].to_pylist()) == list(range(0, 400, 2))


@pytest.mark.parametrize(
    "session, scans", [({}, 2), (NO_BROADCAST_CONF, 3)], ids=["broadcast", "salted"]
)
def test_search_rewrite_and_verification_each_scan_table_once(
    spark, folder, session, scans
):
    search_log = spark.range(100).select(
        when(col("id") % 10 == 0, "leaver").otherwise("stayer").alias("userid")
    )
    search_log.write.parquet(f"{folder}/log")
    requests = create_local_dataframe(spark, [("leaver",)], "userid string")
    with (
        settings(spark, session),
        counting_table_reads(folder_table.FolderTable) as counters,
    ):
        result = erasure.erase_users(
            requests, {"search_log": [f"{folder}/log"]}, f"{folder}/receipts"
        )
    assert result.receipt.collect() == [("leaver", "search_log", 10, 90)]
    # Salting needs an extra scan to count the keys. Verification reads only the remaining rows.
    assert sum(counter.value for counter in counters) == scans * 100 + 90


@pytest.mark.parametrize(
    "session", [{}, NO_BROADCAST_CONF], ids=["broadcast", "salted"]
)
def test_erases_changes_with_nulls_duplicates_and_multiple_owners(
    spark, folder, session
):
    def make_change_row(
        change_id: int | None, doc_id: str | None, userid: str | None
    ) -> tuple:
        return (
            change_id,
            None,
            "update",
            doc_id,
            userid and (doc_id, userid, *[None] * 6),
        )

    rows_to_erase = [
        (1, "d", "a"),
        (1, "d", "a"),
        (2, "d", "b"),
        (3, "d", None),
        (4, None, "a"),
    ]
    rows_to_keep = [
        (5, None, "stayer"),
        (6, None, None),
        (7, "e", "stayer"),
        (None, "e", None),
    ]
    changes = VersionedTable(spark, f"{folder}/changes", schemas.CHANGES_SCHEMA)
    empty_dir = Path(folder, "empty")
    changes.append(
        create_local_dataframe(
            spark,
            [make_change_row(*row) for row in rows_to_erase + rows_to_keep],
            schemas.CHANGES_SCHEMA,
        )
    )
    empty_dir.mkdir()
    requests = create_local_dataframe(
        spark, [("a",), ("a",), ("b",), ("",), (None,)], "userid string"
    )
    locations = {"search_changes": [changes.path], "search_log": [str(empty_dir)]}
    with settings(spark, session):
        result = erasure.erase_users(requests, locations, f"{folder}/receipts")
    assert collect_sorted_rows(result.receipt) == [
        ("a", "search_changes", 5, 4),
        ("a", "search_log", 0, 0),
        ("b", "search_changes", 4, 4),
        ("b", "search_log", 0, 0),
    ]
    assert collect_sorted_rows(
        VersionedTable.existing(spark, changes.path).read(), "change_id"
    ) == [(None,), (5,), (6,), (7,)]


def test_raises_if_user_rows_remain_after_rewrite(spark, folder):
    events = create_events_df(spark, ("leaver", "2024-01-01", "k"))
    events.write.parquet(f"{folder}/log")
    with (
        patch.object(erasure, "remove_rows"),
        pytest.raises(RuntimeError, match="still holds rows"),
    ):
        erasure.erase_users(
            events, {"search_log": [f"{folder}/log"]}, f"{folder}/receipts"
        )


def test_payload_join_does_not_fan_out_per_token(spark):
    payloads = [
        (f'{{"userId": "{userid}", "keyword": "k"}}'.encode(),)
        for userid in ("leaver", "stayer")
    ]
    messages = create_local_dataframe(spark, payloads, "payload binary")
    users = create_local_dataframe(spark, [("leaver",)], "userid string")
    with patch.object(erasure, "lookup", wraps=erasure.lookup) as lookup_spy:
        assert collect_sorted_rows(
            erasure._find_user_mentions(messages, users), "userid"
        ) == [("leaver",)]
    assert lookup_spy.call_args.args[0].count() == 1


def test_discard_rejects_paths_outside_run_owned_folder(spark, folder):
    root = RunOwnedFolder(spark, f"{folder}/own")
    for path in (folder, f"{root.path}/..", f"{root.path}-other"):
        with pytest.raises(ValueError, match="not made by this run"):
            root.discard(path)
