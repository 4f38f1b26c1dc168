"""Test table maintenance jobs for failure recovery and idempotent reruns.

All accounts and passwords are synthetic.
"""

import hashlib
from functools import partial
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode

from searchtrail.expected import load_expected_sql
from searchtrail.lake import layout
from searchtrail.lake.repair import TypedLake
from searchtrail.plans.summaries import MonthlySummary, UserHistory
from searchtrail.session import create_local_dataframe, settings
from searchtrail.sources import folders, schemas
from searchtrail.sources.tables import read_table
from searchtrail.sources.versioned import VersionedTable, by_month
from searchtrail.website import accounts
from searchtrail.website.history import SearchHistory
from tests.support import (
    NO_BROADCAST_CONF,
    assert_matches_sql,
    parse_timestamp,
    with_read_counter,
    counting_table_reads,
    create_events_df,
    get_query_plan,
    collect_sorted_rows,
    stopping_at,
)

# Synthetic raw lake records; the last rows are deliberately malformed.
LAKE_ROWS = [
    (
        "u",
        "2024-01-01 10:00:00",
        "2024-01-01 10:00:01",
        "kept",
        "movie",
        "2024-01",
        "20240102.csv",
    ),
    (
        "u",
        "2024-01-02 10:00:00",
        "2024-01-02 10:00:01",
        "twice",
        "movie",
        "2024-01",
        "20240103.csv",
    ),
    (
        "u",
        "2024-01-02T11:00:00+01:00",
        "2024-01-02 10:00:01",
        "twice",
        "movie",
        "2024-02",
        "20240201.csv",
    ),
    ("u", "NaT", None, "undated", "movie", "2024-02", "20240201.csv"),
    ("", "2024-01-02 12:00:00", None, "nobody", "movie", "2024-02", "20240201.csv"),
]


def test_backfill_rewrites_only_mismatched_dates_and_quarantines_once(spark, folder):
    events = create_events_df(
        spark,
        ("u", "2024-01-01 10:00", "kept", "2024-01-01 10:00:01"),
        ("u", "2024-01-02 10:00", "twice", "2024-01-02 10:00:01"),
        ("u", "2024-01-03 10:00", "missed"),
    )
    open_lake = partial(TypedLake, spark, f"{folder}/lake")
    quarantine_path = f"{folder}/quarantine"
    open_lake().load(create_local_dataframe(spark, LAKE_ROWS, schemas.LAKE_ROWS_SCHEMA))
    with stopping_at(VersionedTable, "commit"):
        open_lake().backfill(events, quarantine_path)
    assert open_lake().backfill(events, quarantine_path) == [
        "2024-01-02",
        "2024-01-03",
        "none",
    ]
    assert open_lake().backfill(events, quarantine_path) == []
    expected_actions = [("kept", "kept"), ("missed", "inserted"), ("twice", "repaired")]
    assert (
        collect_sorted_rows(open_lake().table.read(), "keyword", "action")
        == expected_actions
    )
    assert collect_sorted_rows(
        folders.read_parquet(spark, quarantine_path, schemas.EVENTS_SCHEMA), "keyword"
    ) == [("nobody",), ("undated",)]


def test_backfill_detects_unmatched_rows_during_merge(spark, folder):
    events, rows_read = with_read_counter(
        create_events_df(
            spark, ("u", "2024-01-02 10:00", "twice", "2024-01-02 10:00:01")
        )
    )
    lake = TypedLake(spark, f"{folder}/lake")
    lake.load(create_local_dataframe(spark, LAKE_ROWS, schemas.LAKE_ROWS_SCHEMA))
    with counting_table_reads(VersionedTable) as counters:
        lake.backfill(events, f"{folder}/quarantine")
    # Both inputs are scanned for the checksums and for the join; the lake is scanned again to fetch unmatched rows.
    assert (rows_read.value, sum(counter.value for counter in counters)) == (
        2,
        3 * len(LAKE_ROWS),
    )
    assert lake.table.partitions == ["2024-01-02"]


@pytest.mark.parametrize(
    "session", [{}, NO_BROADCAST_CONF], ids=["broadcast", "salted"]
)
def test_backfill_handles_null_keys_duplicate_keys_and_empty_inputs(
    spark, folder, session
):
    timestamp = parse_timestamp("2024-01-01")
    lake = TypedLake(spark, f"{folder}/lake")
    search = ("u", timestamp, timestamp, None, "")
    null_user_search = (None, timestamp, timestamp, "nobody", None)
    unmatched_rows = [
        ("v", None, None, keyword, None) for keyword in (None, "again", "again")
    ]

    def run_backfill(run_id: int, *searches: tuple) -> tuple[list, list]:
        with settings(spark, session):
            lake.backfill(
                create_local_dataframe(spark, searches, schemas.EVENTS_SCHEMA),
                f"{folder}/{run_id}",
            )
        quarantined_df = folders.read_parquet(
            spark, f"{folder}/{run_id}", schemas.EVENTS_SCHEMA
        )
        return collect_sorted_rows(
            lake.table.read(), "userid", "action"
        ), collect_sorted_rows(quarantined_df)

    assert run_backfill(1, search, null_user_search, *unmatched_rows) == (
        [(userid, "inserted") for userid in (None, *"uvvv")],
        [],
    )
    assert run_backfill(2, search, search, null_user_search) == (
        [(None, "inserted"), ("u", "inserted"), ("u", "inserted")],
        unmatched_rows,
    )
    assert run_backfill(3) == ([], [null_user_search, search, search])


@pytest.fixture
def small_files(spark, folder):
    open_table = partial(
        VersionedTable, spark, folder, schemas.EVENTS_SCHEMA, by_month("createdat")
    )
    events = create_events_df(
        spark, *(("u", f"2024-01-{day:02d}", "k") for day in range(1, 13))
    )
    open_table().commit(
        open_table().stage(
            events.withColumn("day", F.day("createdat")), split_by=["day"]
        )
    )
    return open_table


def test_compaction_respects_target_file_size(spark, small_files):
    original_rows = collect_sorted_rows(small_files().read())
    total_bytes = folders.get_storage_usage(spark, *small_files().live_folders()).size
    assert layout.compact(small_files(), target_bytes=total_bytes // 3 + 1) == [
        ("2024-01", 12, 3)
    ]
    assert layout.compact(small_files()) == [("2024-01", 3, 1)]
    version = small_files().version
    assert (
        layout.compact(small_files()) == [("2024-01", 1, 1)]
        and small_files().version == version
    )
    assert collect_sorted_rows(small_files().read()) == original_rows


def test_compaction_sorts_large_file_in_bounded_ranges(spark, small_files, monkeypatch):
    original_rows = collect_sorted_rows(small_files().read())
    total_bytes = folders.get_storage_usage(spark, *small_files().live_folders()).size
    monkeypatch.setattr(layout, "ROWS_PER_SORT", 2, raising=False)
    with patch.object(
        VersionedTable, "stage", autospec=True, side_effect=VersionedTable.stage
    ) as stage_spy:
        assert layout.compact(small_files(), target_bytes=total_bytes // 2 + 1) == [
            ("2024-01", 12, 2)
        ]
    assert "sort_by" not in stage_spy.call_args.kwargs and "Sort" not in get_query_plan(
        stage_spy.call_args.args[1]
    )
    arrow_tables = [
        pq.ParquetFile(urlparse(uri).path).read()
        for uri in sorted(small_files().read().inputFiles())
    ]
    days_per_file = [
        [timestamp.day for timestamp in table["createdat"].to_pylist()]
        for table in arrow_tables
    ]
    assert (
        days_per_file == [[1, 2, 3, 4, 5, 6], [7, 8, 9, 10, 11, 12]]
        and collect_sorted_rows(small_files().read()) == original_rows
    )


def test_compaction_aborts_on_row_count_mismatch(small_files, monkeypatch):
    original_stage = VersionedTable.stage
    monkeypatch.setattr(
        VersionedTable,
        "stage",
        lambda self, df, **options: original_stage(self, df.limit(5), **options),
    )
    with pytest.raises(RuntimeError, match="5 rows instead of 12"):
        layout.compact(small_files())
    assert small_files().read().count() == 12


def test_timeline_files_are_sorted_by_user_and_recency(spark, folder, awkward_dir):
    layout.write_timeline(read_table(spark, awkward_dir, "search_log"), folder)
    files = list(Path(folder).rglob("*.parquet"))
    assert files
    for path in files:
        sort_keys = [
            (row["userid"], row["position"])
            for row in pq.ParquetFile(path).read().to_pylist()
        ]
        assert sort_keys == sorted(sort_keys)


def test_monthly_summary_applies_each_batch_exactly_once(spark, folder):
    open_summary = partial(MonthlySummary, spark, folder)
    open_summary().apply(
        create_events_df(spark, ("u", "2024-01-01", "a"), ("v", "2024-01-01", None)), 1
    )
    second_batch = create_events_df(
        spark,
        ("u", "2024-01-02", "b"),
        ("u", "2024-01-02", "b"),
        ("u", "2024-02-01", "c"),
    )
    with stopping_at(VersionedTable, "commit", after_calls=1):
        open_summary().apply(second_batch, 2)
    open_summary().apply(second_batch, 2)
    open_summary().apply(second_batch, 2)
    assert collect_sorted_rows(open_summary().read()) == [
        ("2024-01", "u", 3, 2, "b", 1, 2),
        ("2024-01", "v", 1, 1, None, 1, 1),
        ("2024-02", "u", 1, 1, "c", 2, 2),
    ]
    with pytest.raises(ValueError, match="batch 3 has to be applied"):
        open_summary().apply(second_batch, 4)


def test_snapshot_merge_is_idempotent(spark, folder, awkward_dir):
    for _ in range(2):
        UserHistory(spark, folder).merge_all(read_table(spark, awkward_dir, "user_map"))
    assert_matches_sql(
        UserHistory(spark, folder).read(),
        load_expected_sql("user_map_history"),
        awkward_dir,
    )


def test_each_delete_request_applies_exactly_once(spark, folder):
    timestamps = {
        "undated": None,
        **{f"day{day}": parse_timestamp(f"2024-01-0{day}") for day in (1, 2, 3)},
    }
    documents = [
        (key, "u", 7, None, "T", "tv", "k", timestamp)
        for key, timestamp in timestamps.items()
    ]
    requests = create_local_dataframe(
        spark,
        [(delete_id, parse_timestamp("2024-02-01"), "u", 7) for delete_id in (1, 2)],
        schemas.DELETE_REQUESTS_SCHEMA,
    )
    open_history = partial(SearchHistory, spark, folder)
    open_history().load_dump(
        create_local_dataframe(spark, documents, schemas.DOCUMENTS_SCHEMA)
    )
    with stopping_at(VersionedTable, "commit"):
        open_history().remove(requests)
    assert [
        open_history().remove(batch)
        for batch in (requests.filter("delete_id = 1"), requests, requests)
    ] == [1, 1, 0]
    assert collect_sorted_rows(open_history().documents.read(), "_id") == [
        ("day3",),
        ("undated",),
    ]


def test_single_user_history_reads_and_rewrites_one_bucket(spark, folder):
    history = SearchHistory(spark, folder, buckets=16)
    history.load_dump(
        spark.range(400).selectExpr(
            "string(id) as _id", "string(id % 200) as userid", "id"
        )
    )
    original_folders = set(history.documents.live_folders())
    assert (
        history.remove(
            create_local_dataframe(
                spark,
                [(1, parse_timestamp("2024-02-01"), "7", 207)],
                schemas.DELETE_REQUESTS_SCHEMA,
            )
        )
        == 1
    )
    user_history = history.of_users(
        create_local_dataframe(spark, [("7",)], "userid string")
    )
    assert (
        len(original_folders) == 16
        and len(original_folders - set(history.documents.live_folders())) == 1
    )
    assert (
        collect_sorted_rows(user_history, "id") == [(7,)]
        and len(user_history.inputFiles()) == 1
    )


def test_embedded_history_migration_is_idempotent(spark, folder, awkward_dir):
    dump_df = read_table(spark, awkward_dir, "accounts")
    table = accounts.account_table(spark, f"{folder}/accounts")
    for run_time, batch_df in (
        ("2025-01-03", dump_df),
        ("2025-01-04", dump_df.filter("_id < 'u'")),
    ):
        SearchHistory(spark, folder).migrate_embedded(
            batch_df, table, parse_timestamp(run_time)
        )
    assert (
        SearchHistory(spark, folder).read_with_rejected().count()
        == dump_df.select(explode("searchhistory")).count()
    )
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        dump_df.drop("searchhistory")
    )


def test_registration_is_idempotent_and_stores_no_plaintext_passwords(spark, folder):
    requests = [("e1@x.test", "n1"), ("e1@x.test", "n2"), ("e2@x.test", "n2")]
    attempts = [
        (seq, email, f"made-up-{seq}", name)
        for seq, (email, name) in enumerate(requests, start=1)
    ]
    signups = create_local_dataframe(spark, attempts, schemas.SIGNUPS_SCHEMA)
    open_table = partial(accounts.account_table, spark, f"{folder}/accounts")

    def register():
        return accounts.register(
            signups,
            open_table(),
            f"{folder}/outcomes",
            1,
            partial(accounts.scrypt_hash, cost=16),
        )

    with stopping_at(VersionedTable, "commit"):
        register()
    for _ in range(2):
        assert collect_sorted_rows(register(), "seq", "outcome") == [
            (1, "accepted"),
            (2, "email_taken"),
            (3, "accepted"),
        ]

    (_, password_hash), _ = collect_sorted_rows(
        open_table().read(), "username", "password"
    )
    _, cost, salt, digest = password_hash.split("$")
    assert (
        hashlib.scrypt(
            b"made-up-1", salt=bytes.fromhex(salt), n=int(cost), r=8, p=1
        ).hex()
        == digest
    )
    for path in Path(folder).rglob("*.parquet"):
        assert "made-up" not in str(pq.ParquetFile(path).read().to_pylist())
