"""Test streaming jobs with failures between batch write and commit, and with late or out-of-order input."""

import json
from datetime import timedelta
from functools import partial

import pytest

from searchtrail.expected import load_expected_sql
from searchtrail.session import create_local_dataframe
from searchtrail.sources import schemas
from searchtrail.sources.endpoints import normalize_broker_records
from searchtrail.sources.tables import read_table
from searchtrail.streaming import counters, delivery, queries, routing, sessions
from searchtrail.streaming.repair import repair_and_decode, replay_quarantine
from searchtrail.streaming.replay import ReplayFeed, replay, split_at
from searchtrail.streaming.replica import HistoryReplica
from tests.support import (
    assert_matches_sql,
    parse_timestamp,
    create_events_df,
    collect_sorted_rows,
)


@pytest.fixture
def feed(spark):
    """Return a feed with two searches an hour apart, then a duplicate and an in-between search arriving days late."""
    on_time_df = create_events_df(
        spark,
        ("u", "2024-01-01 23:30", "a"),
        ("u", "2024-01-02 00:30", "b"),
        ("v", "2024-01-04", "a"),
    )
    late_df = create_events_df(
        spark,
        ("u", "2024-01-01 23:30", "a", "2024-01-05"),
        ("u", "2024-01-02 00:00", "A ", "2024-01-05"),
    )
    return ReplayFeed(spark, schemas.EVENTS_SCHEMA, [on_time_df, late_df])


def match_with_own_commits(events, output: str, progress: str):
    commits = events.selectExpr(
        "xxhash64(createdat) as change_id",
        "createdat as clustertime",
        "'insert' as operationtype",
        "'d' as documentkey",
        "struct(userid, createdat, keyword) as fulldocument",
    )
    return delivery.match_deliveries(commits, events, output, progress)


@pytest.mark.parametrize(
    "job",
    [
        routing.drop_resends,
        sessions.track_sessions,
        counters.rank_keywords,
        match_with_own_commits,
    ],
)
def test_late_event_does_not_scan_intervening_date_partitions(spark, tmp_path, job):
    history = [
        ("u", str(parse_timestamp("2024-01-01 12:00") + timedelta(days)), "k")
        for days in range(0, 41, 5)
    ]
    feed = ReplayFeed(spark, schemas.EVENTS_SCHEMA, [create_events_df(spark, *history)])
    start_query = partial(
        job, feed.stream(), f"{tmp_path}/output", f"{tmp_path}/progress"
    )
    replay(start_query, feed)
    # Deliberately corrupt the intervening partitions so that any scan of them fails.
    intervening_files = list(
        tmp_path.glob("output/**/event_date=2024-01-[12]*/*.parquet")
    )
    for path in intervening_files:
        path.write_bytes(bytes(path.stat().st_size))
    feed.deliver(
        create_events_df(
            spark,
            ("u", "2024-01-01 12:10", "late", "2024-02-10"),
            ("u", "2024-02-10 13:00", "new"),
        )
    )
    start_query().awaitTermination()
    assert intervening_files and list(
        tmp_path.glob("output/**/v000000002-*/event_date=2024-01-01*")
    )


def test_late_duplicate_scans_one_bucket_of_its_date_partition(spark, tmp_path):
    history = [("u", f"2024-01-01 12:{minute:02d}", "k") for minute in range(60)]
    late_df = create_events_df(
        spark,
        (*history[0], "2024-02-10"),
        ("u", history[0][1], "other", "2024-02-10 00:01"),
    )
    feed = ReplayFeed(spark, schemas.EVENTS_SCHEMA, [create_events_df(spark, *history)])
    start_query = partial(
        routing.drop_resends,
        feed.stream(),
        f"{tmp_path}/output",
        f"{tmp_path}/progress",
        buckets=8,
    )
    replay(start_query, feed)
    table = routing.distinct_searches_table(spark, f"{tmp_path}/output")
    (target_partition,) = table.partitions_of(late_df)
    # Deliberately corrupt the other buckets so that any scan of them fails.
    other_bucket_files = {
        path: path.read_bytes()
        for path in tmp_path.glob("output/**/*.parquet")
        if target_partition not in path.parent.name
    }
    for path, content in other_bucket_files.items():
        path.write_bytes(bytes(len(content)))
    feed.deliver(late_df)
    start_query().awaitTermination()
    for path, content in other_bucket_files.items():
        path.write_bytes(content)
    assert (
        len(other_bucket_files) == 7
        and routing.distinct_searches_table(spark, table.path).read().count() == 61
    )


def test_late_event_merges_into_multi_day_session(spark, folder):
    session_events = [
        ("u", str(parse_timestamp("2024-01-01") + timedelta(minutes=30 * step)), "k")
        for step in range(200)
    ]
    feed = ReplayFeed(
        spark,
        schemas.EVENTS_SCHEMA,
        [
            create_events_df(spark, *session_events),
            create_events_df(spark, ("u", "2023-12-31 23:30", "k")),
        ],
    )
    replay(
        partial(
            sessions.track_sessions,
            feed.stream(),
            f"{folder}/output",
            f"{folder}/progress",
        ),
        feed,
    )
    assert collect_sorted_rows(
        sessions.session_table(spark, f"{folder}/output").read(), "searches"
    ) == [(201,)]


def change(spark, change_id: int, operation: str, keyword: str | None):
    document = keyword and (
        "d",
        "u",
        1,
        None,
        "T",
        "tv",
        keyword,
        parse_timestamp("2024-01-01"),
    )
    return create_local_dataframe(
        spark,
        [(change_id, parse_timestamp("2024-01-01"), operation, "d", document)],
        schemas.CHANGES_SCHEMA,
    )


@pytest.mark.parametrize(
    "name",
    [
        "stream_delivery_match",
        "stream_history_replica",
        "stream_user_sessions",
        "stream_sliding_keywords",
    ],
)
def test_results_match_sql_when_batches_arrive_in_reverse_order(
    spark, awkward_dir, monkeypatch, name
):
    mid_session_cutoffs = [
        parse_timestamp("2024-10-01 00:00"),
        parse_timestamp("2024-12-01 02:35"),
    ]
    monkeypatch.setattr(
        queries,
        "split_evenly",
        lambda df, column: split_at(df, column, mid_session_cutoffs)[::-1],
    )
    assert_matches_sql(
        getattr(queries, name)(spark, awkward_dir), load_expected_sql(name), awkward_dir
    )


def test_stale_update_does_not_restore_deleted_document(spark, folder):
    feed = ReplayFeed(spark, schemas.CHANGES_SCHEMA)
    snapshots = []
    for change_args in (
        (5, "delete", None),
        (4, "update", "older"),
        (6, "insert", "newer"),
    ):
        feed.deliver(change(spark, *change_args))
        HistoryReplica(spark, f"{folder}/copy").follow(
            feed.stream(), f"{folder}/progress"
        ).awaitTermination()
        snapshots.append(
            collect_sorted_rows(
                HistoryReplica(spark, f"{folder}/copy").read(), "keyword"
            )
        )
    assert snapshots == [[], [], [("newer",)]]


def test_small_batch_does_not_rewrite_replica(spark, folder):
    replica = HistoryReplica(spark, f"{folder}/copy", buckets=1)
    replica.load_dump(
        spark.range(5_000).selectExpr(
            "if(id = 0, 'd', md5(string(id))) as _id", "'old' as keyword"
        )
    )
    (dump_folder,) = replica.table.live_folders()
    feed = ReplayFeed(
        spark, schemas.CHANGES_SCHEMA, [change(spark, 1, "update", "new")]
    )
    replay(lambda: replica.follow(feed.stream(), f"{folder}/progress"), feed)
    assert dump_folder in replica.table.live_folders()
    assert collect_sorted_rows(replica.read().groupBy("keyword").count()) == [
        ("new", 1),
        ("old", 4_999),
    ]


def test_normalize_broker_records_preserves_partition(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint"
    records = create_local_dataframe(spark, [(None, b"{}", "user_log", 3, 7)], schema)
    messages = normalize_broker_records(
        records.selectExpr("*", "timestamp_seconds(60) as timestamp")
    )
    assert messages.columns == ["msg_partition", "msg_offset", "sent_at", "payload"]
    assert collect_sorted_rows(messages) == [
        (3, 7, parse_timestamp("1970-01-01 00:01"), b"{}")
    ]


def test_malformed_payloads_are_repaired_only_when_unambiguous(spark):
    # These messages are synthetic and deliberately malformed.
    common_fields = '"searchType": null, "keyword": "é\\"\\n", "createdAt": '
    repaired = ("u", None, 'é"\n', parse_timestamp("1970-01-01 00:00:01.5"))
    expected_by_payload = {
        f'{{"USER_ID": "x", "USER_ID": "u", {common_fields}1500}}': repaired,
        f'{{"userId": "u", "user_id": "x", "userid": 1, {common_fields}1500}}': repaired,
        f'{{"userId": "u", {common_fields}253402300799999}}': (
            *repaired[:3],
            parse_timestamp("9999-12-31 23:59:59.999"),
        ),
        **{
            f'{{"userId": "u", {common_fields}{timestamp}}}': None
            for timestamp in ("253402300800000", "-0", "1e3", "1.0", '"1500"')
        },
        f'{{"userid": "u", "user_id": "u", {common_fields}1500}}': None,
        f'{{"userId": null, "userid": "u", {common_fields}1500}}': None,
        f'{{"userid": 7, {common_fields}1500}}': None,
        f'{{"userid": "u", {common_fields}1500}} x': None,
    }
    messages = create_local_dataframe(
        spark,
        [(payload.encode(),) for payload in expected_by_payload],
        "payload binary",
    )
    decoded_df = repair_and_decode(messages).select(
        "payload", "reason", "userid", "searchtype", "keyword", "createdat"
    )
    assert {
        row.payload.decode(): None if row.reason else row[2:]
        for row in decoded_df.collect()
    } == expected_by_payload
