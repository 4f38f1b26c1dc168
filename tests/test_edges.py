"""Boundary tests for each rule, with hand-computed expected results. All users and searches are synthetic."""

from datetime import date, timedelta

from searchtrail.analytics import audits, delivery, paths, responses, traffic
from searchtrail.session import create_local_dataframe
from searchtrail.sources import schemas
from searchtrail.sources.tables import LookupTables
from searchtrail.website.history import request_outcomes
from tests.support import parse_timestamp, create_events_df, collect_sorted_rows


def make_timestamp_string(time: str) -> str:
    return f"2024-01-01 {time}"


def test_detects_outage_that_spans_no_full_clock_hour(spark):
    on_time_events = [
        ("u", make_timestamp_string(time), "k", make_timestamp_string(time))
        for time in ("07:00", "09:10", "10:10")
    ]
    within_one_hour = (
        "u",
        make_timestamp_string("09:30"),
        "k",
        make_timestamp_string("10:10"),
    )
    backlog = [
        (f"u{i}", make_timestamp_string("10:20"), "k", make_timestamp_string("11:50"))
        for i in range(1_000)
    ]
    events = create_events_df(
        spark,
        *on_time_events,
        within_one_hour,
        *backlog,
        ("u", make_timestamp_string("12:00"), "k", make_timestamp_string("13:00")),
    )
    assert collect_sorted_rows(delivery.detect_ingest_outages(events)) == [
        (
            parse_timestamp(make_timestamp_string("10:10")),
            parse_timestamp(make_timestamp_string("11:50")),
            1_000,
        ),
        (
            parse_timestamp(make_timestamp_string("11:50")),
            parse_timestamp(make_timestamp_string("13:00")),
            1,
        ),
    ]


def test_detects_resends_and_clock_skew(spark):
    duplicates = [
        ("u", make_timestamp_string("10:00"), None, make_timestamp_string(time))
        for time in ("10:00:00", "10:00:01", "10:00:03")
    ]
    events = create_events_df(
        spark,
        *duplicates,
        ("fast", make_timestamp_string("17:00"), "k", make_timestamp_string("10:00")),
        ("fast", make_timestamp_string("11:00"), "k"),
    )
    assert collect_sorted_rows(delivery.audit_resends(events)) == [
        (date(2024, 1, 1), 3, 1, 2, 3_000_000)
    ]
    assert collect_sorted_rows(delivery.find_fast_clock_users(events)) == [
        (
            "fast",
            2,
            1,
            7 * 3_600_000_000,
            parse_timestamp(make_timestamp_string("10:00")),
        )
    ]


def test_only_valid_dated_documents_count_as_undelivered(spark):
    fields = {
        "stored": ("T", "k", parse_timestamp(make_timestamp_string("10:00"))),
        "lost": ("T", "K", parse_timestamp(make_timestamp_string("10:00"))),
    }
    fields |= {
        "invalid": ("", "x", parse_timestamp(make_timestamp_string("10:00"))),
        "undated": ("T", "k", None),
    }
    rows = [
        (doc_id, "u", 1, None, title, "movie", keyword, time)
        for doc_id, (title, keyword, time) in fields.items()
    ]
    events = create_events_df(spark, ("u", make_timestamp_string("10:00"), "k"))
    undelivered_df = delivery.find_undelivered_documents(
        create_local_dataframe(spark, rows, schemas.DOCUMENTS_SCHEMA), events
    )
    assert collect_sorted_rows(undelivered_df, "_id") == [("lost",)]


def test_keyword_audit_uses_partition_month_and_only_reported_users(spark):
    searches = [("spread", f"2024-01-31 {hour}:00:00") for hour in ("01", "07", "13")]
    searches += [("burst", "2024-02-01 01:00:00")] * 2
    lake_rows = [
        (user, time, None, keyword, "tv", "2024-02", "f.csv")
        for keyword, time in searches
        for user in "uv"
    ]
    lookup_rows = {
        "keyword_map": [],
        "user_map": [("u", None, None, None, "A", None, None, "2024-02")],
        "region_map": [("A", "North", None, "2024-02")],
    }
    lookup_tables = LookupTables(
        *(
            create_local_dataframe(
                spark, lookup_rows[name], schemas.TABLE_SCHEMAS[name]
            )
            for name in LookupTables._fields
        )
    )
    mismatches = audits.find_top_search_mismatches(
        create_local_dataframe(spark, lake_rows, schemas.LAKE_ROWS_SCHEMA),
        lookup_tables,
    )
    assert collect_sorted_rows(mismatches) == [
        ("2024-02", "u", "burst", 2, "spread", 3)
    ]


def test_earliest_delete_request_removes_oldest_document(spark):
    documents = [
        (doc_id, "u", 7, None, "T", "tv", "k", time)
        for doc_id, time in (
            ("a", None),
            ("b", parse_timestamp(make_timestamp_string("10:00"))),
        )
    ]
    request_specs = [
        ("12:00", 7),
        ("11:00", 7),
        ("12:00", 7),
        ("11:00", 8),
        ("11:00", None),
    ]
    requests = [
        (delete_id, parse_timestamp(make_timestamp_string(time)), "u", content_id)
        for delete_id, (time, content_id) in enumerate(request_specs)
    ]
    outcomes = request_outcomes(
        create_local_dataframe(spark, documents, schemas.DOCUMENTS_SCHEMA),
        create_local_dataframe(spark, requests, schemas.DELETE_REQUESTS_SCHEMA),
    )
    assert collect_sorted_rows(outcomes, "delete_id", "outcome", "removed_id") == [
        (0, "removed", "a"),
        (1, "removed", "b"),
        (2, "surplus", None),
        (3, "no_match", None),
        (4, "no_match", None),
    ]


def test_transitions_allow_30_minute_gap_and_break_ties_by_keyword(spark):
    searches = [
        ("02:30", "a"),
        ("03:00", "c"),
        ("03:00", "b"),
        ("03:00", "b"),
        ("03:30:00.000001", "d"),
    ]
    transitions = paths.extract_search_transitions(
        create_events_df(
            spark,
            *(
                ("u", make_timestamp_string(time), keyword)
                for time, keyword in searches
            ),
        )
    )
    assert collect_sorted_rows(transitions) == [("u", "a", "b"), ("u", "b", "c")]


def test_search_recovery_window_is_5_minutes_inclusive(spark):
    hit = [(1, "T", None, None, None)]
    requests = [
        ("09:59:59.999999", "early", []),
        ("10:00", "typo", []),
        ("10:05", "first", hit),
    ]
    requests += [("10:05", "second", hit), ("10:05", "simultaneous", [])]
    rows = [
        (n, parse_timestamp(make_timestamp_string(time)), "u", "tv", query, results)
        for n, (time, query, results) in enumerate(requests)
    ]
    recoveries = responses.find_search_recoveries(
        create_local_dataframe(spark, rows, schemas.RESPONSES_SCHEMA)
    )
    assert collect_sorted_rows(recoveries, "failed_query", "next_query") == [
        ("early", None),
        ("simultaneous", None),
        ("typo", "first"),
    ]


def test_burst_window_is_60_seconds_exclusive(spark):
    start = parse_timestamp(make_timestamp_string("23:59:30"))
    end_offsets = {"within": 59.999999, "exactly": 60}
    searches = [
        (user, str(start + timedelta(seconds=s)), "k")
        for user, end in end_offsets.items()
        for s in (*range(19), end)
    ]
    peak_at = start + timedelta(seconds=end_offsets["within"])
    assert collect_sorted_rows(
        traffic.search_bursts(create_events_df(spark, *searches))
    ) == [("within", 20, peak_at, 1, 20)]
