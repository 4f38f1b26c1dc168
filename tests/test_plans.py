"""Test physical plan properties that query results cannot show: column pruning and scan and shuffle counts."""

import re

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds

from searchtrail.analytics.paths import (
    compute_keyword_pagerank,
    extract_search_transitions,
)
from searchtrail.catalogue import discover_queries
from searchtrail.session import settings
from searchtrail.sources.tables import read_table
from tests.support import NO_BROADCAST_CONF, with_read_counter, get_query_plan


@pytest.mark.parametrize(
    "name, unneeded",
    [
        ("activity_streaks", ["keyword", "cassandra_timestamp"]),
        ("audience_cube", ["searchtype", "cassandra_timestamp", "user_name"]),
        ("content_exposure", ["title", "poster_path", "query_text"]),
        ("local_time_habits", ["keyword", "searchtype", "cassandra_timestamp"]),
        ("resolve_users", ["password", "searchhistory", "keyword"]),
        ("top_keywords_by_region", ["searchtype", "cassandra_timestamp"]),
        ("zero_result_queries", ["title", "poster_path"]),
    ],
)
@pytest.mark.parametrize(
    "session", [{}, NO_BROADCAST_CONF], ids=["broadcast", "salted"]
)
def test_scans_prune_unused_columns(spark, awkward_dir, session, name, unneeded):
    with settings(spark, session):
        plan = get_query_plan(discover_queries()[name](spark, awkward_dir))
    scanned_columns = set(
        re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan)))
    )
    assert scanned_columns and scanned_columns.isdisjoint(unneeded)
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)


def test_search_transitions_scan_log_once(spark, awkward_dir):
    assert (
        get_query_plan(
            extract_search_transitions(read_table(spark, awkward_dir, "search_log"))
        ).count("ReadSchema")
        == 1
    )


def test_search_transitions_shuffle_log_once(spark, awkward_dir):
    assert (
        get_query_plan(
            extract_search_transitions(read_table(spark, awkward_dir, "search_log"))
        ).count("hashpartitioning")
        == 1
    )


def test_keyword_pagerank_avoids_extra_log_scan_without_broadcast(
    spark, without_broadcast
):
    timestamp = timestamp_seconds("id").cast("timestamp_ntz")
    search_log = spark.range(61).select(
        lit("u"), timestamp, (col("id") % 3).cast("string")
    )
    events, rows_read = with_read_counter(
        search_log.toDF("userid", "createdat", "keyword")
    )
    assert dict(compute_keyword_pagerank(events).collect()) == pytest.approx(
        dict.fromkeys("012", 1 / 3)
    )
    # One scan for the keywords and one for the transitions.
    assert rows_read.value == 2 * 61
