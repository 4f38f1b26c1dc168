"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import io
import math
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from itertools import count
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from searchtrail.session import create_local_dataframe
from searchtrail.sources import schemas

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def parse_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text)


def create_events_df(spark: SparkSession, *searches: tuple) -> DataFrame:
    """Build events from (user, event time, keyword[, ingest time]). Ingest time defaults to just after event time."""
    rows = []
    for row_number, (userid, event_time, keyword, *ingest_override) in enumerate(
        searches, start=1
    ):
        ingest_time = (
            parse_timestamp(ingest_override[0])
            if ingest_override
            else parse_timestamp(event_time) + timedelta(microseconds=row_number)
        )
        rows.append(
            (userid, parse_timestamp(event_time), ingest_time, keyword, "movie")
        )
    return create_local_dataframe(spark, rows, schemas.EVENTS_SCHEMA)


def create_duckdb_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in schemas.TABLE_SCHEMAS:
        connection.read_parquet(f"{tables_dir}/{table}.parquet").create_view(table)
    return connection


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows that may contain nulls. Floats are compared last, since they can differ in their final digits."""

    def sort_key(row: tuple) -> list:
        floats_last = sorted(row, key=lambda value: isinstance(value, float))
        return [(type(value).__name__, value) for value in floats_last]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows((df.select(*columns) if columns else df).collect())


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _values_match(got: object, wanted: object) -> bool:
    both_floats = isinstance(got, float) and isinstance(wanted, float)
    return math.isclose(got, wanted, rel_tol=1e-9) if both_floats else got == wanted


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    columns = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert columns[0] == columns[1], f"got columns {columns[0]}, expected {columns[1]}"
    assert_same_rows(
        *(zip(*table.to_pydict().values()) for table in (actual, expected))
    )


def assert_matches_sql(result: DataFrame, sql: str, tables_dir: str) -> None:
    assert_same_table(
        result.toArrow(), pa.table(create_duckdb_connection(tables_dir).sql(sql))
    )


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(owner: object, step: str, after_calls: int = 0) -> Iterator[None]:
    """Inject a failure into `owner.step` after `after_calls` successful calls and assert that the block raises it."""
    original = getattr(owner, step)
    call_counter = count()

    def inject_failure(*args, **kwargs):
        if next(call_counter) >= after_calls:
            raise SimulatedJobFailure("simulated stop")
        return original(*args, **kwargs)

    with patch.object(owner, step, inject_failure), pytest.raises(
        Exception, match="simulated stop"
    ):
        yield


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def collect_scan_metrics(df: DataFrame) -> dict[str, int]:
    """Execute a plan with one scan and no shuffle, and return the number of files and rows read."""
    df.collect()
    metrics = df._jdf.queryExecution().executedPlan().collectLeaves().head().metrics()
    return {name: metrics.apply(name).value() for name in ("numFiles", "numOutputRows")}


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an equivalent DataFrame and an accumulator that is incremented each time a row is read."""
    read_counter = df.sparkSession.sparkContext.accumulator(0)

    def count_row(row: tuple) -> tuple:
        read_counter.add(1)
        return row

    return df.rdd.map(count_row).toDF(df.schema), read_counter


@contextmanager
def counting_table_reads(kind: type) -> Iterator[list[Accumulator]]:
    """Patch `read` on the table class `kind` and yield a list with one `with_read_counter` accumulator per call."""
    original, counters = kind.read, []

    def read(*args) -> DataFrame:
        df, read_counter = with_read_counter(original(*args))
        counters.append(read_counter)
        return df

    with patch.object(kind, "read", read):
        yield counters
