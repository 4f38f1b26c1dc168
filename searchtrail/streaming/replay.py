"""Replay stored tables through a streaming job to backfill its output or test it on historical data."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from itertools import pairwise
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from searchtrail.functions.times import time_literal
from searchtrail.session import run_concurrently
from searchtrail.sources import folders
from searchtrail.sources.endpoints import Endpoint
from searchtrail.sources.scratch import scratch_folder

NUM_BATCHES = 3


def split_at(
    df: DataFrame, column: str, boundaries: Sequence[datetime]
) -> list[DataFrame]:
    """Split `df` at `boundaries` into [start, end) time ranges. The first and last ranges are open-ended."""
    lower_bounds = [col(column) >= time_literal(boundary) for boundary in boundaries]
    return [
        df.filter(lower & ~upper)
        for lower, upper in pairwise([lit(True), *lower_bounds, lit(False)])
    ]


def split_evenly(
    df: DataFrame, column: str, num_batches: int = NUM_BATCHES
) -> list[DataFrame]:
    """Split `df` into equal-length time ranges on `column`, which must not contain nulls."""
    min_time, max_time = df.agg(F.min(column), F.max(column)).first()
    if min_time is None:
        return [df]
    return split_at(
        df,
        column,
        [
            min_time + (max_time - min_time) * i / num_batches
            for i in range(1, num_batches)
        ],
    )


class ReplayFeed:
    """A streaming file source backed by a temporary directory and a queue of pending batches."""

    def __init__(
        self, spark: SparkSession, schema: str, batches: Sequence[DataFrame] = ()
    ):
        self.spark = spark
        self.schema = schema
        self._root = scratch_folder(spark, "feed")
        folders.create(spark, f"{self._root}/inbox")
        self.waiting = run_concurrently(
            spark, *(partial(self._prepare, df) for df in batches)
        )

    @property
    def endpoint(self) -> Endpoint:
        return Endpoint.folder(f"{self._root}/inbox", recursiveFileLookup="true")

    def stream(self) -> DataFrame:
        return self.endpoint.read_stream(self.spark, self.schema)

    def deliver(self, df: DataFrame) -> None:
        self._release(self._prepare(df))

    def deliver_next(self) -> None:
        if self.waiting:
            self._release(self.waiting.pop(0))

    def _prepare(self, df: DataFrame) -> str:
        name = uuid4().hex
        df.write.parquet(f"{self._root}/{name}")
        return name

    def _release(self, name: str) -> None:
        folders.rename(self.spark, f"{self._root}/{name}", f"{self._root}/inbox/{name}")


def replay(start_job: Callable[[], StreamingQuery], *feeds: ReplayFeed) -> None:
    """Replay the feeds one batch at a time. The job stops after each batch and resumes from its checkpoint."""
    while any(feed.waiting for feed in feeds):
        for feed in feeds:
            feed.deliver_next()
        start_job().awaitTermination()
