"""Shared helpers for corpus operators: column access, document keys and materializing intermediate results."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, length, lit, struct, when

from searchtrail.session import settings
from searchtrail.sources.scratch import materialize_counted, create_sandbox

KEY = ["key", "variant"]
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def utf8(text: Column | str) -> Column:
    return null_to_empty(text).cast("binary")


def with_document_key(documents: DataFrame) -> DataFrame:
    """Return the `KEY` columns, with the original row nested in a `document` struct to avoid name collisions.

    The key is never null, and two rows share it only if their id and text match. It is therefore a safe
    join key even when `doc_id` is null or duplicated.
    """
    return documents.select(
        coalesce(col("doc_id").cast("long"), lit(0)).alias("key"),
        F.hash(null_to_empty("text"), isnull("doc_id")).alias("variant"),
        struct("*").alias("document"),
    )


def with_text(rows: DataFrame, text_col: str) -> DataFrame:
    """Flatten the `document` struct, replacing its text with `text_col` and updating `n_chars` if present."""
    document = col("document").withField("text", col(text_col))
    schema = rows.schema["document"].dataType
    if "n_chars" in schema.names:
        document = document.withField(
            "n_chars", length(text_col).cast(schema["n_chars"].dataType)
        )
    unchanged = col(text_col) == null_to_empty("document.text")
    return rows.select(
        when(unchanged, col("document")).otherwise(document).alias("row")
    ).select("row.*")


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize rows to the shared scratch folder and clean up shuffle files, which can be as large as the corpus."""
    with settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize_counted(rows)


def store(rows: DataFrame) -> DataFrame:
    return materialize_and_count(rows)[0]


@contextmanager
def stored_briefly(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `store`, but write to a temporary folder that is discarded when the context exits."""
    spark = rows.sparkSession
    folder = create_sandbox(spark, "step")
    try:
        with settings(spark, _SHUFFLE_CLEANUP_CONF):
            rows.write.parquet(folder.path)
        yield spark.read.schema(rows.schema).parquet(folder.path)
    finally:
        folder.discard(folder.path)


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to 4 MB, unless a size is already configured.

    A Python worker retains several times the memory of its largest batch, and Spark's default is 64 MB.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "4m")


def batch_slices(
    texts: pa.Array, max_bytes: int, max_rows: int | None = None
) -> Iterator[slice]:
    """Yield consecutive slices within the byte and row limits. An oversized text gets its own slice."""
    offsets = np.append(
        0, np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    )
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        stop = min(stop, start + max_rows) if max_rows else stop
        yield slice(start, stop)
        start = stop


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each (start, length) pair."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )
