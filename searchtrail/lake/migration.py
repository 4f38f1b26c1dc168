"""Migrate the CSV lake to typed Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, struct, when

from searchtrail.functions.times import parse_iso
from searchtrail.plans.exports import DATE_PARTS, with_date_parts
from searchtrail.sources import folders, schemas
from searchtrail.sources.csv_lake import CsvLake
from searchtrail.sources.writers import rebalance_for_write, write_new

_SEARCHES, _QUARANTINE = "searches", "quarantine"


def with_typed_times(lake_rows: DataFrame) -> DataFrame:
    """Parse both timestamp columns from ISO strings. Unparseable values become null."""
    return lake_rows.withColumns(
        {name: parse_iso(col(name)) for name in ("createdat", "cassandra_timestamp")}
    )


def migrate_to_parquet(lake: CsvLake, output_dir: str) -> None:
    """Write deduplicated searches to `searches`, partitioned by event date, with occurrence counts in `copies`.

    Rows without a user or a parseable event time go to `quarantine` unchanged, with their source folder
    and file name. Both outputs come from a single write, so the CSV is parsed once. A rerun overwrites both.
    """
    folders.require_paths(lake.spark, lake.path)
    raw_df = lake.read_all()
    is_valid = col("userid").isNotNull() & col("createdat").isNotNull()
    deduplicated_df = (
        with_typed_times(raw_df.withColumn("as_written", struct(*raw_df.columns)))
        .groupBy(
            *schemas.EVENT_COLUMNS,
            when(~is_valid, col("as_written")).alias("as_written"),
        )
        .agg(count("*").alias("copies"))
        .withColumn("output", when(is_valid, _SEARCHES).otherwise(_QUARANTINE))
    )
    partition_columns = ["output", *DATE_PARTS]
    with folders.draft(lake.spark, output_dir) as staging_dir:
        write_new(
            rebalance_for_write(with_date_parts(deduplicated_df), partition_columns),
            staging_dir,
            partition_columns,
        )
        for name in (_QUARANTINE, _SEARCHES):
            folders.create(lake.spark, f"{staging_dir}/output={name}")
            folders.swap_in_folder(
                lake.spark, f"{staging_dir}/output={name}", f"{output_dir}/{name}"
            )


def read_migrated(spark: SparkSession, output_dir: str) -> DataFrame:
    schema = f"{schemas.EVENTS_SCHEMA}, copies bigint, year int, month int, day int"
    return folders.read_parquet(spark, f"{output_dir}/{_SEARCHES}", schema)


def read_quarantined(spark: SparkSession, output_dir: str) -> DataFrame:
    schema = f"as_written struct<{schemas.LAKE_ROWS_SCHEMA}>, copies bigint"
    return folders.read_parquet(spark, f"{output_dir}/{_QUARANTINE}", schema).select(
        "as_written.*", "copies"
    )
