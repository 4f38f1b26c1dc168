"""Readers for the site's tables, stored as `<name>.parquet` in one data directory."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from searchtrail.sources import schemas


class LookupTables(NamedTuple):
    """The three manually maintained lookup tables, each with a `snapshot_month` column."""

    keyword_map: DataFrame
    user_map: DataFrame
    region_map: DataFrame


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_lookup_tables(spark: SparkSession, data_dir: str) -> LookupTables:
    return LookupTables(*read_tables(spark, data_dir, *LookupTables._fields))
