"""Job sources and sinks: a folder, or any Spark connector with its options."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType, TimestampNTZType, TimestampType

from searchtrail.functions.times import parse_iso, to_utc_ntz
from searchtrail.sources import folders, schemas

_FILE_FORMATS = {"parquet", "orc", "json", "csv"}
_MESSAGE_COLUMNS = {
    "partition": "msg_partition",
    "offset": "msg_offset",
    "timestamp": "sent_at",
    "value": "payload",
}


@dataclass(frozen=True)
class Endpoint:
    """A Spark data source format with its options. Connectors need their JARs on the classpath."""

    format: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def folder(
        cls, path: str, file_format: str = "parquet", **options: str
    ) -> Endpoint:
        return cls(file_format, {"path": path, **options})

    @classmethod
    def parse(cls, spec: str) -> Endpoint:
        """Parse `format?option=value&option=value`. A string without `?` is treated as a Parquet folder path."""
        format_name, separator, options = spec.partition("?")
        return (
            cls(format_name, dict(parse_qsl(options, strict_parsing=True)))
            if separator
            else cls.folder(spec)
        )

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        return self._load(spark.read, schema)

    def read_events(self, spark: SparkSession) -> DataFrame:
        """Read an event table, including `ingest_date` if the source is a folder partitioned by that column."""
        date_partitions = self.format in _FILE_FORMATS and folders.partitions(
            spark, self.options["path"], "ingest_date"
        )
        return self.read(
            spark,
            (
                f"{schemas.EVENTS_SCHEMA}, ingest_date date"
                if date_partitions
                else schemas.EVENTS_SCHEMA
            ),
        )

    def read_stream(self, spark: SparkSession, schema: str) -> DataFrame:
        return self._load(spark.readStream, schema)

    def read_changes(self, spark: SparkSession) -> DataFrame:
        """Read the change feed as a stream. JSON and connector sources use the document store's native field names."""
        if self.format in ("parquet", "orc"):
            return self.read_stream(spark, schemas.CHANGES_SCHEMA)
        reader = spark.readStream.format(self.format).options(**self.options)
        return normalize_change_events(
            reader.schema(schemas.STORE_EVENTS_SCHEMA).load()
        )

    def read_messages(self, spark: SparkSession) -> DataFrame:
        """Read a topic as a stream of `msg_partition`, `msg_offset`, `sent_at` and `payload`.

        The source can be a Kafka subscription, a text folder with one message per line (no offsets or
        timestamps), or a table that already has the last three columns.
        """
        if self.format not in ("kafka", "text"):
            return normalize_broker_records(
                self.read_stream(spark, schemas.MESSAGES_SCHEMA)
            )
        return normalize_broker_records(
            spark.readStream.format(self.format).options(**self.options).load()
        )

    def append(self, df: DataFrame) -> None:
        df.write.format(self.format).options(**self.options).mode("append").save()

    def write_stream(self, df: DataFrame) -> DataStreamWriter:
        return df.writeStream.format(self.format).options(**self.options)

    def _load(self, reader, schema: str) -> DataFrame:
        reader = reader.format(self.format).options(**self.options)
        return conform_to_schema(
            (reader.schema(schema) if self.format in _FILE_FORMATS else reader).load(),
            schema,
        )


def normalize_change_events(raw_events: DataFrame) -> DataFrame:
    """Convert raw document store events to the change feed schema. Missing fields are null."""
    document = col("fullDocument").withField(
        "createdAt", parse_iso(col("fullDocument.createdAt"))
    )
    parsed_df = raw_events.select(
        col("_id").try_cast("long"),
        parse_iso(col("clusterTime")),
        "operationType",
        "documentKey._id",
        document,
    )
    return conform_to_schema(
        parsed_df.toDF(*StructType.fromDDL(schemas.CHANGES_SCHEMA).names),
        schemas.CHANGES_SCHEMA,
    )


def normalize_broker_records(records: DataFrame) -> DataFrame:
    """Convert broker records to the message schema, filling missing columns with nulls."""
    renamed_df = records.withColumnsRenamed(_MESSAGE_COLUMNS)
    missing_columns = {
        name: lit(None)
        for name in _MESSAGE_COLUMNS.values()
        if name not in renamed_df.columns
    }
    return conform_to_schema(
        renamed_df.withColumns(missing_columns),
        f"msg_partition int, {schemas.MESSAGES_SCHEMA}",
    )


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast the columns in `schema`. Conversions from `timestamp` to `timestamp_ntz` use UTC."""
    timestamp_columns = {
        column.name.lower()
        for column in df.schema
        if column.dataType == TimestampType()
    }
    columns = []
    for target_field in StructType.fromDDL(schema):
        value = col(target_field.name).cast(target_field.dataType)
        if (
            target_field.dataType == TimestampNTZType()
            and target_field.name.lower() in timestamp_columns
        ):
            value = to_utc_ntz(col(target_field.name))
        columns.append(value.alias(target_field.name))
    return df.select(columns)
