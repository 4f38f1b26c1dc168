"""Repair and reprocess quarantined messages that have an unambiguous fix."""

from __future__ import annotations

from datetime import datetime
from string import ascii_lowercase, ascii_uppercase
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    col,
    concat,
    concat_ws,
    from_json,
    isnotnull,
    isnull,
    lit,
    map_keys,
    map_values,
    nvl2,
    schema_of_variant,
    size,
    timestamp_millis,
    to_json,
    transform,
    translate,
    try_element_at,
    when,
)

from searchtrail.functions.times import time_literal, to_utc_ntz
from searchtrail.sources import folders, schemas
from searchtrail.sources.folder_table import FILE_COLUMN, FolderTable
from searchtrail.sources.scratch import materialize
from searchtrail.sources.writers import Batch
from searchtrail.streaming.ingest import append_events, with_distinct_stamps
from searchtrail.streaming.messages import MEMBERS, decode_messages

# The last millisecond of the year 9999.
_MAX_EPOCH_MILLIS = 253_402_300_799_999
_REPAIRABLE_ERRORS = ("missing_field", "bad_time")


def replay_quarantine(
    spark: SparkSession, quarantine_dir: str, events_dir: str, run_time: datetime
) -> int:
    """Move repairable messages from quarantine to the event table and return the number moved.

    Messages are timestamped with `run_time` and published in the same operation that removes them from
    quarantine. Run this only while `ingest` is stopped, so that ingestion timestamps increase monotonically.
    """
    quarantine = FolderTable(
        spark, quarantine_dir, f"msg_partition int, {schemas.MESSAGES_SCHEMA}"
    )
    repaired_df = materialize(
        repair_and_decode(quarantine.read()).filter(isnull("reason"))
    )
    counts_by_file = dict(repaired_df.groupBy(FILE_COLUMN).count().collect())
    if counts_by_file:
        batch = Batch(f"replay-{uuid4().hex[:8]}", 1)
        staging_dir = f"{events_dir}/_staged/{batch.writer}"
        timestamped_df = repaired_df.withColumn(
            "cassandra_timestamp", time_literal(run_time)
        )
        append_events(with_distinct_stamps(timestamped_df), staging_dir, batch)
        (batch_dir,) = folders.glob_suffixes(spark, staging_dir, f"/*/{batch.folder}")

        quarantined_df = quarantine.read(counts_by_file)
        invalid_df = (
            repair_and_decode(quarantined_df)
            .filter(isnotnull("reason"))
            .select(quarantined_df.columns)
        )
        quarantine.replace(
            invalid_df,
            counts_by_file,
            along_with={f"{staging_dir}{batch_dir}": f"{events_dir}{batch_dir}"},
        )
    return sum(counts_by_file.values())


def repair_and_decode(messages: DataFrame) -> DataFrame:
    """Repair well-formed JSON objects and decode them with `decode_messages`, preserving the original `payload`.

    A missing field is filled from a field whose name differs only in ASCII case and underscores, provided exactly
    one such name exists. A timestamp given as a digits-only number is parsed as epoch milliseconds.
    """
    payload_json = when(
        col("reason").isin(*_REPAIRABLE_ERRORS), col("payload").cast("string")
    )
    variant_map, string_map = (
        from_json(payload_json, f"map<string, {dtype}>")
        for dtype in ("variant", "string")
    )
    value_types = transform(
        map_values(variant_map), lambda value: schema_of_variant(value)
    )
    fields = arrays_zip(
        map_keys(string_map).alias("name"),
        value_types.alias("kind"),
        map_values(string_map).alias("text"),
    )
    repaired_payload = concat(
        lit("{"), concat_ws(",", *map(_repair_json_field, MEMBERS)), lit("}")
    ).cast("binary")
    candidates = (
        decode_messages(messages)
        .select(*messages.columns, fields.alias("_members"))
        .withColumns(
            {
                "_original": col("payload"),
                "payload": nvl2("_members", repaired_payload, "payload"),
            }
        )
    )
    return (
        decode_messages(candidates)
        .withColumn("payload", col("_original"))
        .drop("_members", "_original")
    )


def _repair_json_field(name: str) -> Column:
    """Return the JSON pair `"name":value`, or null if the field is still missing. Mistyped values become `false`."""
    exact_matches = F.filter("_members", lambda field: field["name"] == name)
    normalized_matches = F.filter(
        "_members", lambda field: _normalize_field_name(field["name"]) == name.lower()
    )
    matches = when(size(exact_matches) > 0, exact_matches).when(
        size(array_distinct(normalized_matches["name"])) == 1, normalized_matches
    )
    field = try_element_at(matches, lit(-1))

    value = when(field["kind"] == "STRING", _to_json_string(field["text"])).when(
        field["kind"] == "VOID", "null"
    )
    if name == "createdAt":
        # The JSON parser normalizes -0 to 0, so check the raw payload for the sign.
        is_negative_zero = (field["text"] == "0") & col("payload").cast("string").rlike(
            r":\s*-0\s*[,}]"
        )
        epoch_millis = when(
            (field["kind"] == "BIGINT") & ~is_negative_zero,
            field["text"].try_cast("long"),
        )
        timestamp_str = to_utc_ntz(timestamp_millis(epoch_millis)).cast("string")
        value = value.when(
            epoch_millis.between(0, _MAX_EPOCH_MILLIS), _to_json_string(timestamp_str)
        )
    return concat(lit(f'"{name}":'), value.when(field.isNotNull(), "false"))


def _normalize_field_name(name: Column) -> Column:
    return translate(name, f"{ascii_uppercase}_", ascii_lowercase)


def _to_json_string(text: Column) -> Column:
    return to_json(text.cast("variant"))
