"""User data erasure: delete a user's rows from every stored table and produce an audit receipt."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_xor,
    broadcast,
    col,
    concat,
    contains,
    count,
    decode,
    explode,
    isnull,
    lit,
    map_from_arrays,
    pmod,
    sha2,
    split,
    substring_index,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from searchtrail.lake.purge import PURGE_KEY, get_key_locations, remove_rows
from searchtrail.operators.lookup import lookup, make_reusable_lookup
from searchtrail.session import run_concurrently
from searchtrail.sources import folders, schemas
from searchtrail.sources.folder_table import StoredTable, open_table
from searchtrail.sources.scratch import materialize, materialize_counted
from searchtrail.sources.writers import replace_folder

# Row ownership in these tables is resolved through the accounts and history tables, so erase these first.
_INDIRECT_TABLES = ("signups", "search_changes")
_DIRECT_TABLES = (
    "search_log",
    "lake_rows",
    "search_history",
    "topic_messages",
    "search_responses",
    "delete_requests",
    "accounts",
    "user_map",
    "report",
)
_SCHEMAS = {
    **schemas.TABLE_SCHEMAS,
    "lake_rows": schemas.LAKE_FILE_SCHEMA,
    "user_map": schemas.USER_MAP_SCHEMA,
    "report": schemas.REPORT_SCHEMA,
}
_COUNTS_SCHEMA = "userid string, rows_removed bigint, table_name string"
# Caps the number of distinct short hashes, so they can be broadcast regardless of the number of ids.
_SHORT_HASHES = 1 << 22


class ErasureResult(NamedTuple):
    """The `receipt` has `userid`, `table_name`, the user's `rows_removed` and the table's `rows_left`.

    `leftovers` lists the directories of superseded files and older versions. They are invisible to readers but
    still contain the erased rows. The library never deletes files from a caller's table, so the erasure is
    complete only once the caller has deleted these directories.
    """

    receipt: DataFrame
    leftovers: list[str]


class _Ownership(NamedTuple):
    """Maps rows to users: `key` is a row's join key, and `owners` maps each key to one or more `userid` values."""

    key: Column
    owners: DataFrame


def requested_users(requests: DataFrame) -> DataFrame:
    """Return the distinct non-empty `userid` values."""
    return materialize(requests.select("userid").filter(col("userid") != "").distinct())


def erase_users(
    requests: DataFrame, locations: Mapping[str, Sequence[str]], receipts_dir: str
) -> ErasureResult:
    """Delete the requesting users' rows from the tables and verify that none remain.

    `locations` maps each table type to its paths. List a Parquet lake under `search_log`, and a quarantine
    under the type of its rows. Counts are written before a table's rows are deleted, to a path derived from
    the user ids, so rerunning after an interruption produces the same tables and the same receipt.
    """
    if unknown_types := locations.keys() - {*_INDIRECT_TABLES, *_DIRECT_TABLES}:
        raise ValueError(f"unknown kinds of table: {', '.join(sorted(unknown_types))}")
    spark = requests.sparkSession
    users = requested_users(requests)
    tables = dict(
        zip(
            locations,
            run_concurrently(
                spark,
                *(partial(_open_tables, spark, *entry) for entry in locations.items()),
            ),
        )
    )
    receipts_dir = f"{receipts_dir}/users={users.agg(F.hex(bit_xor(xxhash64('userid')))).first()[0]}"

    def erase_tables(name: str) -> tuple[str, int]:
        ownership = _resolve_ownership(name, users, tables)
        return name, sum(
            _erase_from_table(table, ownership, f"{receipts_dir}/table_name={name}")
            for table in tables[name]
        )

    rows_left = {}
    for table_names in (_INDIRECT_TABLES, _DIRECT_TABLES):
        rows_left |= run_concurrently(
            spark,
            *(partial(erase_tables, name) for name in table_names if name in tables),
        )

    rows_left_map = map_from_arrays(
        lit(list(rows_left)), lit(list(rows_left.values())).cast("array<long>")
    )
    removed_counts = folders.read_parquet(spark, receipts_dir, _COUNTS_SCHEMA)
    receipt = (
        users.select("userid", explode(rows_left_map).alias("table_name", "rows_left"))
        .join(removed_counts, ["userid", "table_name"], "left")
        .groupBy("userid", "table_name")
        .agg(
            zeroifnull(F.sum("rows_removed")).alias("rows_removed"),
            F.max("rows_left").alias("rows_left"),
        )
    )
    all_tables = [table for table_group in tables.values() for table in table_group]
    return ErasureResult(
        receipt,
        [folder for table in all_tables for folder in table.superseded_folders()],
    )


def _open_tables(
    spark: SparkSession, name: str, paths: Sequence[str]
) -> list[StoredTable]:
    """Open the tables at `paths`, including a CSV lake's full snapshots, which normal reads skip."""
    snapshots = [
        folder
        for path in paths
        for folder in folders.paths_if_exists(spark, f"{path}/_snapshots")
    ]
    return [open_table(spark, path, _SCHEMAS[name]) for path in [*paths, *snapshots]]


def _erase_from_table(
    table: StoredTable, ownership: _Ownership, receipts_dir: str
) -> int:
    """Record per-user deletion counts, delete the rows, and return the remaining row count.

    One scan counts matching rows by user and location. A second verifies the rewrite and counts the remaining rows.
    """
    key, owners = ownership
    receipt_path = (
        f"{receipts_dir}/location={sha256(table.path.encode()).hexdigest()[:16]}"
    )
    key_locations = get_key_locations(table, key)
    purge_keys = owners.withColumnRenamed("key", PURGE_KEY)
    join = make_reusable_lookup(key_locations, purge_keys, [PURGE_KEY])

    grouped = join(key_locations, purge_keys, [PURGE_KEY], "inner").groupingSets(
        [["userid"], ["place"]], "userid", "place"
    )
    counts, num_groups = materialize_counted(
        grouped.agg(count("*").alias("rows_removed"))
    )
    if not num_groups:
        return key_locations.count()
    user_counts, location_counts = (
        counts.select(name, "rows_removed").dropna() for name in ("userid", "place")
    )
    replace_folder(user_counts, receipt_path)
    remove_rows(table, key, owners, dict(location_counts.collect()), join)

    remaining = join(
        table.read().select(key.alias(PURGE_KEY)), purge_keys, [PURGE_KEY], "left"
    )
    rows_left, unerased_count = remaining.agg(count("*"), count("userid")).first()
    if unerased_count:
        raise RuntimeError(f"{table.path} still holds rows of erased users")
    return rows_left


def _resolve_ownership(
    name: str, users: DataFrame, tables: Mapping[str, list[StoredTable]]
) -> _Ownership:
    def read_columns(table_type: str, *columns: str) -> DataFrame:
        empty_df = users.sparkSession.createDataFrame([], _SCHEMAS[table_type]).limit(0)
        dfs = [empty_df, *(table.read() for table in tables.get(table_type, []))]
        return reduce(DataFrame.union, (df.select(*columns) for df in dfs))

    def filter_to_users(keys: DataFrame) -> DataFrame:
        return materialize(lookup(keys, users, ["userid"], "left_semi").distinct())

    if name == "signups":
        emails = read_columns("accounts", "email", "_id").filter(col("email") != "")
        return _Ownership(col("email"), filter_to_users(emails.toDF("key", "userid")))
    if name == "search_changes":
        changes = read_columns(
            name, "change_id", "documentkey", "fulldocument.userid"
        ).toDF("key", "_id", "userid")
        # Changes are matched by document key, so the change id is only needed here when that key is null.
        change_keys = changes.withColumn("key", when(isnull("_id"), col("key")))
        documents = filter_to_users(
            change_keys.unionByName(
                read_columns("search_history", "_id", "userid"),
                allowMissingColumns=True,
            )
        )
        matched_by_document = lookup(
            changes.drop("userid"), documents.drop("key"), ["_id"], "inner"
        )
        user_changes = matched_by_document.unionByName(documents.filter(isnull("_id")))
        return _Ownership(
            col("change_id"),
            materialize(user_changes.select("key", "userid").distinct()),
        )
    if name == "topic_messages":
        return _Ownership(
            _digest("payload"),
            materialize(_find_user_mentions(read_columns(name, "payload"), users)),
        )
    return _Ownership(
        col("_id" if name == "accounts" else "userid"),
        users.withColumn("key", col("userid")),
    )


def _digest(payload: str) -> Column:
    return unhex(sha2(payload, 256))


def _find_user_mentions(messages: DataFrame, users: DataFrame) -> DataFrame:
    """Return (payload digest, user id) pairs for payloads containing a double-quoted user id, even if malformed.

    Payloads are decoded as Latin-1, which accepts any bytes, split on quotes and joined to the ids by token.
    Tokens are prefiltered against the ids' short hashes to avoid shuffling each payload once per token.
    """
    quoted_id = concat(lit('"'), "userid", lit('"')).cast("binary")
    id_tokens = users.withColumn(
        "piece",
        substring_index(decode(col("userid").cast("binary"), "ISO-8859-1"), '"', 1),
    )
    payload_tokens = messages.withColumn(
        "piece", explode(array_distinct(split(decode("payload", "ISO-8859-1"), '"')))
    )
    short_hash = pmod(xxhash64("piece"), _SHORT_HASHES)
    id_hashes = broadcast(id_tokens.select(short_hash.alias("wanted")).distinct())
    candidates = payload_tokens.join(
        id_hashes, short_hash == col("wanted"), "left_semi"
    )
    matches = lookup(candidates, id_tokens, ["piece"], "inner").filter(
        contains("payload", quoted_id)
    )
    return matches.select(_digest("payload").alias("key"), "userid").distinct()
