"""Account registration, user lookups and detection of related accounts."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable
from functools import partial

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    lower,
    pandas_udf,
    sha2,
    substring,
    when,
)

from searchtrail.functions.text import is_email, is_missing, utf16_length
from searchtrail.operators.admission import resolve_claims_in_order
from searchtrail.operators.components import connected_components
from searchtrail.operators.lookup import lookup
from searchtrail.sources import folders
from searchtrail.sources.scratch import materialize
from searchtrail.sources.versioned import VersionedTable
from searchtrail.sources.writers import Batch, replace_folder

MIN_PASSWORD_LENGTH = 6
UNIQUE_FIELDS = ("email", "username")
PUBLIC_FIELDS = ("_id", "username", "email", "image")

_STORED_ACCOUNTS_SCHEMA = (
    "_id string, username string, email string, password string, image string"
)
_OUTCOMES_SCHEMA = "seq bigint, email string, username string, outcome string"


def account_table(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(spark, folder, _STORED_ACCOUNTS_SCHEMA)


def signup_validation_error() -> Column:
    """Return a signup's first field validation error, or null if its fields are valid."""
    return (
        when(
            is_missing("email") | is_missing("password") | is_missing("username"),
            "missing_field",
        )
        .when(~is_email("email"), "invalid_email")
        .when(utf16_length("password") < MIN_PASSWORD_LENGTH, "short_password")
    )


def signup_outcomes(signups: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the `outcome` of each signup, as if processed sequentially in `seq` order.

    Passwords are dropped in the first projection, so they are never written to shuffle files or scratch tables.
    """
    validated = signups.select(
        "seq", *UNIQUE_FIELDS, signup_validation_error().alias("fault")
    )
    candidates = validated.where(col("fault").isNull())
    for field in UNIQUE_FIELDS:
        candidates = lookup(
            candidates, accounts.select(field).distinct(), [field], "left_anti"
        )
    accepted = resolve_claims_in_order(candidates, "seq", UNIQUE_FIELDS)

    # `holder` is null for existing accounts, which predate every signup.
    email_holders = (
        accepted.select("email", col("seq").alias("holder"))
        .unionByName(accounts.select("email").distinct(), allowMissingColumns=True)
        .withColumn("held", lit(True))
    )
    outcome = (
        when(col("holder") == col("seq"), "accepted")
        .when(
            col("held") & (col("holder").isNull() | (col("holder") < col("seq"))),
            "email_taken",
        )
        .otherwise("username_taken")
    )
    outcomes = lookup(validated, email_holders, ["email"]).withColumn(
        "outcome", coalesce("fault", outcome)
    )
    return outcomes.select("seq", *UNIQUE_FIELDS, "outcome")


def register(
    signups: DataFrame,
    table: VersionedTable,
    outcomes_dir: str,
    batch_no: int,
    hash_password: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Record each signup's outcome, append accepted signups to the account table, and return the outcomes.

    Without `hash_password`, new accounts have no password. Rerunning an already registered batch is a no-op.
    """
    batch = Batch("signups", batch_no)
    batch_dir = f"{outcomes_dir}/{batch.folder}"
    read_outcomes = partial(
        folders.read_parquet, table.spark, batch_dir, _OUTCOMES_SCHEMA
    )
    if table.has_applied(batch):
        return read_outcomes()

    replace_folder(signup_outcomes(signups, table.read()), batch_dir)
    account_id = substring(
        sha2(concat_ws(":", lit(batch_no), "seq", "email"), 256), 1, 24
    )
    accepted = (
        read_outcomes()
        .where(col("outcome") == "accepted")
        .withColumn("_id", account_id)
    )
    if hash_password:
        valid_signups = signups.where(signup_validation_error().isNull())
        accepted = accepted.join(
            valid_signups.select(
                "seq", hash_password(col("password")).alias("password")
            ),
            "seq",
        )
    table.append(accepted.drop("seq", "outcome"), batch)
    return read_outcomes()


def scrypt_hash(password: Column, cost: int = 1 << 14) -> Column:
    """Hash a password with a random salt, formatted as `scrypt$<cost>$<salt>$<hash>`.

    scrypt is intentionally slow. It runs in a UDF because Spark has no built-in password hashing.
    """

    @pandas_udf("string")
    def scrypt_udf(passwords: pd.Series) -> pd.Series:
        def hash_password(plaintext: str) -> str:
            salt = os.urandom(16)
            return f"scrypt${cost}${salt.hex()}${hashlib.scrypt(plaintext.encode(), salt=salt, n=cost, r=8, p=1).hex()}"

        return passwords.map(hash_password, na_action="ignore")

    return scrypt_udf.asNondeterministic()(password)


def lookup_accounts(accounts: DataFrame, field: str, keys: DataFrame) -> DataFrame:
    """Return the public fields of accounts whose `field` matches a value in the single-column DataFrame `keys`."""
    matched = lookup(
        accounts.select(*PUBLIC_FIELDS),
        keys.toDF(field).distinct(),
        [field],
        "left_semi",
    )
    return matched.select(*PUBLIC_FIELDS)


def _unpivot_unique_fields(df: DataFrame, id_col: str, value_col: str) -> DataFrame:
    """Unpivot to one row per `id_col` and non-empty email or username, with the source column name in `field`."""
    return df.unpivot(id_col, list(UNIQUE_FIELDS), "field", value_col).where(
        col(value_col) != ""
    )


def find_case_conflicts(accounts: DataFrame) -> DataFrame:
    """Find accounts with case-insensitive duplicate emails or usernames, which signup does not prevent."""
    values = _unpivot_unique_fields(accounts, "_id", "original").withColumn(
        "folded", lower("original")
    )
    groups = values.groupBy("field", "folded").agg(
        count("*").alias("group_size"), F.min("_id").alias("first_id")
    )
    conflicts = lookup(
        values, groups.where(col("group_size") > 1), ["field", "folded"], "inner"
    )
    return conflicts.select(
        "field", "_id", "original", "folded", "group_size", "first_id"
    )


def group_linked_signups(signups: DataFrame) -> DataFrame:
    """Group signups into connected components by shared email or username, with counts for each group.

    Each signup is linked to the first signup with the same value, so even a heavily skewed username adds only
    one edge per signup. That first signup also represents the value when counting a group's distinct values.
    """
    values = _unpivot_unique_fields(signups, "seq", "value")
    first_occurrences = values.groupBy("field", "value").agg(
        F.min("seq").alias("first")
    )
    occurrences = materialize(
        lookup(values, first_occurrences, ["field", "value"], "inner").drop("value")
    )
    is_first = col("seq") == col("first")
    components = connected_components(
        occurrences.where(~is_first).select("seq", "first").toDF("a", "b")
    )

    members = materialize(
        occurrences.where(is_first)
        .unionByName(signups.select("seq"), allowMissingColumns=True)
        .join(components.withColumnRenamed("node", "seq"), "seq", "left")
        .select("seq", "field", coalesce("component", "seq").alias("component"))
    )
    is_signup = col("field").isNull()
    groups = members.groupBy("component").agg(
        F.min("seq").alias("group_id"),
        count_if(is_signup).alias("attempts"),
        count_if(col("field") == "email").alias("emails"),
        count_if(col("field") == "username").alias("usernames"),
    )
    return lookup(members.where(is_signup), groups, ["component"], "inner").drop(
        "component", "field"
    )
