"""Build and validate search documents, and format them for the history page."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    date_format,
    get,
    posexplode,
    size,
    to_date,
    when,
)

from searchtrail.functions.text import capitalize_first, is_missing
from searchtrail.functions.times import time_literal
from searchtrail.operators.lookup import lookup
from searchtrail.sources.schemas import SEARCH_TYPES


def with_reject_reason(documents: DataFrame, *, check_user: bool = True) -> DataFrame:
    """Add `reject_reason`: the first failed validation rule, or null if valid. Image and timestamp are optional."""
    reason = (
        when(is_missing("userid") & check_user, "missing_user")
        .when(col("id").isNull(), "missing_id")
        .when(is_missing("title"), "missing_title")
        .when(is_missing("searchtype"), "missing_type")
        .when(~col("searchtype").isin(*SEARCH_TYPES), "bad_type")
        .when(is_missing("keyword"), "missing_keyword")
    )
    return documents.withColumn("reject_reason", reason)


def with_default_time(documents: DataFrame, run_time: datetime) -> DataFrame:
    """Fill null `createdat` values with `run_time` and flag those rows in `time_defaulted`."""
    return documents.withColumns(
        {
            "time_defaulted": col("createdat").isNull(),
            "createdat": coalesce("createdat", time_literal(run_time)),
        }
    )


def from_responses(responses: DataFrame) -> DataFrame:
    """Build a document from the first hit of each non-empty search response, using the request id as `_id`."""
    first_hit = get("results", 0)
    searchtype = col("searchtype")
    return responses.filter(size("results") > 0).select(
        col("request_id").cast("string").alias("_id"),
        "userid",
        first_hit["id"].alias("id"),
        when(searchtype == "person", first_hit["profile_path"])
        .otherwise(first_hit["poster_path"])
        .alias("image"),
        when(searchtype == "movie", first_hit["title"])
        .otherwise(first_hit["name"])
        .alias("title"),
        "searchtype",
        col("query_text").alias("keyword"),
        col("requested_at").alias("createdat"),
    )


def from_embedded_history(accounts: DataFrame) -> DataFrame:
    """Explode each account's legacy embedded history into documents, using `<user>:<position>` as `_id`."""
    entries = accounts.select(
        col("_id").alias("userid"), posexplode("searchhistory").alias("index", "entry")
    )
    return entries.select(
        concat_ws(":", "userid", col("index") + 1).alias("_id"), "userid", "entry.*"
    )


def build_history_page(documents: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the documents of existing accounts, with date and type labels for the history page."""
    formatted = documents.select(
        "_id",
        "userid",
        "id",
        "title",
        "image",
        date_format(to_date("createdat"), "MMM d, yyyy").alias("date_label"),
        capitalize_first("searchtype").alias("type_label"),
    )
    return lookup(
        formatted, accounts.select(col("_id").alias("userid")), ["userid"], "left_semi"
    ).select(formatted.columns)
