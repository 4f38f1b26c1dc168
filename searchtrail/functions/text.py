"""String normalization and validation for keywords, labels and signup fields."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat,
    contains,
    length,
    lit,
    lower,
    ltrim,
    nullif,
    regexp_count,
    regexp_like,
    regexp_replace,
    substr,
    substring,
    trim,
    upper,
    when,
)

_CONTROL_SPACES = "\t\n\v\f\r"

# One character of an email address part: anything except @ and what browsers treat as whitespace.
_EMAIL_PART = r"[^@\x09-\x0D\uFEFF\p{Z}]"
# Match the dot with a lookahead to keep matching linear on very long input.
_EMAIL = rf"\A{_EMAIL_PART}++@(?={_EMAIL_PART}+?\.{_EMAIL_PART}){_EMAIL_PART}++\z"


def fold(text: Column | str) -> Column:
    """Normalize text: lowercase it, collapse ASCII whitespace to single spaces and trim it."""
    # Few keywords have whitespace to collapse, and checking for it is much cheaper than the regex replacement.
    needs_collapse = reduce(
        operator.or_, (contains(text, lit(space)) for space in ["  ", *_CONTROL_SPACES])
    )
    collapsed = when(
        needs_collapse, regexp_replace(text, f"[ {_CONTROL_SPACES}]+", " ")
    )
    return trim(lower(coalesce(collapsed, text)))


def has_words(text: Column | str) -> Column:
    """Return true if the text contains anything besides ASCII whitespace. Cheaper than checking `fold(text)`."""
    return ltrim(text, lit(f" {_CONTROL_SPACES}")) != ""


def empty_to_null(text: Column | str) -> Column:
    return nullif(text, lit(""))


def nullify_empty_strings(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column, as a CSV round trip does."""
    return df.withColumns(
        {name: empty_to_null(name) for name, dtype in df.dtypes if dtype == "string"}
    )


def is_missing(text: Column | str) -> Column:
    """Return true for null or empty strings. Whitespace-only strings do not count as missing."""
    return coalesce(text, lit("")) == ""


def capitalize_first(text: Column | str) -> Column:
    """Uppercase the first character and, unlike `initcap`, leave the rest unchanged."""
    return concat(upper(substring(text, 1, 1)), substr(text, lit(2)))


def utf16_length(text: Column | str) -> Column:
    """Return the length in UTF-16 code units, as in JavaScript: non-BMP characters count twice."""
    return length(text) + regexp_count(text, lit(r"[\x{10000}-\x{10FFFF}]"))


def is_email(text: Column | str) -> Column:
    """Return true if the entire string matches the pattern A@B.C."""
    return regexp_like(text, lit(_EMAIL))
