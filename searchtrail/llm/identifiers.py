"""Supported types of personal identifier (PII), with their detection patterns and validators."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    exists,
    forall,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    transform,
    when,
)


class IdentifierType(NamedTuple):
    """A PII detector. `pattern` matches are leftmost and non-overlapping; those failing `is_valid` are dropped, not retried.

    `clue` is a cheap prefilter regex that matches every text containing a `pattern` match.
    """

    name: str
    clue: str
    pattern: str
    is_valid: Callable[[Column], Column]

    def matches(self, text: Column) -> Column:
        return regexp_extract_all(text, lit(self.pattern), 0)

    def occurs_in(self, text: Column) -> Column:
        return when(
            text.rlike(self.clue), exists(self.matches(text), self.is_valid)
        ).otherwise(False)


def _digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_ip_address(match: Column) -> Column:
    return forall(
        split(match, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card(match: Column) -> Column:
    def luhn_value(digit: Column, index_from_right: Column) -> Column:
        weighted = digit.cast("int") * (1 + index_from_right % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    values = transform(split(reverse(_digits(match)), ""), luhn_value)
    passes_luhn = (
        aggregate(values, lit(0), lambda total, value: total + value) % 10 == 0
    )
    return when(length(_digits(match)).between(16, 19), passes_luhn).otherwise(False)


def _is_phone(match: Column) -> Column:
    return length(_digits(match)).between(8, 15)


# The lookbehinds and possessive quantifiers do not affect what matches. They keep matching linear and prevent
# stack overflows on very long runs of digits or letters.
IDENTIFIER_TYPES = (
    IdentifierType(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: lit(True),
    ),
    IdentifierType(
        "ip", r"[0-9]\.", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip_address
    ),
    IdentifierType("card", "[0-9]", r"[0-9](?:[\x20-]?[0-9])++", _is_card),
    IdentifierType("phone", r"\+", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone),
)
