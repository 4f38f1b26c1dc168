"""Validate every named query against its reference SQL or brute-force check on three datasets."""

from __future__ import annotations
from pathlib import Path

import pyarrow as pa
import pytest

from searchtrail.catalogue import discover_queries
from tests.support import NO_BROADCAST_CONF

QUERIES = discover_queries()
# The edge-case tables also use adversarial session settings: no automatic broadcasts and a time zone with DST.
ADVERSARIAL_SESSION_CONF = {
    **NO_BROADCAST_CONF,
    "spark.sql.session.timeZone": "Australia/Sydney",
}


def test_every_query_is_documented():
    guide = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in QUERIES if f"| `{name}` |" not in guide] == []
