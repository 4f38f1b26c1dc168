"""Shared tokenizer utilities: tokenizer files, the byte alphabet and token id serialization.

A text's token ids are stored as a single binary value of little-endian unsigned 32-bit integers. Training
data loaders memory-map this format, and Spark can transfer it without processing individual ids.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Callable, Hashable, Sequence
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import octet_length

ID_TYPE = "<u4"
ID_BYTES = 4
MAX_TOKENIZER_BYTES = 64 << 20
# About 80 MB of cached words per Python worker.
_MAX_CACHE_ENTRIES = 600_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of `name` in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(path: str) -> Broadcast:
    """Broadcast the contents of a tokenizer JSON file so executors do not need a local copy."""
    if os.path.getsize(path) > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer file")
    return SparkSession.active().sparkContext.broadcast(
        Path(path).read_text(encoding="utf-8")
    )


def byte_alphabet() -> list[str]:
    """Return the character that represents each byte in a byte-level vocabulary.

    Visible Latin-1 characters map to themselves, and all other bytes map to code points starting at U+0100.
    """
    substitutes = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]


def serialize_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def id_count(ids: Column | str) -> Column:
    return (octet_length(ids) / ID_BYTES).cast("long")


class BoundedCache(dict):
    """A memoization cache that is cleared when full. Frequent words are quickly cached again."""

    def __init__(self, compute: Callable[[Hashable], bytes]):
        self._compute = compute

    def __missing__(self, key: Hashable) -> bytes:
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        self[key] = value = self._compute(key)
        return value
