"""Serialize integer arrays as compressed binary values to avoid per-element overhead in Spark."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_CODEC = pa.Codec("zstd")


def pack(values: np.ndarray) -> bytes:
    """Split integers into byte planes and compress them, omitting high-order planes that are all zero."""
    unsigned = np.ascontiguousarray(values, "<i8").view("<u8")
    width = max(1, (int(unsigned.max(initial=0)).bit_length() + 7) // 8)
    planes = unsigned.view(np.uint8).reshape(-1, 8).T[:width].flatten()
    return (
        bytes([width])
        + len(planes).to_bytes(7, "little")
        + _CODEC.compress(planes, asbytes=True)
    )


def unpack(packed: pa.BinaryScalar) -> np.ndarray:
    buffer = memoryview(packed.as_buffer())
    planes = np.frombuffer(
        _CODEC.decompress(buffer[8:], int.from_bytes(buffer[1:8], "little")), np.uint8
    )
    values = np.zeros((len(planes) // buffer[0], 8), np.uint8)
    for byte_index, plane in enumerate(planes.reshape(buffer[0], -1)):
        values[:, byte_index] = plane
    return values.view("<i8").ravel()
