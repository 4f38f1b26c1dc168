"""Resize Arrow record batches to a fixed number of rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa


def rebatch(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty batches of `batch_size` rows, preserving row order. Only the last batch may be smaller."""
    buffer, remaining_capacity = [], batch_size
    for batch in batches:
        while len(batch) >= remaining_capacity:
            yield pa.concat_batches([*buffer, batch.slice(0, remaining_capacity)])
            buffer = []
            batch = batch.slice(remaining_capacity)
            remaining_capacity = batch_size
        buffer.append(batch)
        remaining_capacity -= len(batch)
    if remaining_capacity < batch_size:
        yield pa.concat_batches(buffer)
