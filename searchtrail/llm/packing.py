"""Pack tokenised documents into training sequences using sum-of-squares bin packing (Csirik et al. 2006).

The algorithm is online and needs only the number of open sequences at each fill level. Each task therefore
packs its own partition in a single streaming pass, and token ids are never shuffled.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from searchtrail.llm.corpus import null_to_empty, batch_slices
from searchtrail.llm.token_ids import ID_BYTES, serialize_ids, broadcast_tokenizer
from searchtrail.llm.word_ids import WordEncoder

CAPACITY = 4096
# Open sequences buffer their token ids in memory: at most 32 MB per task at the default capacity.
MAX_OPEN_SEQUENCES = 2048
_SEQUENCES_PER_TASK = 1 << 32
_SEQUENCES_PER_BATCH = 256
_TEXT_BATCH_BYTES = 4 << 20
_INTEGER_COLUMNS = ("doc_id", "doc_tokens", "start", "length", "sequence_id", "offset")
_PIECES_SCHEMA = pa.schema(
    {**dict.fromkeys(_INTEGER_COLUMNS, pa.int64()), "ids": pa.binary()}
)


class Piece(NamedTuple):
    """A contiguous slice of token ids, beginning at offset `start` in a document of `doc_tokens` tokens."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def part(self, begin: int, end: int) -> Piece:
        return self._replace(
            start=self.start + begin, ids=self.ids[begin * ID_BYTES : end * ID_BYTES]
        )


def pack(
    documents: DataFrame, capacity: int = CAPACITY, max_open: int = MAX_OPEN_SEQUENCES
) -> DataFrame:
    """Pack the documents' `ids` (see `token_ids`) into sequences of at most `capacity` tokens.

    Returns one row per piece: `doc_id`, `doc_tokens`, `start` within the document, `length`, `sequence_id`,
    `offset` within the sequence, and `ids`. Every token belongs to exactly one piece, and all sequences are full
    except at most one per input partition. A document is split only if it is longer than a sequence, or to
    fill the sequences that the algorithm leaves open. Each sequence is produced by a single task, so a task
    retry replaces the entire sequence.

    Rows with null or empty `ids` produce no pieces. Duplicate rows are packed separately, a null `doc_id` is
    preserved, other columns are ignored, and empty input returns no rows.
    """
    packer = partial(_pack_partition, capacity=capacity, max_open=max_open)
    return documents.select(col("doc_id").cast("long"), "ids").mapInArrow(
        packer, from_arrow_schema(_PIECES_SCHEMA)
    )


def pack_texts(
    documents: DataFrame, tokenizer_path: str, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Encode each `text` with `WordEncoder`, append `end_id` and `pack`. Null or blank text yields only `end_id`."""
    tokenizer_broadcast = broadcast_tokenizer(tokenizer_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_broadcast.value)
        for batch in batches:
            for chunk in batch_slices(batch["text"], _TEXT_BATCH_BYTES):
                ids = pc.binary_join_element_wise(
                    encoder.encode(batch["text"][chunk]), serialize_ids([end_id]), b""
                )
                yield pa.record_batch({"doc_id": batch["doc_id"][chunk], "ids": ids})

    def encode_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _pack_partition(encode_batches(batches), capacity, MAX_OPEN_SEQUENCES)

    texts = documents.select(
        col("doc_id").cast("long"), null_to_empty("text").alias("text")
    )
    return texts.mapInArrow(encode_and_pack, from_arrow_schema(_PIECES_SCHEMA))


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate the pieces from `pack` into one row per `sequence_id`, with its `ids` and piece start `offsets`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    grouped = pieces.groupBy("sequence_id").agg(sorted_pieces)
    return grouped.select(
        "sequence_id",
        concatenated_ids.alias("ids"),
        col("pieces.offset").alias("offsets"),
    )


def choose_fill_level(open_counts: np.ndarray, length: int) -> int:
    """Return the fill level at which adding `length` tokens minimises the sum of squares of `open_counts`.

    `open_counts` holds the number of open sequences at each level from 0 (a new sequence) to the capacity
    (a full one); the first and last entries are always zero. Ties go to the highest level.
    """
    removal_cost = np.where(
        open_counts[:-length] > 0, 1 - 2 * open_counts[:-length], np.iinfo(np.int32).max
    )
    insertion_cost = 1 + 2 * open_counts[length:]
    removal_cost[0] = insertion_cost[-1] = 0
    return len(removal_cost) - 1 - int(np.argmin((removal_cost + insertion_cost)[::-1]))


def pack_online(
    documents: Iterable[Piece], capacity: int, max_open: int
) -> Iterator[list[Piece]]:
    """Pack a stream of documents, yielding each sequence as a list of pieces as soon as it is full."""
    pool = _OpenSequences(capacity)
    for document in documents:
        for begin in range(0, document.length, capacity):
            yield from pool.place(document.part(begin, begin + capacity))
        if pool.open_at.sum() > max_open:
            previous_pool = pool
            pool = _OpenSequences(capacity)
            for sequence in _fill_open_sequences(
                previous_pool.open_sequences(), capacity
            ):
                yield from pool.shelve(sequence, _fill_level(sequence))
    yield from _fill_open_sequences(pool.open_sequences(), capacity)


class _OpenSequences:
    """Open sequences indexed by fill level. `place` and `shelve` yield full sequences instead of buffering them."""

    def __init__(self, capacity: int):
        self.open_at = np.zeros(capacity + 1, np.int64)
        self._capacity = capacity
        self._waiting = defaultdict(list)

    def place(self, piece: Piece) -> Iterator[list[Piece]]:
        level = choose_fill_level(self.open_at, piece.length)
        sequence = []
        if level:
            sequence = self._waiting[level].pop()
            self.open_at[level] -= 1
        sequence.append(piece)
        yield from self.shelve(sequence, level + piece.length)

    def shelve(self, sequence: list[Piece], level: int) -> Iterator[list[Piece]]:
        if level == self._capacity:
            yield sequence
        else:
            self._waiting[level].append(sequence)
            self.open_at[level] += 1

    def open_sequences(self) -> Iterator[list[Piece]]:
        return chain.from_iterable(self._waiting.values())


def _fill_level(sequence: list[Piece]) -> int:
    return sum(piece.length for piece in sequence)


def _fill_open_sequences(
    open_sequences: Iterable[list[Piece]], capacity: int
) -> Iterator[list[Piece]]:
    """Fill the fullest sequences from the emptiest, with at most one split each. Only the last can be underfilled."""
    by_level = deque(sorted(open_sequences, key=_fill_level))
    while by_level:
        sequence = by_level.pop()
        remaining = capacity - _fill_level(sequence)
        while remaining and by_level:
            source = by_level[0]
            piece = source.pop()
            if piece.length > remaining:
                source.append(piece.part(remaining, piece.length))
            elif not source:
                by_level.popleft()
            sequence.append(piece.part(0, remaining))
            remaining -= sequence[-1].length
        yield sequence


def _pack_partition(
    batches: Iterator[pa.RecordBatch], capacity: int, max_open: int
) -> Iterator[pa.RecordBatch]:
    def iter_documents() -> Iterator[Piece]:
        for batch in batches:
            for doc_id, value in zip(batch["doc_id"].to_pylist(), batch["ids"]):
                ids = value.as_py() or b""
                yield Piece(doc_id, len(ids) // ID_BYTES, 0, ids)

    first_sequence_id = TaskContext.get().partitionId() * _SEQUENCES_PER_TASK
    indexed_sequences = enumerate(
        pack_online(iter_documents(), capacity, max_open), first_sequence_id
    )
    while rows := [
        (
            piece.doc_id,
            piece.doc_tokens,
            piece.start,
            piece.length,
            sequence_id,
            offset,
            piece.ids,
        )
        for sequence_id, sequence in islice(indexed_sequences, _SEQUENCES_PER_BATCH)
        for piece, offset in zip(
            sequence, accumulate((piece.length for piece in sequence), initial=0)
        )
    ]:
        yield pa.record_batch(list(map(list, zip(*rows))), _PIECES_SCHEMA)
