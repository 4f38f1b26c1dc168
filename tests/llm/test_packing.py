import random
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from searchtrail.llm import queries
from searchtrail.llm.packing import (
    Piece,
    choose_fill_level,
    pack,
    pack_online,
    pack_texts,
    assemble_sequences,
)
from searchtrail.llm.token_ids import serialize_ids, tokenizer_file
from tests.llm.corpora import create_documents_df, edge_case_rows, sample_rows
from tests.support import data_dir, collect_sorted_rows

WORD_TOKENIZER_FILE = tokenizer_file(queries.WORD_TOKENIZER)


def assert_valid_packing(
    pieces: list, rows: list[tuple], capacity: int, partitions: int
) -> None:
    """Assert that every token is packed exactly once, without gaps, leaving at most `partitions` partial sequences."""
    encodings = Tokenizer.from_file(WORD_TOKENIZER_FILE).encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    expected_ids = {}
    remaining_counts = defaultdict(int)
    fill_levels = defaultdict(int)
    for (doc_id, _), encoding in zip(rows, encodings):
        expected_ids[key := (doc_id, len(encoding.ids) + 1)] = [*encoding.ids, 2]
        remaining_counts[key] += np.ones(key[1], int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        key = (piece.doc_id, piece.doc_tokens)
        token_slice = slice(piece.start, piece.start + piece.length)
        assert (
            piece.ids_crc32 == crc32(serialize_ids(expected_ids[key][token_slice]))
            and piece.offset == fill_levels[piece.sequence_id]
        )
        remaining_counts[key][token_slice] -= 1
        fill_levels[piece.sequence_id] += piece.length
    assert not any(counts.any() for counts in remaining_counts.values())
    assert (
        max(fill_levels.values()) == capacity
        and sum(level < capacity for level in fill_levels.values()) <= partitions
    )


def make_pieces_with_lengths(lengths: list[int]) -> list[Piece]:
    return [
        Piece(doc_id, length, 0, serialize_ids(range(length)))
        for doc_id, length in enumerate(lengths)
    ]


def test_packs_sample_corpus(spark):
    rows = sample_rows("documents", "doc_id", "text")
    pieces = queries.packed_pieces(spark, data_dir("sf0.01")).collect()
    assert_valid_packing(pieces, rows, 4096, partitions=1)
    assert len(pieces) < 1.25 * len(rows)


def test_packs_edge_case_rows_and_assembles_sequences(spark):
    pieces_df = pack_texts(
        create_documents_df(spark, edge_case_rows()).repartition(2),
        WORD_TOKENIZER_FILE,
        2,
        capacity=512,
    )
    pieces = pieces_df.selectExpr("*", "crc32(ids) as ids_crc32").collect()
    assert_valid_packing(pieces, edge_case_rows(), 512, partitions=2)
    sequences_by_id = {
        row.sequence_id: row for row in assemble_sequences(pieces_df).collect()
    }
    for piece in pieces:
        sequence = sequences_by_id[piece.sequence_id]
        assert piece.offset in sequence.offsets and sequence.ids[
            4 * piece.offset :
        ].startswith(piece.ids)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, b"")]], ids=["no rows", "no ids"])
def test_empty_input_produces_no_pieces(spark, rows):
    assert (
        collect_sorted_rows(
            pack(create_documents_df(spark, rows, "doc_id long, ids binary"))
        )
        == []
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 3), min_size=7, max_size=7), st.integers(1, 8))
def test_chosen_fill_level_minimizes_sum_of_squares(counts, length):
    open_counts = np.array([0, *counts, 0])

    def compute_sum_of_squares(level: int) -> int:
        updated_counts = (
            open_counts - (np.arange(9) == level) + (np.arange(9) == level + length)
        )
        return (updated_counts[1:-1] ** 2).sum()

    candidate_levels = [
        level for level in range(8 - length, -1, -1) if level == 0 or open_counts[level]
    ]
    assert choose_fill_level(open_counts, length) == min(
        candidate_levels, key=compute_sum_of_squares
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 40), max_size=60), st.integers(1, 20))
def test_packs_each_token_once_for_any_open_sequence_limit(lengths, max_open):
    sequences = list(pack_online(make_pieces_with_lengths(lengths), 16, max_open))
    pieces = [piece for sequence in sequences for piece in sequence]
    assert all(
        sum(piece.length for piece in sequence) == 16 for sequence in sequences[:-1]
    )
    assert all(
        piece.ids
        == serialize_ids(range(piece.start, piece.start + piece.length))
        != b""
        for piece in pieces
    )
    token_positions = sorted(
        (piece.doc_id, piece.start + n) for piece in pieces for n in range(piece.length)
    )
    assert token_positions == [
        (doc_id, n) for doc_id, length in enumerate(lengths) for n in range(length)
    ]


def test_online_packing_rarely_splits_documents():
    lengths = random.Random(0).choices(range(1, 60), k=10_000)
    assert sum(
        map(len, pack_online(make_pieces_with_lengths(lengths), 100, 2048))
    ) < 1.005 * len(lengths)
