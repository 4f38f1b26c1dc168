from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from searchtrail.llm import bpe, queries
from searchtrail.llm.token_ids import serialize_ids, tokenizer_file
from searchtrail.llm.word_ids import WordEncoder
from tests.llm.corpora import create_documents_df, edge_case_rows, sample_rows
from tests.support import data_dir, sort_rows, collect_sorted_rows

BYTE_FILE, WORD_FILE = map(
    tokenizer_file, (queries.BYTE_TOKENIZER, queries.WORD_TOKENIZER)
)
LIBRARY, WORD_LIBRARY = map(Tokenizer.from_file, (BYTE_FILE, WORD_FILE))
CODEC = bpe.ByteLevelCodec(Path(BYTE_FILE).read_text(encoding="utf-8"))
WORD_ENCODER = WordEncoder(Path(WORD_FILE).read_text(encoding="utf-8"))

TEXT_FRAGMENTS = [
    *" \n\t\x1c\x85\xa0'.,!ßÿÀµª×Σ\u0301\u0558🌙7",
    "'s",
    "'LL",
    "aaa",
    "The",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8"), max_size=30
).map("".join)


def reference_encode_decode(text: str | None) -> tuple[bytes, str]:
    ids = LIBRARY.encode(text or "", add_special_tokens=False).ids
    return serialize_ids(ids), LIBRARY.decode(ids, skip_special_tokens=False)


@settings(deadline=None, database=None, max_examples=500)
@given(TEXT_STRATEGY)
def test_encode_matches_reference_and_round_trips(text):
    assert (
        (ids := CODEC.encode(text), CODEC.decode(ids))
        == reference_encode_decode(text)
        == (ids, text)
    )
    word_ids = WORD_LIBRARY.encode(text, add_special_tokens=False).ids
    assert WORD_ENCODER.encode(pa.array([text])).to_pylist() == [
        serialize_ids(word_ids)
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_250, 50_260)))
def test_decode_matches_reference(ids):
    assert CODEC.decode(serialize_ids(ids)) == LIBRARY.decode(
        ids, skip_special_tokens=False
    )


def test_merges_lowest_rank_first_and_skips_stale_merges():
    merges = {(2, 3): (0, 23), (1, 2): (1, 12), (1, 1): (2, 11), (1, 23): (3, 123)}
    assert bpe.merge_symbols([1, 2, 3], merges) == [123]
    assert bpe.merge_symbols([1, 1, 1], merges) == [11, 1]
    assert bpe.merge_symbols([1, 1, 2, 3, 1, 2], merges) == [11, 23, 12]
    assert bpe.merge_symbols([], merges) == []


def test_round_trip_matches_reference_on_sample_corpus(spark):
    reference_rows = [
        (doc_id, *reference_encode_decode(text))
        for doc_id, text in sample_rows("documents", "doc_id", "text")
    ]
    assert collect_sorted_rows(
        queries.bpe_round_trip(spark, data_dir("sf0.01"))
    ) == sorted(
        (
            doc_id,
            len(ids) // 4,
            sha256(ids).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, ids, text in reference_rows
    )


@pytest.mark.parametrize(
    "rows", [[*edge_case_rows(), (1, "ab" * 50_000)], []], ids=["odd", "empty"]
)
def test_handles_edge_case_rows_and_empty_input(spark, rows):
    encoded_df = create_documents_df(spark, rows).withColumn(
        "ids", bpe.encode("text", BYTE_FILE)
    )
    result_df = encoded_df.select("doc_id", "ids", bpe.decode("ids", BYTE_FILE))
    assert collect_sorted_rows(result_df) == sort_rows(
        (doc_id, *reference_encode_decode(text)) for doc_id, text in rows
    )


def test_rejects_unsupported_tokenizers(spark):
    with pytest.raises(ValueError, match="only byte-level"):
        bpe.encode("text", WORD_FILE)
    with pytest.raises(ValueError, match="drop white space"):
        WordEncoder(Path(BYTE_FILE).read_text(encoding="utf-8"))
