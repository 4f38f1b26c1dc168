"""Byte-level BPE encoding and decoding with the vocabulary and merges of a `tokenizers` JSON file.

Both are column functions that need no shuffle. Token IDs match the output of `tokenizers` without special token
insertion, truncation or padding.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Callable, Iterator, Sequence
from functools import cache, lru_cache
from heapq import heapify, heappop, heappush
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import from_arrow_type
from tokenizers import Regex, normalizers

from searchtrail.llm.corpus import null_to_empty, batch_slices
from searchtrail.llm.token_ids import (
    ID_TYPE,
    BoundedCache,
    byte_alphabet,
    serialize_ids,
    broadcast_tokenizer,
)

# Byte-level pre-tokenization regex; {L}, {N} and {S} are the letter, number and whitespace classes.
_WORD_PATTERN_TEMPLATE = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_MAX_BMP_CODE_POINT = 0xFFFF
_BATCH_BYTES = 1 << 20
_REMOVED_SYMBOL = -1

Merges = dict[tuple[int, int], tuple[int, int]]


def encode(text: Column | str, tokenizer_path: str) -> Column:
    """Encode text as token IDs, serialized as described in `token_ids`. Null or empty text yields no IDs.

    Special token strings are encoded as those tokens. Text is never truncated, and a word of n bytes takes
    O(n log n) time. Rows are encoded independently, so duplicate rows and other columns do not affect the result.
    """
    return _apply_codec(
        null_to_empty(text), tokenizer_path, ByteLevelCodec.encode, pa.binary()
    )


def decode(ids: Column | str, tokenizer_path: str) -> Column:
    """Decode token IDs to text, including special tokens.

    Null decodes to an empty string, out-of-vocabulary IDs are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    return _apply_codec(
        coalesce(ids, lit(b"")), tokenizer_path, ByteLevelCodec.decode, pa.string()
    )


def round_trip(text: Column | str, tokenizer_path: str) -> Column:
    """Encode and decode text in one Python worker, returning a struct of the `ids` and the `decoded` text."""

    def encode_and_decode(codec: ByteLevelCodec, value: str) -> tuple[bytes, str]:
        ids = codec.encode(value)
        return ids, codec.decode(ids)

    return_type = pa.struct({"ids": pa.binary(), "decoded": pa.string()})
    return _apply_codec(
        null_to_empty(text), tokenizer_path, encode_and_decode, return_type
    )


def merge_symbols(word: Sequence[int], merges: Merges) -> list[int]:
    """Apply `merges`, a mapping of ID pair to (rank, merged ID), lowest rank first and leftmost first on ties.

    Symbols form a doubly linked list, and candidate merges are kept in a priority queue with lazy deletion:
    entries invalidated by a merge are detected by their changed symbols and skipped when popped.
    """
    # The trailing sentinel terminates the list in both directions, since it is also at index -1.
    symbols = [*word, _REMOVED_SYMBOL]
    prev_links = list(range(-1, len(word)))
    next_links = list(range(1, len(word) + 2))
    queue = [
        (merges[pair], pos, pair)
        for pos, pair in enumerate(zip(word, word[1:]))
        if pair in merges
    ]
    heapify(queue)
    while queue:
        (_, merged_id), pos, (left, right) = heappop(queue)
        right_pos = next_links[pos]
        if symbols[pos] != left or symbols[right_pos] != right:
            continue
        symbols[pos], symbols[right_pos] = merged_id, _REMOVED_SYMBOL
        prev_pos = prev_links[pos]
        next_pos = next_links[right_pos]
        next_links[pos], prev_links[next_pos] = next_pos, pos
        if merge := merges.get(pair := (symbols[prev_pos], merged_id)):
            heappush(queue, (merge, prev_pos, pair))
        if merge := merges.get(pair := (merged_id, symbols[next_pos])):
            heappush(queue, (merge, pos, pair))
    return [symbol for symbol in symbols if symbol != _REMOVED_SYMBOL]


class ByteLevelCodec:
    """A byte-level BPE encoder and decoder for individual strings, built from a tokenizer JSON definition."""

    def __init__(self, definition: str):
        tokenizer = json.loads(definition)
        _require_plain_byte_level(tokenizer)
        vocabulary = tokenizer["model"]["vocab"]
        alphabet = byte_alphabet()
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in tokenizer["model"]["merges"]
        )
        self._merges = {
            (vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b])
            for rank, (a, b) in enumerate(pairs)
        }
        self._byte_ids = [vocabulary[character] for character in alphabet]
        self._word_ids = BoundedCache(self._encode_word)

        self._special_ids = {
            token["content"]: token["id"] for token in tokenizer["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        byte_decoder = {ord(character): byte for byte, character in enumerate(alphabet)}
        bytes_by_id = {
            token_id: token.encode() for token, token_id in self._special_ids.items()
        }
        for token, token_id in vocabulary.items():
            if token_id not in bytes_by_id:
                bytes_by_id[token_id] = token.translate(byte_decoder).encode("latin-1")
        self._strings = pa.array(
            [
                bytes_by_id.get(token_id, b"")
                for token_id in range(max(bytes_by_id) + 2)
            ],
            pa.binary(),
        )

    def encode(self, text: str) -> bytes:
        is_bmp = len(text.encode("utf-16-le")) == 2 * len(text)
        pre_tokenize = _word_pattern(
            _MAX_BMP_CODE_POINT if is_bmp else sys.maxunicode
        ).findall
        return b"".join(
            (
                serialize_ids([self._special_ids[part]])
                if index % 2
                else b"".join(map(self._word_ids.__getitem__, pre_tokenize(part)))
            )
            for index, part in enumerate(self._specials.split(text))
        )

    def decode(self, ids: bytes) -> str:
        token_bytes = self._strings.take(
            np.minimum(np.frombuffer(ids, ID_TYPE), len(self._strings) - 1)
        )
        # Arrow stores the values of a new array contiguously, so its data buffer is their concatenation.
        return token_bytes.buffers()[2].to_pybytes().decode(errors="replace")

    def _encode_word(self, word: str) -> bytes:
        return serialize_ids(
            merge_symbols(
                [self._byte_ids[byte] for byte in word.encode()], self._merges
            )
        )


def _apply_codec(
    values: Column, tokenizer_path: str, convert: Callable, return_type: pa.DataType
) -> Column:
    """Apply `convert(codec, value)` to each value. Unsupported tokenizers are rejected before any job starts."""
    broadcast_definition = broadcast_tokenizer(tokenizer_path)
    _require_plain_byte_level(json.loads(broadcast_definition.value))

    @arrow_udf(from_arrow_type(return_type))
    def byte_level_bpe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _load_codec(broadcast_definition.value)
        for batch in batches:
            for batch_slice in batch_slices(batch, _BATCH_BYTES):
                yield pa.array(
                    [convert(codec, value) for value in batch[batch_slice].to_pylist()],
                    return_type,
                )

    return byte_level_bpe(values)


@lru_cache(maxsize=1)
def _load_codec(definition: str) -> ByteLevelCodec:
    return ByteLevelCodec(definition)


def _require_plain_byte_level(tokenizer: dict) -> None:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    unsupported_options = [
        tokenizer["normalizer"],
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in tokenizer["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type", "BPE") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "only byte-level BPE without a normalizer, affixes or dropout is supported"
        )


@cache
def _word_pattern(last_code_point: int) -> re.Pattern:
    """Compile the pre-tokenization regex for code points up to `last_code_point`.

    Character classes within the Basic Multilingual Plane compile to fast bitmaps. What counts as a letter depends
    on the Unicode version, so the classes are derived from the regex engine that the vocabulary was built for.
    """
    characters = "".join(
        chr(code) for code in range(last_code_point + 1) if not 0xD800 <= code <= 0xDFFF
    )

    def expand_char_class(char_class: str) -> str:
        code_points = map(
            ord,
            normalizers.Replace(Regex(f"[^{char_class}]+"), "").normalize_str(
                characters
            ),
        )
        runs = (
            list(run)
            for _, run in groupby(
                enumerate(code_points), lambda pair: pair[1] - pair[0]
            )
        )
        return "".join(f"\\U{run[0][1]:08x}-\\U{run[-1][1]:08x}" for run in runs)

    return re.compile(
        _WORD_PATTERN_TEMPLATE.format(
            L=expand_char_class(r"\p{L}"),
            N=expand_char_class(r"\p{N}"),
            S=expand_char_class(r"\s"),
        )
    )
