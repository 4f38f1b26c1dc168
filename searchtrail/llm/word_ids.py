"""Ids from the `tokenizers` library, for lower-casing BPE tokenizers that mark word ends and drop white space.

Such a tokenizer encodes each word on its own, so a task asks it once per distinct word.
"""

from __future__ import annotations

from functools import lru_cache, partial

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import Model

from searchtrail.llm.token_ids import BoundedCache, byte_alphabet, serialize_ids

# Fast-path characters: normalization dominates the cost, but only lowercases these and splits off the punctuation.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PUNCTUATION = "!#$%&*,.:;?"
_ALPHABET = byte_alphabet()
_PROBE_TEXT = "A  Café, WORDS... and\nit's x-42!"


class WordEncoder:
    """Encode text with a tokenizer definition, caching token ids per word."""

    def __init__(self, definition: str):
        tokenizer = _load_tokenizer(definition)
        self._of_letters = BoundedCache(partial(_encode_word, tokenizer.model))
        self._of_any_text = BoundedCache(partial(_encode_text, tokenizer))
        if (
            self.encode(pa.array([_PROBE_TEXT]))[0].as_py()
            != self._of_any_text[_PROBE_TEXT]
        ):
            raise ValueError(
                "the tokenizer has to lower-case its text and drop white space"
            )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids, without added special tokens, serialized as described in `token_ids`."""
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        words = encoded.dictionary
        letters = pc.ascii_rtrim(words, _PUNCTUATION)
        punctuation = pc.utf8_ltrim(words, _LETTERS)
        use_fast_path = pc.equal(
            pc.add(pc.binary_length(letters), pc.binary_length(punctuation)),
            pc.binary_length(words),
        )
        ids = pc.binary_join_element_wise(
            _encode_with_cache(
                pc.if_else(use_fast_path, pc.utf8_lower(letters), ""), self._of_letters
            ),
            _encode_with_cache(
                pc.if_else(use_fast_path, punctuation, words), self._of_any_text
            ),
            b"",
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids.take(encoded.indices)), b""
        )


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_word(model: Model, word: str) -> bytes:
    byte_level_word = (
        word if word.isascii() else word.encode().decode("latin-1").translate(_ALPHABET)
    )
    return serialize_ids([token.id for token in model.tokenize(byte_level_word)])


def _encode_text(tokenizer: Tokenizer, text: str) -> bytes:
    return serialize_ids(tokenizer.encode(text, add_special_tokens=False).ids)


def _encode_with_cache(strings: pa.Array, cache: BoundedCache) -> pa.Array:
    encoded = strings.dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    return pa.array(list(map(cache.__getitem__, distinct)), pa.binary()).take(
        encoded.indices
    )
