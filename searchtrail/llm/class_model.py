"""Score texts with a class-based bigram language model (Brown et al. 1992).

    P(word | previous word) = P(class of word | class of previous word) * P(word | its class)

Texts are tokenized by lowercasing A-Z, splitting on ASCII whitespace and appending an end token.

Classes are learned by exchange clustering over the bigrams of every training word (`word_classes`). They are
initialized from a faster clustering of *units*: one per frequent word, with the remaining words bucketed by
suffix. The final model uses suffix classes only for out-of-vocabulary words. The vocabulary and its counts stay
in a sharded table: each block of documents looks up its distinct words there, then is reread with the results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    isnotnull,
    isnull,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from searchtrail.llm.corpus import null_to_empty, batch_slices, store
from searchtrail.llm.exchange import BOUNDARY, class_bigrams, exchange_classes
from searchtrail.llm.integers import pack, unpack
from searchtrail.llm.word_classes import (
    BIGRAM_CHUNK_SCHEMA,
    ROUNDS_PER_SWEEP,
    shard_bigrams,
    exchange_words,
)
from searchtrail.session import task_count

BLOCK_BYTES = 8 << 20
# Words are never empty, so the empty string is a safe end-of-text marker.
_END_TOKEN = ""
_SUFFIX_CHARS = 3
_TABLE_PARTS = 128
_VOCABULARY_SCHEMA = "shard int, word string, id long, count long"
_WORD_LOOKUP_SCHEMA = (
    "block int, places array<int>, ids array<long>, counts array<long>"
)
_BIGRAM_COUNTS_SCHEMA = "part int, counts binary"
_SCORES_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, unigram_score double, score double"


class ModelConfig(NamedTuple):
    """Model hyperparameters. Initial clustering uses `(frequent_words + endings) ** 2` cells; all words are then refined."""

    classes: int = 48
    frequent_words: int = 1536
    endings: int = 768
    sweeps: int = 6


class _Tokens(NamedTuple):
    """Dictionary-encoded texts: distinct `words`, token `indices` into them, and each text's offset in `starts`."""

    words: pa.Array
    indices: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _Tokens:
        # Splitting on trailing whitespace yields one empty string, which serves as the end token.
        padded = pc.ascii_ltrim_whitespace(
            pc.binary_join_element_wise(pc.ascii_lower(texts), " ", "")
        )
        split = pc.ascii_split_whitespace(padded)
        encoded = split.flatten().dictionary_encode()
        offsets = split.offsets.to_numpy()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            offsets[:-1],
            np.diff(offsets).astype(np.int64),
        )


@dataclass(frozen=True)
class _UnitIndex:
    """Map words to unit ids: the end token (first in `frequent`), then frequent words, then suffix buckets."""

    frequent: list[str]
    endings: int

    def __len__(self) -> int:
        return len(self.frequent) + self.endings

    def of(self, words: pa.Array) -> np.ndarray:
        frequent_ids = (
            pc.index_in(words, pa.array(self.frequent)).fill_null(-1).to_numpy()
        )
        return np.where(
            frequent_ids >= 0, frequent_ids, len(self.frequent) + self.ending_of(words)
        )

    def ending_of(self, words: pa.Array) -> np.ndarray:
        suffixes = pc.utf8_slice_codeunits(words, -_SUFFIX_CHARS).dictionary_encode()
        buckets = np.array(
            [
                crc32(suffix.encode()) % self.endings
                for suffix in suffixes.dictionary.to_pylist()
            ],
            np.int64,
        )
        return buckets[suffixes.indices.to_numpy()]


class _Model(NamedTuple):
    units: _UnitIndex
    word_classes: Broadcast[np.ndarray]
    ending_classes: np.ndarray
    log_transitions: np.ndarray
    log_class_totals: np.ndarray
    tokens: int
    distinct_tokens: int


def score_texts(
    documents: DataFrame,
    held_out: Column,
    config: ModelConfig = ModelConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the rows where `held_out` is not true, then score every row.

    Returns one row per input row: `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training),
    `train_tokens`, `unigram_score` (an add-one baseline), `score` (both log10 probabilities) and `perplexity`.
    Emissions use add-one smoothing with an out-of-vocabulary slot per class, and transitions are
    interpolated with class frequencies, so every score is finite, even with no training data.

    Null text is treated as empty and contains only the end token. Duplicate rows are each counted, a null
    `doc_id` is preserved, other columns are ignored, and empty input returns no rows.
    """
    texts = documents.select(
        col("doc_id").cast("long"),
        null_to_empty("text").alias("text"),
        held_out.eqNullSafe(True).alias("held_out"),
    )
    corpus_bytes = texts.agg(F.sum(octet_length("text") + 1)).first()[0] or 1
    tasks = task_count(documents.sparkSession)
    block_count = tasks * math.ceil(corpus_bytes / block_bytes / tasks)
    blocks = _group_round_robin(
        texts.withColumn("block", pmod(F.hash("doc_id", "text"), lit(block_count))),
        "block",
    )
    shards = ROUNDS_PER_SWEEP * math.ceil(corpus_bytes / block_bytes / ROUNDS_PER_SWEEP)

    # Pre-aggregate to one row per word and block so that frequent words do not become hot keys.
    word_counts = blocks.applyInArrow(
        _count_block_words, "block int, place int, word string, count long"
    )
    sharded = word_counts.withColumn(
        "shard", pmod(xxhash64("word"), lit(shards)).cast("int")
    )
    indexed = store(
        _group_round_robin(sharded, "shard").applyInArrow(
            lambda group: _assign_word_ids(group, shards),
            f"{_VOCABULARY_SCHEMA}, {_WORD_LOOKUP_SCHEMA}",
        )
    )
    vocabulary = indexed.filter(isnull("block")).select("shard", "word", "id", "count")
    lookups = _group_round_robin(
        indexed.filter(isnotnull("block")).select("block", "places", "ids", "counts"),
        "block",
    )
    bigram_chunks = blocks.cogroup(lookups).applyInArrow(
        lambda block, lookup: _word_bigrams(block, lookup, shards), BIGRAM_CHUNK_SCHEMA
    )
    model = _fit(
        texts.filter(~col("held_out")), vocabulary, bigram_chunks, shards, config
    )

    scores = blocks.cogroup(lookups).applyInArrow(
        lambda block, lookup: _score_block(block, lookup, model), _SCORES_SCHEMA
    )
    return scores.withColumns(
        {
            "train_tokens": lit(model.tokens).cast("long"),
            "perplexity": F.pow(10.0, -col("score") / col("n_tokens")),
        }
    )


def _group_round_robin(df: DataFrame, number: str) -> GroupedData:
    """Group by an integer column, assigning groups to partitions round-robin. Hashing so few keys would cause skew."""
    return df.repartitionById(task_count(df.sparkSession), number).groupBy(number)


def _sort_and_tokenize(block: pa.Table) -> tuple[pa.Table, _Tokens]:
    """Return the sorted block and its tokens. Sorting keeps word indices stable across passes regardless of row order."""
    block = block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return block, _Tokens.of(block["text"].combine_chunks())


def _training_tokens(block: pa.Table, tokens: _Tokens) -> np.ndarray:
    return tokens.indices[
        np.repeat(~block["held_out"].to_numpy(), tokens.lengths)
    ].astype(np.int64)


def _count_block_words(block: pa.Table) -> pa.Table:
    block, tokens = _sort_and_tokenize(block)
    counts = np.bincount(_training_tokens(block, tokens), minlength=len(tokens.words))
    block_ids = pa.repeat(block["block"][0], len(counts))
    positions = np.arange(len(counts), dtype=np.int32)
    return pa.table(
        {"block": block_ids, "place": positions, "word": tokens.words, "count": counts}
    )


def _assign_word_ids(word_counts: pa.Table, shards: int) -> pa.Table:
    """Aggregate a shard's training word counts and assign ids in alphabetical order.

    Returns a `_VOCABULARY_SCHEMA` row per word and a `_WORD_LOOKUP_SCHEMA` row per block, where unseen words have count 0.
    """
    word_counts = word_counts.sort_by([("block", "ascending"), ("place", "ascending")])
    encoded = word_counts["word"].combine_chunks().dictionary_encode()
    shard = word_counts["shard"][0]
    words = encoded.dictionary
    indices = encoded.indices.to_numpy()
    ids, counts = np.zeros((2, len(words)), np.int64)
    np.add.at(counts, indices, word_counts["count"].to_numpy())
    order = pc.sort_indices(words).to_numpy()
    seen = order[counts[order] > 0]
    ids[seen] = np.arange(len(seen)) * shards + shard.as_py()
    vocabulary = {
        "shard": pa.repeat(shard, len(seen)),
        "word": words.take(seen),
        "id": ids[seen],
        "count": counts[seen],
    }

    block_ids = word_counts["block"].to_numpy()
    offsets = np.flatnonzero(np.diff(block_ids, prepend=-1, append=-1)).astype(np.int32)
    flat_columns = {
        "places": word_counts["place"].to_numpy(),
        "ids": ids[indices],
        "counts": counts[indices],
    }
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, values)
        for name, values in flat_columns.items()
    }
    return pa.concat_tables(
        [
            pa.table(vocabulary),
            pa.table({"block": block_ids[offsets[:-1]], **list_columns}),
        ],
        promote_options="default",
    )


def _assemble_word_lookup(lookup: pa.Table, name: str) -> np.ndarray:
    """Merge the lookup results from all shards into an array of `ids` or `counts` for a block's words."""
    positions = pc.list_flatten(lookup["places"]).to_numpy()
    values = np.empty(len(positions), np.int64)
    values[positions] = pc.list_flatten(lookup[name]).to_numpy()
    return values


def _word_bigrams(block: pa.Table, lookup: pa.Table, shards: int) -> pa.Table:
    sequence = _training_tokens(*_sort_and_tokenize(block))
    ids = _assemble_word_lookup(lookup, "ids")
    bigram_keys, counts = np.unique(
        np.roll(sequence, 1) * len(ids) + sequence, return_counts=True
    )
    return shard_bigrams(
        ids[bigram_keys // len(ids)], ids[bigram_keys % len(ids)], counts, shards
    )


def _fit(
    training: DataFrame,
    vocabulary: DataFrame,
    bigram_chunks: DataFrame,
    shards: int,
    config: ModelConfig,
) -> _Model:
    top_words = (
        vocabulary.filter(col("word") != _END_TOKEN)
        .orderBy(desc("count"), "word")
        .limit(config.frequent_words)
    )
    units = _UnitIndex(
        [_END_TOKEN, *(row.word for row in top_words.collect())], config.endings
    )
    bigrams = _unit_bigrams(training, units)
    unit_classes = exchange_classes(bigrams, config.classes, config.sweeps).astype(
        np.min_scalar_type(config.classes - 1)
    )
    classes = _initial_classes(vocabulary, shards, units, unit_classes)
    table = class_bigrams(bigrams, unit_classes, config.classes)
    classes, table = exchange_words(
        bigram_chunks, shards, classes, table, config.sweeps
    )

    word_classes = vocabulary.sparkSession.sparkContext.broadcast(classes)
    words_per_class = _words_per_class(vocabulary, word_classes, config.classes)
    suffix_classes = unit_classes[len(units.frequent) :]
    tokens_per_class = table.sum(axis=0)
    total_tokens = table.sum()
    smoothed = table + config.classes * (tokens_per_class + 1) / (
        total_tokens + config.classes
    )
    log_transitions = np.log10(smoothed / smoothed.sum(axis=1, keepdims=True))
    log_totals = np.log10(tokens_per_class + words_per_class + 1)
    return _Model(
        units,
        word_classes,
        suffix_classes,
        log_transitions,
        log_totals,
        int(total_tokens),
        int(words_per_class.sum()),
    )


def _initial_classes(
    vocabulary: DataFrame, shards: int, units: _UnitIndex, unit_classes: np.ndarray
) -> np.ndarray:
    """Return the class of each word's unit, indexed by word id."""

    def classify_shard(words: pa.Table) -> pa.Table:
        classes = unit_classes[units.of(words.sort_by("id")["word"].combine_chunks())]
        return pa.table({"shard": words["shard"][:1], "classes": [classes.tobytes()]})

    rows = (
        vocabulary.groupBy("shard")
        .applyInArrow(classify_shard, "shard int, classes binary")
        .collect()
    )
    by_shard = {
        row.shard: np.frombuffer(row.classes, unit_classes.dtype) for row in rows
    }
    by_rank = np.full(
        (max(map(len, by_shard.values()), default=0), shards),
        BOUNDARY,
        unit_classes.dtype,
    )
    for shard, classes in by_shard.items():
        by_rank[: len(classes), shard] = classes
    return by_rank.ravel()


def _unit_bigrams(training: DataFrame, units: _UnitIndex) -> np.ndarray:
    """Count unit bigrams. Each task builds a partial matrix and splits it by row into parts, each summed by one task."""
    partial_counts = training.select("text").mapInArrow(
        partial(_count_bigrams, units=units), _BIGRAM_COUNTS_SCHEMA
    )
    totals = (
        _group_round_robin(partial_counts, "part")
        .applyInArrow(_sum_partial_counts, _BIGRAM_COUNTS_SCHEMA)
        .toArrow()
    )
    table = np.zeros((len(units), len(units)))
    for part, counts in zip(totals["part"].to_pylist(), totals["counts"]):
        table[part::_TABLE_PARTS] = unpack(counts).reshape(-1, len(units))
    return table


def _count_bigrams(
    batches: Iterator[pa.RecordBatch], units: _UnitIndex
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(units) ** 2, np.int64)
    for batch in batches:
        for row_slice in batch_slices(batch["text"], BLOCK_BYTES):
            tokens = _Tokens.of(batch["text"][row_slice])
            sequence = units.of(tokens.words)[tokens.indices]
            # Each end token is the context for the next text's first word; the last wraps around to the first text.
            np.add.at(counts, np.roll(sequence, 1) * len(units) + sequence, 1)
    table = counts.reshape(len(units), -1)
    parts = np.arange(min(len(units), _TABLE_PARTS), dtype=np.int32)
    yield pa.record_batch(
        {"part": parts, "counts": [pack(table[part::_TABLE_PARTS]) for part in parts]}
    )


def _sum_partial_counts(parts: pa.Table) -> pa.Table:
    return pa.table(
        {"part": parts["part"][:1], "counts": [pack(sum(map(unpack, parts["counts"])))]}
    )


def _words_per_class(
    vocabulary: DataFrame, classes: Broadcast[np.ndarray], class_count: int
) -> np.ndarray:
    @arrow_udf("long")
    def lookup_class(ids: pa.Array) -> pa.Array:
        return pa.array(classes.value[ids.to_numpy()].astype(np.int64))

    sizes = vocabulary.groupBy(lookup_class("id").alias("class")).count().toArrow()
    return np.bincount(
        sizes["class"].to_numpy(), sizes["count"].to_numpy(), class_count
    )


def _score_block(block: pa.Table, lookup: pa.Table, model: _Model) -> pa.Table:
    block, tokens = _sort_and_tokenize(block)
    ids = _assemble_word_lookup(lookup, "ids")
    counts = _assemble_word_lookup(lookup, "counts")
    seen = counts > 0
    classes = np.empty(len(counts), np.int64)
    classes[seen] = model.word_classes.value[ids[seen]]
    classes[~seen] = model.ending_classes[
        model.units.ending_of(tokens.words.filter(~seen))
    ]
    classes = classes[tokens.indices]

    def sum_per_text(token_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(token_values, tokens.starts)

    log_counts = sum_per_text(np.log10(counts + 1)[tokens.indices])
    log_classes = sum_per_text(
        (model.log_transitions - model.log_class_totals)[np.roll(classes, 1), classes]
    )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "held_out": block["held_out"],
            "n_tokens": tokens.lengths,
            "n_known": sum_per_text(np.sign(counts)[tokens.indices]),
            "unigram_score": log_counts
            - tokens.lengths * math.log10(model.tokens + model.distinct_tokens + 1),
            "score": log_counts + log_classes,
        }
    )
