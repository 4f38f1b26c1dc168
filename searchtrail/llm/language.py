"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva 2016).

Each letter has a fixed random vector of +1 and -1. A trigram vector *binds* its letter vectors by rotating
each by its position and multiplying them. A text's profile *bundles* its trigrams by summing their vectors, and
a language's prototype is the sum of its texts' profiles. Summation is order-independent, so training is a
single pass with a small aggregation, and prediction is a column function.
"""

from __future__ import annotations

import math
import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cache, lru_cache, partial
from hashlib import shake_128
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    exp,
    greatest,
    length,
    lit,
    log1p,
    map_from_arrays,
    median,
    regexp_replace,
    sqrt,
    try_element_at,
    when,
)

from searchtrail.llm.corpus import null_to_empty, batch_slices, materialize_and_count
from searchtrail.session import repartition_to_cores

DIMENSIONS = 2048
UNDETERMINED = "und"
# Exceeds the number of living languages. Caps the broadcast size in case `lang` does not hold language labels.
MAX_LANGUAGES = 8192
# The cosine similarity of unrelated profiles has a standard deviation of 1 / sqrt(DIMENSIONS).
CHANCE_SCORE = 3 / math.sqrt(DIMENSIONS)
# Texts in the same alphabet always share trigrams: random letters score about an eighth as high as real text.
MIN_EXPECTED_SCORE_RATIO = 0.25
_NGRAM_ORDER = 3
_CODE_BITS = 21
_TEXTS_PER_BATCH = 64
_CHARS_AT_A_TIME = 1 << 18
_TRIGRAMS_PER_BATCH = 256
_TRAINING_BYTES = 4 << 20


class Prototypes(NamedTuple):
    """The learned languages in ascending order, a unit vector for each, and the labelled training data."""

    languages: list[str]
    vectors: np.ndarray
    labelled: DataFrame


def learn_prototypes(documents: DataFrame) -> Prototypes:
    """Sum the `text` profiles by `lang`. Rows where either is null are ignored; duplicate rows are each counted."""
    labelled = repartition_to_cores(documents.select("lang", "text").dropna())
    partial_sums = labelled.mapInArrow(
        _sum_profiles, "lang string, dimension long, total long"
    )
    sums, count = materialize_and_count(
        partial_sums.groupBy("lang", "dimension").agg(F.sum("total").alias("total"))
    )
    if count > MAX_LANGUAGES * DIMENSIONS:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    table = sums.toArrow().sort_by([("lang", "ascending"), ("dimension", "ascending")])
    vectors = _l2_normalize(table["total"].to_numpy().reshape(-1, DIMENSIONS))
    return Prototypes(table["lang"].unique().to_pylist(), vectors, labelled)


def identify_language(text: Column | str, prototypes: Prototypes) -> Column:
    """Return a struct of the closest `language` and its `score`, the cosine similarity clipped to [0, 1].

    Ties resolve to the first language. Returns `und` with score 0 if the text is null or has no letters,
    or if no languages were learned. Long texts are not truncated.
    """
    broadcast = SparkSession.active().sparkContext.broadcast(
        (prototypes.languages, prototypes.vectors)
    )

    @arrow_udf("language string, score double")
    def closest_language(texts: pa.Array) -> pa.Array:
        languages, vectors = broadcast.value
        language_ids = np.full(len(texts), len(languages))
        scores = np.zeros(len(texts))
        for row_slice in (
            batch_slices(texts, _CHARS_AT_A_TIME, _TEXTS_PER_BATCH) if languages else []
        ):
            text_profiles = profiles(texts[row_slice].to_pylist())
            similarities = np.einsum("td,ld->tl", _l2_normalize(text_profiles), vectors)
            language_ids[row_slice] = np.where(
                text_profiles.any(axis=1), similarities.argmax(axis=1), len(languages)
            )
            scores[row_slice] = similarities.max(axis=1).clip(0, 1)
        labels = pa.array([*languages, UNDETERMINED]).take(language_ids)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], names=["language", "score"]
        )

    return closest_language(null_to_empty(text))


def filter_by_language(
    documents: DataFrame,
    prototypes: Prototypes,
    min_score: float = CHANCE_SCORE,
    allowed: Sequence[str] | None = None,
) -> DataFrame:
    """Return the rows whose text matches a learned language, unchanged. `und` rows are always dropped.

    The score must exceed both `min_score` and `MIN_EXPECTED_SCORE_RATIO` times the expected score for a text
    with that many letters in the predicted language. Estimating this takes another pass over the labelled data.

    If `allowed` is given, the predicted language must be in it, and every language in it must have been learned.
    """
    if unknown := set(allowed or ()).difference(prototypes.languages):
        raise ValueError(f"no labelled document is in {', '.join(sorted(unknown))}")
    prediction = identify_language("text", prototypes)
    is_allowed = (
        lit(True) if allowed is None else prediction["language"].isin(list(allowed))
    )
    threshold = greatest(
        lit(min_score),
        MIN_EXPECTED_SCORE_RATIO * _expected_score(prediction, prototypes),
    )
    return repartition_to_cores(documents).filter(
        (prediction["score"] > threshold) & is_allowed
    )


def _expected_score(prediction: Column, prototypes: Prototypes) -> Column:
    """Estimate the score of a typical text as long as `text` in the predicted language, or return null if unknown.

    A profile's signal grows linearly with letter count and its noise with the square root, so cosine similarity
    is about `sqrt(letters / (letters + noise))`. A language's noise is the median over its labelled texts, computed
    on rounded logarithms to keep cardinality low. A text that makes up an entire prototype gives no noise estimate.
    """
    letter_count = length(regexp_replace("text", r"\P{L}+", ""))
    scored = prototypes.labelled.select(
        "lang", letter_count.alias("letters"), prediction["score"].alias("score")
    )
    log_noise = when(
        col("score").between(1e-9, 1 - 1e-9),
        log1p(col("letters") * (F.pow("score", -2) - 1)),
    )
    medians = dict(
        scored.groupBy("lang").agg(exp(median(F.round(log_noise, 1)))).collect()
    )
    noise_by_language = map_from_arrays(
        lit(list(medians)), lit(list(medians.values()))
    ).cast("map<string, double>")
    return sqrt(
        letter_count
        / (letter_count + try_element_at(noise_by_language, prediction["language"]))
    )


def profiles(texts: Sequence[str]) -> np.ndarray:
    """Return one profile per text: the sum of the vectors of the lowercased trigrams centred on each letter.

    Non-letter characters are treated as spaces, which mark word boundaries.
    """
    padded = [f" {text.lower()} " for text in texts]
    codes = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    ends = np.cumsum(list(map(len, padded)))
    sums = np.zeros((len(texts), DIMENSIONS), np.int64)
    for offset in range(0, len(codes), _CHARS_AT_A_TIME):
        chunk = codes[offset : offset + _CHARS_AT_A_TIME + _NGRAM_ORDER - 1]
        chunk = np.where(_is_letter()[chunk], chunk, ord(" ")).astype(np.int64)
        positions = np.flatnonzero(chunk[1:-1] != ord(" "))
        keys = (chunk[:-2] << 2 * _CODE_BITS | chunk[1:-1] << _CODE_BITS | chunk[2:])[
            positions
        ]
        encoded = pa.array(keys).dictionary_encode()
        trigrams = encoded.dictionary.to_numpy()
        trigrams_per_text = np.diff(
            np.searchsorted(positions, ends - offset), prepend=0
        )
        flat_indices = encoded.indices.to_numpy() * len(texts) + np.repeat(
            np.arange(len(texts)), trigrams_per_text
        )
        counts = np.bincount(
            flat_indices, minlength=len(trigrams) * len(texts)
        ).reshape(-1, len(texts))
        sums += trigrams_per_text[:, None] - 2 * _negative_votes(
            _bind(trigrams), counts
        )
    return sums


@lru_cache(maxsize=1 << 16)
def letter_vector(code: int) -> np.ndarray:
    """Return the letter's vector as packed bits, where a set bit is -1. Deterministic across processes."""
    return np.frombuffer(
        shake_128(code.to_bytes(4, "little")).digest(DIMENSIONS // 8), np.uint8
    )


def _bind(trigrams: np.ndarray) -> np.ndarray:
    """Return bit-packed trigram vectors. Multiplication becomes XOR on bits, and rotation is by whole bytes."""
    vectors = np.zeros((len(trigrams), DIMENSIONS // 8), np.uint8)
    for position in range(_NGRAM_ORDER if len(trigrams) else 0):
        letters, inverse = np.unique(
            trigrams >> position * _CODE_BITS & (1 << _CODE_BITS) - 1,
            return_inverse=True,
        )
        vectors ^= np.roll(
            np.stack([letter_vector(code) for code in letters.tolist()]),
            position,
            axis=1,
        )[inverse]
    return vectors


def _negative_votes(vectors: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Count each text's trigrams that are -1 in each dimension. Sums of this size are exact in float32."""
    votes = np.zeros((counts.shape[1], DIMENSIONS), np.float32)
    for start in range(0, len(vectors), _TRIGRAMS_PER_BATCH):
        row_slice = slice(start, start + _TRIGRAMS_PER_BATCH)
        votes += counts[row_slice].astype(np.float32).T @ np.unpackbits(
            vectors[row_slice], axis=1
        ).astype(np.float32)
    return votes.astype(np.int64)


@cache
def _is_letter() -> np.ndarray:
    return np.char.isalpha(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def _sum_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = defaultdict(partial(np.zeros, DIMENSIONS, np.int64))
    for batch in batches:
        for row_slice in batch_slices(batch["text"], _TRAINING_BYTES):
            by_language = (
                pa.table(batch[row_slice])
                .group_by("lang", use_threads=False)
                .aggregate([("text", "list")])
            )
            for language, texts in zip(
                by_language["lang"].to_pylist(), by_language["text_list"].to_pylist()
            ):
                sums[language] += profiles([" ".join(texts)])[0]
    for language, total in sums.items():
        yield pa.record_batch(
            {
                "lang": [language] * DIMENSIONS,
                "dimension": np.arange(DIMENSIONS),
                "total": total,
            }
        )
