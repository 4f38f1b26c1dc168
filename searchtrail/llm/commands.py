"""Prepare a text corpus for training. Each command reads Parquet, writes Parquet and reports the row count.

Output is published only when complete and any previous output is moved aside, so a failed command is safe to rerun.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from searchtrail.llm import (
    bpe,
    class_model,
    language,
    packing,
    repeats,
    simhash,
    url_filter,
    weighted_sampling,
)
from searchtrail.llm.corpus import set_default_arrow_batch_size
from searchtrail.llm.sanitise import Policy, sanitise
from searchtrail.llm.vector_search import fixed_point, top_inner_products
from searchtrail.sources import folders
from searchtrail.sources.writers import replace_folder


def keep_languages(
    spark: SparkSession,
    documents: str,
    output: str,
    labelled: str | None = None,
    languages: str | None = None,
    min_score: float = language.CHANCE_SCORE,
) -> str:
    """Filter documents to the given comma-separated languages, by default all those in the labelled documents."""
    prototypes = language.learn_prototypes(_read(spark, labelled or documents))
    allowed = languages.split(",") if languages else None
    return _write(
        language.filter_by_language(
            _read(spark, documents), prototypes, min_score, allowed
        ),
        output,
    )


def drop_near_duplicates(
    spark: SparkSession,
    documents: str,
    output: str,
    shingle_words: int = simhash.SHINGLE_WORDS,
    radius: int = simhash.RADIUS,
) -> str:
    """Deduplicate documents, keeping one from each group of exact and near duplicates."""
    return _write(
        simhash.drop_near_duplicates(_read(spark, documents), shingle_words, radius),
        output,
    )


def remove_repeats(
    spark: SparkSession, documents: str, output: str, window: int = repeats.WINDOW_BYTES
) -> str:
    """Remove every window-sized byte sequence that occurs more than once in the corpus."""
    return _write(repeats.remove_repeats(_read(spark, documents), window), output)


def mask_personal_data(
    spark: SparkSession,
    documents: str,
    output: str,
    strictness: float = Policy().strictness,
) -> str:
    """Mask emails, IP addresses, card and phone numbers, and terms that could reveal them."""
    return _write(
        sanitise(_read(spark, documents), Policy(strictness=strictness)), output
    )


def score(
    spark: SparkSession, documents: str, output: str, held_out: str = "false"
) -> str:
    """Compute each document's perplexity under a model trained on the corpus. A SQL predicate selects held-out rows."""
    return _write(
        class_model.score_texts(_read(spark, documents), expr(held_out)), output
    )


def fingerprint(
    spark: SparkSession,
    documents: str,
    output: str,
    samples: int = weighted_sampling.SAMPLES,
) -> str:
    """Compute a signature for each document. Signature overlap estimates the similarity of word counts."""
    return _write(
        weighted_sampling.compute_fingerprints(
            _read(spark, documents), samples=samples
        ),
        output,
    )


def judge_urls(
    spark: SparkSession,
    pages: str,
    rules_file: str,
    output: str,
    min_probability: float = 0.5,
) -> str:
    """Allow or block each page. The rules are a JSON list of objects with verdict, host and optionally path."""
    rules = [
        url_filter.Rule(**rule)
        for rule in json.loads(folders.read_text(spark, rules_file))
    ]
    if unknown := {rule.verdict for rule in rules}.difference(url_filter.VERDICTS):
        raise ValueError(
            f"a rule's verdict is one of {url_filter.VERDICTS}, not {unknown}"
        )
    return _write(
        url_filter.judge_urls(
            _read(spark, pages), rules, min_probability=min_probability
        ),
        output,
    )


def nearest(
    spark: SparkSession,
    queries: str,
    vectors: str,
    output: str,
    k: int = 10,
    scale: int = 1024,
) -> str:
    """Find each query's top-k vectors by exact fixed-point inner product. Both tables need vec_id and embedding."""
    inputs = (
        _read(spark, path).withColumn("vector", fixed_point("embedding", scale))
        for path in (queries, vectors)
    )
    return _write(top_inner_products(*inputs, k), output)


def encode(spark: SparkSession, documents: str, tokenizer: str, output: str) -> str:
    """Replace each text with its token ids, using a byte-level BPE tokenizer file."""
    return _write(
        _read(spark, documents)
        .withColumn("ids", bpe.encode("text", tokenizer))
        .drop("text"),
        output,
    )


def decode(spark: SparkSession, documents: str, tokenizer: str, output: str) -> str:
    """Convert the token ids written by encode back to text."""
    return _write(
        _read(spark, documents)
        .withColumn("text", bpe.decode("ids", tokenizer))
        .drop("ids"),
        output,
    )


def pack(
    spark: SparkSession,
    documents: str,
    tokenizer: str,
    end_id: int,
    output: str,
    capacity: int = packing.CAPACITY,
) -> str:
    """Write packed training sequences (token ids and segment offsets), using a BPE file with end-of-word markers."""
    return _write(
        packing.assemble_sequences(
            packing.pack_texts(_read(spark, documents), tokenizer, end_id, capacity)
        ),
        output,
    )


def _read(spark: SparkSession, path: str) -> DataFrame:
    set_default_arrow_batch_size(spark)
    return spark.read.parquet(path)


def _write(df: DataFrame, output: str) -> str:
    return f"{replace_folder(df, output)} rows written to {output}"
