"""Queries that run the corpus operators on a directory of tables. Long outputs are reported as lengths and digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad, octet_length, sha2, size

from searchtrail.llm import (
    bpe,
    class_model,
    language,
    packing,
    repeats,
    simhash,
    url_filter,
    vector_search,
)
from searchtrail.llm.corpus import utf8
from searchtrail.llm.identifiers import IDENTIFIER_TYPES
from searchtrail.llm.token_ids import id_count, tokenizer_file
from searchtrail.llm.url_filter import ALLOW, BLOCK, Rule
from searchtrail.session import repartition_to_cores

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
URL_RULES = (
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum `doc_id` in its connected component."""
    groups = simhash.near_duplicate_groups(_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a class-based model and a unigram baseline, holding out one of seven folds."""
    scores = class_model.score_texts(
        _table(spark, data_dir, "documents"), _held_out(folds=7)
    )
    baseline = col("unigram_score").alias("base_score")
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        baseline,
        "score",
        "perplexity",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document is covered by duplicate 200-byte substrings, and a digest of the rest."""
    deduplicated = repeats.find_repeats(_table(spark, data_dir, "documents"))
    num_bytes = octet_length(utf8("document.text")).cast("long")
    return deduplicated.select(
        "document.doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    documents = repartition_to_cores(_table(spark, data_dir, "documents"))
    encoded = documents.select(
        "doc_id", bpe.round_trip("text", tokenizer_file(BYTE_TOKENIZER)).alias("trip")
    )
    return encoded.select(
        "doc_id",
        id_count("trip.ids").alias("n_tokens"),
        sha2("trip.ids", 256).alias("ids_sha256"),
        sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours of every hundredth embedding, ranked by fixed-point inner product."""
    vector = vector_search.fixed_point("embedding", scale=1024).alias("vector")
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", vector)
    return vector_search.top_inner_products(
        vectors.filter(col("vec_id") % 100 == 0), vectors, k=10
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to a model trained on the URLs that match a rule."""
    return url_filter.judge_urls(_table(spark, data_dir, "pages"), URL_RULES)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text alone, holding out one of four folds from training."""
    documents = _table(spark, data_dir, "documents")
    held_out = _held_out(folds=4)
    prediction = language.identify_language(
        "text", language.learn_prototypes(documents.filter(~held_out))
    )
    predicted = repartition_to_cores(documents).select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    )
    return predicted.select(
        "doc_id", "held_out", col("guess.language").alias("lang_pred"), "guess.score"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the training sequences, with a checksum of its token ids."""
    documents = _table(spark, data_dir, "documents")
    pieces = packing.pack_texts(
        documents, tokenizer_file(WORD_TOKENIZER), END_OF_DOCUMENT
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _held_out(folds: int) -> Column:
    """Flag one fold as held out using a checksum of `doc_id`, so the split stays stable as the corpus grows."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(2)
