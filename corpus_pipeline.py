"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All but the last
preserve their input columns. `run` checkpoints each stage as Parquet in the shared scratch directory, so
losing an executor recomputes at most part of one stage.

Stages pass through null ids, null texts (unless their filter drops them) and extra columns of any name.
Empty input produces empty output. Texts are never truncated, regardless of length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from searchtrail.llm import language, packing, repeats, sanitise, simhash
from searchtrail.llm.corpus import set_default_arrow_batch_size, store
from searchtrail.llm.queries import END_OF_DOCUMENT, WORD_TOKENIZER
from searchtrail.llm.token_ids import tokenizer_file


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Learn language prototypes from the labelled documents and drop texts that match none of them.

    Null texts and texts without letters are dropped. Filtering ignores a document's own label, and duplicate
    rows get the same result. If no document is labelled, there are no prototypes and the output is empty.
    """
    set_default_arrow_batch_size(spark)
    return language.filter_by_language(docs, language.learn_prototypes(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row per group: the one with the lowest id, nulls last."""
    set_default_arrow_batch_size(spark)
    return simhash.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 200-byte substring that occurs more than once, and drop documents left empty as a result."""
    set_default_arrow_batch_size(spark)
    return repeats.remove_repeats(docs)


def sanitise_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Mask personal identifiers (PII) and the terms that disclose them. No rows are dropped."""
    return sanitise.sanitise(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack the documents, returning one row per chunk with its position, `ids` and their checksum."""
    set_default_arrow_batch_size(spark)
    chunks = packing.pack_texts(docs, tokenizer_file(WORD_TOKENIZER), END_OF_DOCUMENT)
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("pii", sanitise_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents.parquet` in `sf_dir` and return the packed chunks."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
