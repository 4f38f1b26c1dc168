import math
import random
import re
from collections import Counter
from itertools import pairwise, product
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from searchtrail.llm import class_model, exchange, queries
from searchtrail.llm.class_model import ModelConfig, score_texts
from searchtrail.llm.exchange import (
    best_classes,
    class_bigrams,
    exchange_classes,
    log_likelihood,
)
from searchtrail.llm.integers import pack, unpack
from searchtrail.llm.word_classes import (
    BIGRAM_CHUNK_SCHEMA,
    ROUNDS_PER_SWEEP,
    shard_bigrams,
    exchange_words,
)
from tests.llm.corpora import create_documents_df, edge_case_rows, sample_rows
from tests.support import (
    assert_same_rows,
    data_dir,
    get_query_plan,
    collect_sorted_rows,
)

COUNT_COLUMNS = ("doc_id", "held_out", "n_tokens", "n_known", "train_tokens")
PARTS_OF_SPEECH = (["the", "a"], ["cat", "dog", "fox"], ["runs", "sleeps"])


def tokenize(text: str | None) -> list[bytes | None]:
    return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), None]


def reference_unigram_scores(rows: list[tuple], is_held_out) -> list[tuple]:
    tokenized_docs = [(doc_id, tokenize(text)) for doc_id, text in rows]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total()

    def score_tokens(tokens: list) -> tuple:
        score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        return len(tokens), sum(token in counts for token in tokens), total, score

    return [
        (doc_id, is_held_out(doc_id), *score_tokens(tokens))
        for doc_id, tokens in tokenized_docs
    ]


def test_sample_corpus_matches_reference_and_beats_baseline_perplexity(spark):
    scores = queries.language_model_scores(spark, data_dir("sf0.01")).collect()
    expected = reference_unigram_scores(
        sample_rows("documents", "doc_id", "text"),
        lambda doc_id: crc32(b"%d" % doc_id) % 7 == 2,
    )
    assert_same_rows([row[:6] for row in scores], expected)
    held_out_rows = [row for row in scores if row.held_out]
    gain_per_token = sum(row.score - row.base_score for row in held_out_rows) / sum(
        row.n_tokens for row in held_out_rows
    )
    assert 10**gain_per_token > 1.5


@pytest.mark.parametrize(
    "last_held_out", [-7, 2**63 - 1], ids=["some training", "next to none"]
)
def test_scores_edge_case_rows_across_multiple_blocks(spark, last_held_out):
    documents_df = create_documents_df(spark, edge_case_rows())
    config = ModelConfig(4, 20, 20)
    scores_df = score_texts(
        documents_df, col("doc_id") <= last_held_out, config, block_bytes=30_000
    )
    rows = scores_df.select(*COUNT_COLUMNS, "unigram_score", "score").collect()
    expected = reference_unigram_scores(
        edge_case_rows(), lambda doc_id: doc_id is not None and doc_id <= last_held_out
    )
    assert_same_rows([row[:-1] for row in rows], expected)
    assert all(-math.inf < row.score < 0 for row in rows)


def test_probabilities_depend_on_word_order_and_sum_to_one(spark):
    rng = random.Random(0)
    vocabulary = sum(PARTS_OF_SPEECH, [])
    train_texts = [" ".join(map(rng.choice, PARTS_OF_SPEECH)) for _ in range(2_000)]
    test_texts = [
        " ".join(words)
        for length in range(4)
        for words in product(vocabulary, repeat=length)
    ]
    rows = [*enumerate(test_texts), *((-1, text) for text in train_texts)]
    scores_df = score_texts(
        create_documents_df(spark, rows), col("doc_id") >= 0, ModelConfig(4, 7, 5)
    ).filter("held_out")
    probabilities = {
        test_texts[doc_id]: 10**score
        for doc_id, score in collect_sorted_rows(scores_df, "doc_id", "score")
    }
    assert probabilities["the cat runs"] == pytest.approx(1 / 12, rel=0.15)
    assert (
        probabilities["runs cat the"] < 1e-9 and 0.97 < sum(probabilities.values()) <= 1
    )


def test_exchange_converges_to_local_optimum():
    bigrams = np.zeros((14, 14))
    for pair in pairwise(
        [0, *random.Random(0).choices(range(14), range(1, 15), k=400), 0]
    ):
        bigrams[pair] += 1
    classes = exchange_classes(bigrams, 4, sweeps=100)
    final_likelihood = log_likelihood(class_bigrams(bigrams, classes, 4))
    assert list(np.flatnonzero(classes == 0)) == [0]
    for unit, target in product(range(1, 14), range(1, 4)):
        candidate = np.where(np.arange(14) == unit, target, classes)
        assert (
            log_likelihood(class_bigrams(bigrams, candidate, 4))
            <= final_likelihood + 1e-9
        )


def test_rare_words_are_clustered_by_their_own_context(spark):
    common_texts = [
        text
        for n in range(ModelConfig().frequent_words // 2)
        for text in (f"the n{n} sleeps", f"v{n}")
    ]
    train_texts = [*common_texts * 3, *["the king sleeps", "sing"] * 2]
    rows = [
        (0, "the king sleeps"),
        (1, "the sing sleeps"),
        *((-1, text) for text in train_texts),
    ]
    scores_df = score_texts(
        create_documents_df(spark, rows), col("doc_id") >= 0
    ).filter("held_out")
    (_, original_score), (_, swapped_score) = collect_sorted_rows(
        scores_df, "doc_id", "score"
    )
    assert original_score > swapped_score + 1


def test_distributed_exchange_keeps_exact_counts_and_converges_to_local_optimum(spark):
    bigrams = np.zeros((30, 30), np.int64)
    initial_classes = np.array([0, *(1 + np.arange(29) % 3)], np.uint8)
    for pair in pairwise(
        [0, *random.Random(0).choices(range(30), range(1, 31), k=600), 0]
    ):
        bigrams[pair] += 1
    chunks_df = spark.createDataFrame(
        shard_bigrams(*np.nonzero(bigrams), bigrams[bigrams > 0], 2 * ROUNDS_PER_SWEEP),
        BIGRAM_CHUNK_SCHEMA,
    )
    bigrams *= 2
    classes, class_bigram_counts = exchange_words(
        chunks_df.union(chunks_df),
        2 * ROUNDS_PER_SWEEP,
        initial_classes,
        class_bigrams(bigrams, initial_classes, 4),
        100,
    )
    assert np.array_equal(
        class_bigram_counts, class_bigrams(bigrams, classes, 4)
    ) and list(np.flatnonzero(classes == 0)) == [0]
    for word, target in product(range(1, 30), range(1, 4)):
        candidate = np.where(np.arange(30) == word, target, classes)
        assert (
            log_likelihood(class_bigrams(bigrams, candidate, 4))
            <= log_likelihood(class_bigram_counts) + 1e-6
        )


def make_best_classes_inputs(
    vocab_size: int, class_count: int, length: int
) -> tuple[np.ndarray, np.ndarray, tuple]:
    """Return bigram counts for a random text, initial class assignments and the matching `best_classes` arguments."""
    bigrams = np.zeros((vocab_size, vocab_size))
    for pair in pairwise(
        [0, *random.Random(0).choices(range(vocab_size), k=length), 0]
    ):
        bigrams[pair] += 1
    classes = np.append(0, 1 + np.arange(vocab_size - 1) % (class_count - 1))
    off_diagonal = bigrams - np.diag(bigrams.diagonal())
    membership = np.eye(class_count)[classes]
    class_bigram_counts = class_bigrams(bigrams, classes, class_count)
    return (
        bigrams,
        classes,
        (
            class_bigram_counts,
            classes,
            off_diagonal @ membership,
            off_diagonal.T @ membership,
            bigrams.diagonal(),
        ),
    )


@pytest.mark.parametrize("length", [0, 60, 3_000])
def test_best_classes_matches_brute_force(length):
    bigrams, classes, args = make_best_classes_inputs(40, 6, length)
    for word, best_class in list(enumerate(best_classes(*args)))[1:]:
        candidates = (
            np.where(np.arange(40) == word, target, classes) for target in range(1, 6)
        )
        likelihoods = [
            log_likelihood(class_bigrams(bigrams, candidate, 6))
            for candidate in candidates
        ]
        assert best_class > 0 and likelihoods[best_class - 1] >= max(likelihoods) - 1e-6


def test_best_classes_limits_log_evaluations_for_rare_words(monkeypatch):
    bigrams, _, args = make_best_classes_inputs(2_000, 48, 10_000)
    input_sizes = []
    original_x_log_x = exchange._x_log_x
    monkeypatch.setattr(
        exchange,
        "_x_log_x",
        lambda counts: input_sizes.append(counts.size) or original_x_log_x(counts),
    )
    best_classes(*args)
    assert sum(input_sizes) < 20 * np.count_nonzero(bigrams)


def test_counts_and_indexes_words_in_one_shuffle(spark, monkeypatch):
    plans, original_store = [], class_model.store
    monkeypatch.setattr(
        class_model,
        "store",
        lambda df: plans.append(get_query_plan(df)) or original_store(df),
    )
    documents_df = create_documents_df(spark, [(1, "a b a"), (2, "b c"), (3, "c d")])
    scores_df = score_texts(documents_df, col("doc_id") == 3, ModelConfig(4, 5, 5))
    assert collect_sorted_rows(scores_df, "doc_id", "n_known", "train_tokens") == [
        (1, 4, 7),
        (2, 3, 7),
        (3, 2, 7),
    ]
    assert (
        len(
            re.findall(
                r"(?:partitioning|partition_id)\((?:word|shard)#", "".join(plans)
            )
        )
        == 1
    )


def test_task_output_row_count_is_independent_of_unit_bigram_count():
    words = [f"w{i}" for i in range(300)]

    def count_output_rows(text: str) -> int:
        batches = class_model._count_bigrams(
            [pa.record_batch({"text": [text]})], class_model._UnitIndex(["", *words], 5)
        )
        return sum(map(len, batches))

    assert count_output_rows(
        " ".join(random.Random(0).choices(words, k=20_000))
    ) == count_output_rows("")


@pytest.mark.parametrize(
    "numbers", [[], [0, 0], [255, 1], [256, 0], [1 << 40, 3], [-1, 2**63 - 1, -(2**63)]]
)
def test_packed_integers_round_trip(numbers):
    assert unpack(pa.scalar(pack(np.array(numbers, np.int64)))).tolist() == numbers


def test_handles_empty_training_set_and_empty_input(spark):
    config = ModelConfig(4, 5, 5)
    (row,) = score_texts(
        create_documents_df(spark, [(1, "a b")]), lit(True), config
    ).collect()
    assert (row.n_known, row.train_tokens, row.unigram_score, row.perplexity) == (
        0,
        0,
        0,
        pytest.approx(4),
    )
    assert (
        score_texts(create_documents_df(spark, []), lit(False), config).collect() == []
    )
