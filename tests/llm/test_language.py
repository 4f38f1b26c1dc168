import random
from base64 import b64encode
from zlib import crc32

import numpy as np
import pytest

from searchtrail.llm import language, queries
from searchtrail.llm.language import (
    identify_language,
    filter_by_language,
    learn_prototypes,
    letter_vector,
    profiles,
)
from tests.llm.corpora import (
    create_documents_df,
    edge_case_rows,
    generate_random_text,
    sample_rows,
)
from tests.support import data_dir, collect_sorted_rows

LABELLED_SCHEMA = "doc_id long, text string, lang string"
ALPHABETS = {"el": "αβγδε", "xa": "abcde", "xb": "defgh", "zh": "山川日月木"}


@pytest.fixture(scope="module")
def prototypes(spark):
    rows = [
        (n, generate_random_text(n, 200, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for n in range(3)
    ]
    return learn_prototypes(
        create_documents_df(
            spark, [*rows, (None, None, "xc"), (9, "unlabelled", None)], LABELLED_SCHEMA
        )
    )


def test_held_out_accuracy_on_sample_corpus(spark):
    labels = dict(sample_rows("documents", "doc_id", "lang"))
    rows = queries.predicted_languages(spark, data_dir("sf0.01")).collect()
    assert sorted(row[:2] for row in rows) == [
        (doc_id, crc32(b"%d" % doc_id) % 4 == 2) for doc_id in sorted(labels)
    ]
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_profile_sums_trigram_vectors_regardless_of_chunk_size(monkeypatch):
    def encode_trigram(trigram: str) -> np.ndarray:
        signs = [
            1 - 2 * np.unpackbits(letter_vector(ord(letter))).astype(int)
            for letter in trigram
        ]
        return np.roll(signs[0], 16) * np.roll(signs[1], 8) * signs[2]

    texts = ["Abc, 1 é", "", "42", "abab"]
    trigrams_per_text = [
        [" ab", "abc", "bc ", " é "],
        [],
        [],
        [" ab", "aba", "bab", "ab "],
    ]
    expected = [
        sum(map(encode_trigram, trigrams), np.zeros(language.DIMENSIONS))
        for trigrams in trigrams_per_text
    ]
    assert np.array_equal(profiles(texts), expected)
    monkeypatch.setattr(language, "_CHARS_AT_A_TIME", 3)
    assert np.array_equal(profiles(texts), expected)


def test_handles_edge_case_rows(spark, prototypes):
    rows = [
        *edge_case_rows(),
        (1, "12 🌙!"),
        (2, "ΑΒΓ ΔΕΑ"),
        (3, "a b " + generate_random_text(7, 90_000, ALPHABETS["zh"])),
    ]
    predictions = (
        create_documents_df(spark, rows)
        .select("doc_id", identify_language("text", prototypes))
        .collect()
    )
    predictions_by_id = dict(predictions)
    assert prototypes.languages == list(ALPHABETS) and len(predictions) == len(rows)
    assert {
        doc_id for doc_id, prediction in predictions if prediction == ("und", 0)
    } == {-1, -2, -3, 1}
    assert (predictions_by_id[2].language, predictions_by_id[3].language) == (
        "el",
        "zh",
    )


def test_filter_drops_unknown_languages(spark, prototypes):
    texts = [
        generate_random_text(8, 30, ALPHABETS["xb"]),
        generate_random_text(8, 300, "бгджзиклмн"),
        "1234",
        None,
    ]
    documents_df = create_documents_df(spark, list(enumerate(texts)))
    assert (
        filter_by_language(documents_df, prototypes).collect()
        == documents_df.filter("doc_id = 0").collect()
    )


def test_filter_drops_gibberish_in_known_alphabet_and_keeps_sample_corpus(spark):
    # The gibberish is synthetic test data.
    filler = "Lorem ipsum dolor sit amet, consectetur adipiscing elit, sed do eiusmod tempor incididunt ut labore. "
    gibberish = [
        b64encode(random.Random(0).randbytes(30_000)).decode(),
        generate_random_text(1, 3_000),
        filler * 5,
    ]
    clean_rows = sample_rows("documents", "doc_id", "text", "lang")
    documents_df = create_documents_df(
        spark, [*clean_rows, *((-1, text, "en") for text in gibberish)], LABELLED_SCHEMA
    )
    filtered_df = filter_by_language(documents_df, learn_prototypes(documents_df))
    assert collect_sorted_rows(filtered_df, "doc_id") == sorted(
        row[:1] for row in clean_rows
    )


def test_breaks_language_ties_alphabetically(spark):
    documents_df = create_documents_df(
        spark, [(1, "same", "b"), (1, "same", "a")], LABELLED_SCHEMA
    )
    assert (
        collect_sorted_rows(
            documents_df.select(
                identify_language("text", learn_prototypes(documents_df))["language"]
            )
        )
        == [("a",)] * 2
    )


def test_language_is_undetermined_without_training_data(spark):
    empty_prototypes = learn_prototypes(create_documents_df(spark, [], LABELLED_SCHEMA))
    assert create_documents_df(spark, [(1, "text")]).select(
        identify_language("text", empty_prototypes)
    ).first()[0] == ("und", 0)
