"""End-to-end tests for the corpus pipeline. The injected texts and the email address are synthetic."""

import pytest

import corpus_pipeline
from searchtrail.llm.corpus import store
from tests.llm.corpora import (
    create_documents_df,
    edge_case_rows,
    generate_random_text,
    sample_rows,
)
from tests.llm.test_packing import assert_valid_packing
from tests.support import data_dir, collect_sorted_rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run_stages_sequentially(spark, rows: list[tuple]) -> list:
    results = [create_documents_df(spark, rows, DOCUMENT_SCHEMA)]
    for _, stage in corpus_pipeline.STAGES:
        results.append(store(stage(spark, results[-1], "unused")))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    return results[1:]


def test_each_stage_processes_previous_stage_output(spark):
    original, passage, prefix, suffix, clean = (
        generate_random_text(seed, num_words)
        for seed, num_words in enumerate((4_000, 60, 70, 70, 70))
    )
    contact = generate_random_text(20, 70) + " or" * 30
    texts = [
        original,
        original,
        f"{original} too",
        f"{prefix}<{passage}",
        f"{passage}>{suffix}",
        clean,
    ]
    texts += [
        f"{contact} a@example.test",
        "0123 456",
        generate_random_text(21, 200, "бгджзиклмн"),
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    labelled_rows = [
        (doc_id, text, "xx" if doc_id in (0, -6) else None, None, None)
        for doc_id, text in rows
    ]
    *stage_dfs, packed_df = run_stages_sequentially(spark, labelled_rows)
    identified, deduplicated, trimmed, masked = (
        collect_sorted_rows(df, "doc_id", "text") for df in stage_dfs
    )

    assert {*range(7), -6, -8, -9, None} <= dict(identified).keys()
    assert dict(identified).keys().isdisjoint({7, 8, -1, -2})
    assert [
        row for row in dict.fromkeys(identified) if row[0] not in (1, 2)
    ] == deduplicated
    assert [dict(trimmed)[doc_id] for doc_id in (0, 3, 4, 5)] == [
        original,
        f"{prefix}<",
        f">{suffix}",
        clean,
    ]
    assert set(masked) - set(trimmed) == {(6, f"{contact} [EMAIL]")} and len(
        masked
    ) == len(trimmed)
    assert_valid_packing(packed_df.collect(), masked, 4096, partitions=8)


def test_all_stages_handle_empty_input(spark):
    assert all(df.isEmpty() for df in run_stages_sequentially(spark, []))


def test_packs_most_of_sample_corpus_without_duplicates(spark):
    texts = dict(sample_rows("documents", "doc_id", "text"))
    first_chunks_df = corpus_pipeline.run(spark, data_dir("sf0.01")).filter("start = 0")
    packed_texts = [
        texts[doc_id] for (doc_id,) in collect_sorted_rows(first_chunks_df, "doc_id")
    ]
    assert (
        len(packed_texts)
        == len(set(packed_texts))
        == pytest.approx(len(set(texts.values())), rel=0.05)
    )
