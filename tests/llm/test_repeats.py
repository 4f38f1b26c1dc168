import os
import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from searchtrail.llm import queries, repeats
from searchtrail.llm.repeats import find_repeats, remove_repeats
from searchtrail.llm.suffix_array import compute_lcp_array, merge_runs, suffix_array
from tests.llm.corpora import (
    create_documents_df,
    edge_case_rows,
    generate_random_text,
    sample_rows,
)
from tests.support import data_dir, sort_rows, collect_sorted_rows


def reference_remove_repeats(rows: list[tuple], window: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(text[offset : offset + window])
        for text in texts
        for offset in range(len(text) - window + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        repeat_mask = bytearray(len(text))
        for offset in range(len(text) - window + 1):
            if window_counts[hash(text[offset : offset + window])] > 1:
                repeat_mask[offset : offset + window] = b"x" * window
        kept_bytes = b"".join(
            text[run.start() : run.end()] for run in re.finditer(b"\0+", repeat_mask)
        )
        results.append(
            (
                doc_id,
                [run.span() for run in re.finditer(b"x+", repeat_mask)],
                kept_bytes,
            )
        )
    return results


def assert_matches_reference(
    spark, rows: list[tuple], window: int, **size_options: int
) -> None:
    result_df = find_repeats(
        create_documents_df(spark, rows), window, **size_options
    ).select("document.doc_id", "removed", "kept")
    actual = [
        (doc_id, list(map(tuple, spans)), bytes(kept_bytes))
        for doc_id, spans, kept_bytes in result_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(reference_remove_repeats(rows, window))


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"ab" * 9, b"\xff", b"\0" * 20]), max_size=40
    ),
    st.integers(1, 300),
)
def test_suffix_and_lcp_arrays_match_brute_force(parts, max_lcp):
    text = b"".join(parts)
    order = suffix_array(text)
    assert list(order) == sorted(range(len(text)), key=lambda start: text[start:])
    lcp_lengths = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip([len(text), *order], order)
    ]
    assert list(compute_lcp_array(text, order, max_lcp)) == [
        min(length, max_lcp) for length in lcp_lengths
    ]


def test_runs_merge_in_byte_order():
    strings = np.array(
        [b"a\0", b"\xffa", b"\0\0", b"a\0", b"z\x80", b"\0z", b"z\x7f"], "S2"
    )
    merged = merge_runs(
        strings, [np.array([0, 1]), np.array([2, 3, 4]), np.array([5, 6])]
    )
    assert strings[merged].tolist() == sorted(strings.tolist())


def test_sample_corpus_matches_reference(spark):
    rows = sample_rows("documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            size := len(text.encode()),
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for (_, text), (doc_id, spans, kept_bytes) in zip(
            rows, reference_remove_repeats(rows, 200)
        )
    ]
    assert collect_sorted_rows(
        queries.repeated_passages(spark, data_dir("sf0.01"))
    ) == sorted(expected)


def test_edge_cases_and_window_boundaries_match_reference(spark):
    exact, short, split_text = (
        generate_random_text(seed, 99, "abcdefgh")[:size]
        for seed, size in ((1, 200), (2, 199), (3, 300))
    )
    long_text = dict(edge_case_rows())[-6]
    texts = [
        f"<{exact}>",
        exact,
        f"<{short}>",
        f"[{short}]",
        split_text[:150],
        split_text[150:],
        split_text,
    ]
    texts += [
        "y" * 200,
        "z" * 201,
        "ab" * 101,
        long_text[253_000:256_000],
        generate_random_text(4, 60) * 2,
    ]
    assert_matches_reference(spark, [*edge_case_rows(), *enumerate(texts)], 200)


@pytest.mark.parametrize("window", [2, 13, 50])
def test_repeats_are_found_across_shards(spark, window):
    rng = random.Random(window)
    shared_text = generate_random_text(0, 6)
    texts = [
        "".join(rng.choices(["a", "b", "é", "\0", shared_text], k=rng.randrange(25)))
        for _ in range(120)
    ]
    assert_matches_reference(
        spark, list(enumerate(texts)), window, shard_stretches=60, anchor_stretches=20
    )


def test_removes_repeats_and_partial_utf8_characters(spark):
    passage = generate_random_text(0, 60)
    rows = [
        (1, f"a {passage}é"),
        (2, f"b{passage}è!"),
        (3, passage),
        (4, "clean"),
        (5, None),
        (6, ""),
    ]
    documents = create_documents_df(
        spark, [(*row, 7) for row in rows], "doc_id long, text string, n_chars long"
    )
    cleaned_df = remove_repeats(documents)
    assert cleaned_df.dtypes == documents.dtypes
    expected = [(1, "a ", 2), (2, "b!", 2), (4, "clean", 7), (5, None, 7), (6, "", 7)]
    assert collect_sorted_rows(cleaned_df, "doc_id", "text", "n_chars") == expected


def test_empty_input_returns_no_rows(spark):
    assert find_repeats(create_documents_df(spark, [])).collect() == []


def test_segment_count_scales_linearly_with_duplicate_rows(spark):
    def count_segments(num_copies: int) -> int:
        texts = spark.range(num_copies).selectExpr(
            "id * 0 as key",
            "0 as variant",
            f"binary('{generate_random_text(0, 100)}') as bytes",
        )
        return repeats._shard_segments(
            texts, window=200, shard_stretches=64, anchor_stretches=16
        ).count()

    assert count_segments(300) == 150 * count_segments(2) > 0
