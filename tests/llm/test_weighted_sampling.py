import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from searchtrail.llm.weighted_sampling import compute_fingerprints, likeness
from tests.llm.corpora import create_documents_df, edge_case_rows
from tests.support import get_query_plan, collect_sorted_rows

WEIGHTS = [
    ({"a": 1}, {"a": 2}),
    ({"a": 9, "b": 1}, {"a": 1, "b": 9}),
    ({"a": 40, "b": 3, "c": 1}, {"a": 35, "b": 3, "d": 2}),
    (dict.fromkeys("abcdef", 1), dict.fromkeys("defghi", 1)),
    ({"a": 5}, {"b": 5}),
    ({"a": 3, "b": 1}, {"b": 1, "a": 3}),
]


def test_collision_rate_approximates_generalised_jaccard_similarity(spark):
    rows = [
        (
            case,
            trial,
            side,
            "".join(f"{word}{trial} " * count for word, count in word_counts.items()),
        )
        for case, weight_pair in enumerate(WEIGHTS)
        for side, word_counts in enumerate(weight_pair)
        for trial in range(300)
    ]
    documents = create_documents_df(
        spark, rows, "case int, trial int, side int, text string"
    )
    grouped_fingerprints = compute_fingerprints(
        documents, ["case", "trial", "side"]
    ).groupBy("case", "trial")
    similarity_df = grouped_fingerprints.agg(
        likeness(F.min("fingerprint"), F.max("fingerprint")).alias("likeness")
    )
    for case, collision_rate in collect_sorted_rows(
        similarity_df.groupBy("case").agg(avg("likeness"))
    ):
        left, right = map(Counter, WEIGHTS[case])
        assert collision_rate == pytest.approx(
            (left & right).total() / (left | right).total(), abs=0.012
        )


def test_computes_fingerprints_for_edge_case_rows(spark):
    rows = [*edge_case_rows(), (1, "WORDS\ttwo"), (2, dict(edge_case_rows())[-6])]
    result = compute_fingerprints(create_documents_df(spark, rows))
    actual = result.collect()
    fingerprints = dict(actual)
    assert len(actual) == len(set(rows)) and all(
        re.fullmatch("[0-9a-f]{512}", value) for _, value in actual
    )
    assert (
        fingerprints[-1] == fingerprints[-2] == fingerprints[-3]
        and fingerprints[1] == fingerprints[2**63 - 1]
        and fingerprints[2] == fingerprints[-6]
    )
    assert len({value for _, value in actual}) == len(actual) - 4
    assert not re.search("Python|Pandas|InArrow", get_query_plan(result))


def test_handles_arbitrary_key_columns_and_empty_input(spark):
    result = compute_fingerprints(
        create_documents_df(spark, []), ["variant", "terms"], samples=2
    )
    assert (
        result.columns == ["variant", "terms", "fingerprint"] and result.collect() == []
    )
