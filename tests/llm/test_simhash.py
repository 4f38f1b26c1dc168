import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from searchtrail.llm import queries, simhash
from searchtrail.session import create_local_dataframe
from tests.brute_force import find_connected_components
from tests.llm.corpora import (
    create_documents_df,
    edge_case_rows,
    generate_random_text,
    sample_rows,
)
from tests.support import data_dir, sort_rows, collect_sorted_rows


def fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def reference_clusters(fingerprints: set[int], radius: int = 4) -> list[list[int]]:
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]
    return find_connected_components(sorted(fingerprints), edges)


def expected(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    cluster_ids = {}
    for cluster in reference_clusters({value for _, value in fingerprints}):
        doc_ids = [
            doc_id
            for doc_id, value in fingerprints
            if value in cluster and doc_id is not None
        ]
        cluster_ids |= dict.fromkeys(cluster, min(doc_ids, default=None))
    return sort_rows(
        (doc_id, f"{value:016x}", cluster_ids[value]) for doc_id, value in fingerprints
    )


def test_sample_corpus_matches_reference(spark):
    actual = collect_sorted_rows(
        queries.near_duplicate_groups(spark, data_dir("sf0.01"))
    )
    assert actual == expected(sample_rows("documents", "doc_id", "text"))
    assert any(doc_id != component for doc_id, _, component in actual)


def test_edge_cases_match_reference(spark):
    actual = simhash.near_duplicate_groups(
        create_documents_df(spark, edge_case_rows())
    ).collect()
    assert sort_rows(
        (doc_id, f"{value % 2**64:016x}", component)
        for doc_id, value, component in actual
    ) == expected(edge_case_rows())


@pytest.mark.parametrize("radius, claimed_count", [(0, 1), (4, 900), (4, 10**7)])
def test_bucketed_hamming_search_preserves_connected_components(
    spark, radius, claimed_count
):
    rng, fingerprints = random.Random(0), set()
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(12):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(3, 5)))
            fingerprints.add(value)
    fingerprints |= {
        sum(1 << bit for bit in rng.sample(range(64), 3)) for _ in range(400)
    }
    signed_fingerprints = {value - 2**64 * (value >> 63) for value in fingerprints}
    fingerprints_df = create_local_dataframe(
        spark, list(zip(signed_fingerprints)), "fingerprint long"
    )
    edges = collect_sorted_rows(
        simhash.find_hamming_edges(
            fingerprints_df, claimed_count, radius, bucket_size=64
        )
    )
    assert sorted(
        find_connected_components(sorted(signed_fingerprints), edges)
    ) == sorted(reference_clusters(signed_fingerprints, radius))


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = generate_random_text(1, 3_000)
    other_text = generate_random_text(2, 50)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text),
        (None, other_text),
        (8, None),
        (9, ""),
    ]
    documents = create_documents_df(spark, rows)
    deduplicated_df = simhash.drop_near_duplicates(documents)
    assert deduplicated_df.schema.simpleString() == documents.schema.simpleString()
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == sort_rows(
        [(3, f"{text} more"), (None, other_text), (8, None)]
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.near_duplicate_groups(create_documents_df(spark, [])).collect() == []
