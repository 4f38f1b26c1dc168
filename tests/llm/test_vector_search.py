import math
import random

import numpy as np
import pyarrow as pa
import pytest

from searchtrail.llm import queries, vector_search
from searchtrail.llm.vector_search import fixed_point, top_inner_products
from tests.llm.corpora import create_documents_df, sample_rows
from tests.support import data_dir, collect_sorted_rows


def clamp_to_int64(value: int) -> int:
    return max(-(2**63), min(value, 2**63 - 1))


def brute_force_top_k(rows: list[tuple], query_stride: int, k: int) -> list[tuple]:
    vectors = [
        (vec_id, [clamp_to_int64(math.floor(1024 * x)) for x in vector])
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    results = []
    for query_id, query in sorted(
        item for item in dict(vectors).items() if item[0] % query_stride == 0
    ):
        scored = [
            (-clamp_to_int64(sum(a * b for a, b in zip(query, vector))), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], start=1)
        ]
    return results


def search(
    spark, rows: list[tuple], query_stride: int, k: int, **size_options: int
) -> list[tuple]:
    embeddings = create_documents_df(
        spark, rows, "vec_id long, embedding array<double>"
    )
    vectors = embeddings.withColumn("vector", fixed_point("embedding", 1024))
    return collect_sorted_rows(
        top_inner_products(
            vectors.filter(f"vec_id % {query_stride} = 0"), vectors, k, **size_options
        )
    )


def test_sample_embeddings_match_brute_force(spark):
    expected = brute_force_top_k(
        sample_rows("embeddings", "vec_id", "embedding"), 100, 10
    )
    assert (
        collect_sorted_rows(queries.nearest_vectors(spark, data_dir("sf0.01")))
        == expected
    )


def test_handles_ties_and_edge_case_vectors_across_blocks(spark):
    rng = random.Random(0)
    vectors = [
        [0.5] * 4 if n % 3 == 0 else [rng.uniform(-1, 1) for _ in range(4)]
        for n in range(150)
    ]
    vectors += [
        None,
        [],
        [1.0],
        [0.0] * 4,
        [None, 1.0],
        [math.nan],
        [math.inf],
        [-math.inf],
        [0, -1e-9, 0, 0, 3],
    ] * 2
    vectors += [[1e30, -1e30, 1e12, 0.0], [1e30, 1e30], [-4e6, 4e6, 4e6]] * 2
    rng.shuffle(vectors)
    rows = [
        *enumerate(vectors, start=-20),
        (None, [9.0]),
        (1_000, [1.0, 1.0]),
        (1_000, [1.0, 1.0]),
    ]
    assert search(spark, rows, 2, 5, block_components=200) == brute_force_top_k(
        rows, 2, 5
    )


@pytest.mark.parametrize("ids", [[], [1], [0], [0, 1, 2]])
def test_handles_fewer_than_k_candidates(spark, ids):
    rows = [(vec_id, [1.0, vec_id / 2]) for vec_id in ids]
    assert search(spark, rows, 100, 10) == brute_force_top_k(rows, 100, 10)


def test_bounds_prune_most_candidates_before_exact_scoring(monkeypatch):
    vectors = np.random.default_rng(0).integers(-500, 500, (5_000, 64))
    batch = pa.record_batch({"id": np.arange(5_000), "vector": vectors.tolist()})
    block = pa.table(next(vector_search._quantize([batch])))
    read_counts = []
    inner_products = vector_search._inner_products
    monkeypatch.setattr(
        vector_search,
        "_inner_products",
        lambda rows, query: read_counts.append(len(rows))
        or inner_products(rows, query),
    )
    assert len(vector_search._search_block(block.slice(0, 20), block, 10)) == 200
    assert sum(read_counts) < 20 * 40
