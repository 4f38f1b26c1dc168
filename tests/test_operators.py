"""Compare generic operators with reference implementations, using low limits to exercise every distributed path."""

import math
import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    least,
    lit,
    sort_array,
    struct,
)

from searchtrail.operators import cooccurrence
from searchtrail.operators.admission import resolve_claims_in_order
from searchtrail.operators.components import connected_components
from searchtrail.operators.edits import (
    find_nearest_by_edit_distance,
    build_one_edit_edges,
)
from searchtrail.operators.lookup import SALT_COLUMN, HotKeys, lookup
from searchtrail.operators.ordered import (
    max_before,
    min_before,
    sum_before,
    with_running_aggregates,
    with_slices,
)
from searchtrail.operators.quantiles import exact_quantiles
from searchtrail.operators.ranking import top_k
from searchtrail.operators.scoring import find_top_k_items
from searchtrail.operators.similar_sets import find_similar_sets
from searchtrail.operators.walks import propagate_labels
from searchtrail.session import create_local_dataframe, settings
from searchtrail.sources.scratch import with_dense_ids
from tests.brute_force import find_connected_components
from tests.support import (
    assert_same_rows,
    with_read_counter,
    get_query_plan,
    collect_sorted_rows,
)


@pytest.fixture
def draw():
    return random.Random(7)


@pytest.fixture
def skewed(spark):
    """Return 30,000 skewed rows: a third have key 0 and some have a null key."""
    return spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, nullif(id % 500, 1)) as key",
        "id * 7919 % 30000 as place",
        "nullif(id % 11, 3) as value",
    )


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        previous_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(
                    previous_row[j] + (char_a != char_b),
                    previous_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def random_words(rng, count: int, max_length: int) -> list[str]:
    return sorted(
        {
            "".join(rng.choices("ab🌙 ", k=rng.randint(1, max_length)))
            for _ in range(count)
        }
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, without_broadcast, skewed, how):
    dimension = create_local_dataframe(
        spark,
        [(0, "a"), (0, "b"), (2, "c"), (None, "d"), (999, "e")],
        "key int, label string",
    )
    assert_same_rows(
        lookup(skewed, dimension, ["key"], how).collect(),
        skewed.join(dimension, "key", how).collect(),
    )


def test_salting_splits_only_hot_key(skewed):
    salt_counts = (
        HotKeys(skewed, ["key"])
        .spread(skewed)
        .groupBy("key", SALT_COLUMN)
        .count()
        .collect()
    )
    assert max(row["count"] for row in salt_counts) < 3_000
    assert {row["key"] for row in salt_counts if row[SALT_COLUMN]} == {0}


def test_salting_distributes_duplicate_rows(spark):
    duplicates = spark.range(4_000, numPartitions=40).select(
        least("id", lit(0)).alias("key")
    )
    assert (
        HotKeys(duplicates, ["key"])
        .spread(duplicates)
        .groupBy(SALT_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 1_000
    )


@pytest.mark.parametrize(
    "keys, descending", [(["key"], False), (["key"], True), ([], False)]
)
def test_running_aggregates_match_plain_window(skewed, keys, descending):
    value = col("value")
    aggregates = {
        "total": sum_before(value),
        "last": max_before(struct("place", value)),
        "least": min_before(value),
    }
    actual = with_running_aggregates(
        with_slices(skewed, keys, ["place"]),
        keys,
        ["place"],
        descending=descending,
        **aggregates,
    )
    order = desc("place") if descending else "place"
    window = (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = skewed.withColumns(
        {
            name: spec.aggregate(spec.value).over(window)
            for name, spec in aggregates.items()
        }
    )
    assert_same_rows(actual.collect(), expected.fillna({"total": 0}).collect())


def test_hot_key_slice_size_is_bounded(skewed):
    sliced_df = with_slices(skewed, ["key"], ["place"]).drop("place", "value")
    assert (
        sliced_df.groupBy(*sliced_df.columns).count().agg(F.max("count")).first()[0]
        < 2_500
    )


def test_running_total_avoids_join_without_hot_keys(skewed):
    sliced_df = with_slices(skewed.filter("key > 0"), ["key"], ["place"])
    assert "Join" not in get_query_plan(
        with_running_aggregates(
            sliced_df, ["key"], ["place"], total=sum_before(col("value"))
        )
    )


def test_top_k_limits_rows_before_shuffle(skewed):
    assert "row_number(), 3, Partial" in get_query_plan(
        top_k(skewed, ["key"], ["place"], 3)
    )


def test_dense_ids_follow_row_order(spark):
    indexed_df = with_dense_ids(
        spark.range(0, 60, numPartitions=6).filter("id not between 10 and 31"), "number"
    )
    assert [dense_id for _, dense_id in collect_sorted_rows(indexed_df)] == list(
        range(38)
    )


def test_exact_quantiles(spark, draw):
    groups = {
        "spread": [draw.randint(-(10**12), 10**12) for _ in range(301)],
        "crowded": [10**9 + draw.randrange(40) for _ in range(400)],
        "single": [0],
    }
    df = create_local_dataframe(
        spark,
        [(key, value) for key in groups for value in groups[key]],
        "key string, value long",
    )
    percentiles = (1, 50, 99, 100)
    expected = [
        (key, percentile, sorted(values)[math.ceil(len(values) * percentile / 100) - 1])
        for key, values in groups.items()
        for percentile in percentiles
    ]
    assert_same_rows(
        exact_quantiles(df, ["key"], "value", percentiles).collect(), expected
    )


def test_connected_components_of_chain_star_and_random_graph(spark, draw):
    edges = [
        *pairwise(range(600)),
        *((-1, leaf) for leaf in range(1_000, 1_300)),
        (5_000, 5_000),
    ]
    edges += [
        (draw.randrange(2_000, 2_300), draw.randrange(2_000, 2_300)) for _ in range(170)
    ]
    labels = connected_components(
        create_local_dataframe(spark, edges, "a long, b long"), block_links=20
    )
    components = (
        labels.groupBy("component").agg(sort_array(collect_list("node"))).collect()
    )
    nodes = sorted({node for edge in edges for node in edge})
    assert sorted(members for _, members in components) == sorted(
        find_connected_components(nodes, edges)
    )


def test_claim_resolution_across_blocks_matches_sequential_processing(spark, draw):
    requests = [(f"chain{step // 2}", f"chain{(step + 1) // 2}") for step in range(200)]
    for _ in range(300):
        name = "wanted" if draw.random() < 1 / 3 else f"n{draw.randrange(150)}"
        requests.insert(
            draw.randrange(len(requests)), (f"e{draw.randrange(150)}", name)
        )
    claims = [(seq, *request) for seq, request in enumerate(requests)]
    expected = []
    for seq, email, name in claims:
        if all(
            email != accepted_email and name != accepted_name
            for _, accepted_email, accepted_name in expected
        ):
            expected.append((seq, email, name))
    claims_df = create_local_dataframe(
        spark, claims, "seq long, email string, name string"
    )
    assert (
        collect_sorted_rows(
            resolve_claims_in_order(claims_df, "seq", ["email", "name"], block_rows=100)
        )
        == expected
    )


def test_claim_resolution_handles_long_conflict_chain_and_hot_key(spark):
    claims = spark.range(60_000).selectExpr(
        "id as seq",
        "if(id < 40000, id div 2, id) as email",
        "if(id < 40000, (id + 1) div 2, -1) as name",
    )
    assert collect_sorted_rows(
        resolve_claims_in_order(claims, "seq", ["email", "name"]), "seq"
    ) == list(zip(range(0, 40_001, 2)))


@pytest.mark.parametrize("max_edits", [1, 2])
def test_nearest_by_edit_distance_matches_brute_force(spark, draw, max_edits):
    words = random_words(draw, 400, 10)
    titles = random_words(draw, 40, 10)
    nearest = {
        word: min((edit_distance(word, title), title) for title in titles)
        for word in words
    }
    queries_df = create_local_dataframe(spark, list(zip(words)), "word string")
    titles_df = create_local_dataframe(spark, list(zip(titles)), "title string")
    assert collect_sorted_rows(
        find_nearest_by_edit_distance(queries_df, "word", titles_df, "title", max_edits)
    ) == [
        (word, title, distance)
        for word, (distance, title) in nearest.items()
        if distance <= max_edits
    ]


def test_one_edit_edges_are_valid_and_preserve_connectivity(spark, draw):
    words = dict(enumerate(random_words(draw, 300, 7)))
    edges = collect_sorted_rows(
        build_one_edit_edges(
            create_local_dataframe(
                spark, list(words.items()), "node long, word string"
            ),
            "node",
            "word",
        )
    )
    neighbours = {
        (a, b)
        for a, b in combinations(words, 2)
        if edit_distance(words[a], words[b]) == 1
    }
    assert {tuple(sorted(edge)) for edge in edges} <= neighbours
    assert sorted(find_connected_components(words, edges)) == sorted(
        find_connected_components(words, neighbours)
    )


def test_cooccurrence_counts_across_multiple_chunks(spark, draw, monkeypatch):
    monkeypatch.setattr(cooccurrence, "_CHUNK_MEMBERSHIPS", 10)
    monkeypatch.setattr(cooccurrence, "_BUFFERED_ENTRIES", 10)
    sets = [sorted(draw.sample(range(40), draw.randrange(8))) for _ in range(150)] + [
        list(range(40))
    ]
    counts = Counter(pair for items in sets for pair in combinations(items, 2))
    actual = cooccurrence.count_cooccurrences(
        create_local_dataframe(spark, list(zip(sets)), "items array<long>").repartition(
            5
        ),
        3,
    )
    assert collect_sorted_rows(actual) == sorted(
        (*pair, count) for pair, count in counts.items() if count >= 3
    )


def test_similar_sets_finds_neighbours_for_every_duplicate_set(spark, draw):
    sets = [
        (owner, [1, 2, 3] if owner < 700 else draw.sample(range(10, 10**6), 4))
        for owner in range(2_000)
    ]
    matches = find_similar_sets(
        create_local_dataframe(spark, sets, "owner int, items array<long>"),
        "owner",
        0.25,
        5,
    ).collect()
    assert Counter(row.owner for row in matches) == dict.fromkeys(range(700), 5)
    assert all(row.jaccard == 1 and row.neighbour != row.owner for row in matches)


def test_similar_sets_are_independent_of_partitioning(spark, draw):
    sets = create_local_dataframe(
        spark,
        [(n, draw.sample(range(60), 4)) for n in range(3_000)],
        "owner int, items array<long>",
    )
    results = []
    for num_partitions in (2, 5):
        with settings(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
            results.append(
                collect_sorted_rows(
                    find_similar_sets(
                        sets.repartition(num_partitions),
                        "owner",
                        0.25,
                        5,
                        2,
                        bucket_sets=8,
                    )
                )
            )
    assert results[0] and results[0] == results[1]


def test_top_k_items_across_multiple_blocks(spark):
    vectors = np.random.default_rng(0).normal(size=(30, 4))
    items = create_local_dataframe(
        spark, list(enumerate(vectors.tolist())), "id int, vector array<double>"
    )
    top_items = find_top_k_items(
        items.withColumn("excluded", array("id", lit(0))), items, k=3, block_rows=8
    )
    expected = [
        (query, position, item)
        for query, scores in enumerate(vectors @ vectors.T)
        for position, item in enumerate(
            [i for i in np.argsort(-scores) if i not in (query, 0)][:3], start=1
        )
    ]
    assert collect_sorted_rows(top_items, "id", "position", "item") == expected


def test_label_propagation_uses_edge_weights_and_never_relabels(spark):
    chain_length = 6
    edges = [
        (1, 3, 1),
        (2, 3, 1),
        (1, 4, 1),
        (2, 4, 5),
        (4, 1, 99),
        (3, 5, 1),
        (4, 5, 1),
        (3, 6, 1),
        (4, 6, 2),
    ]
    edges += [
        (6, 5, 99),
        (-1, -2, 1),
        *((node, node + 1, 1) for node in range(6, 6 + chain_length)),
    ]
    edges_df = create_local_dataframe(
        spark, edges, "source long, target long, weight long"
    )
    seeds = create_local_dataframe(
        spark, [(1, "a"), (2, "b")], "node long, label string"
    )
    assert collect_sorted_rows(propagate_labels(edges_df, seeds)) == [
        *((1, "a", 0), (2, "b", 0), (3, "a", 1), (4, "b", 1), (5, "a", 2)),
        *((6 + hops, "b", 2 + hops) for hops in range(chain_length + 1)),
    ]


def test_label_propagation_avoids_redundant_edge_scans(spark, without_broadcast):
    edges_df, rows_read = with_read_counter(
        create_local_dataframe(
            spark, [(1, 2, 1), (2, 1, 1)], "source long, target long, weight long"
        )
    )
    seeds = create_local_dataframe(spark, [(1, "a")], "node long, label string")
    assert collect_sorted_rows(propagate_labels(edges_df, seeds)) == [
        (1, "a", 0),
        (2, "a", 1),
    ]
    # One scan to detect high-degree nodes and one for the join.
    assert rows_read.value == 2 * 2
