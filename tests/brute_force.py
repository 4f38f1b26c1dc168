"""Checks for queries with no SQL equivalent: brute-force reference implementations, error bounds and held-out accuracy.

Each check takes a query's result rows and a DuckDB connection over the same tables.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import combinations

import numpy as np
import pandas as pd
from duckdb import DuckDBPyConnection as Tables

from searchtrail.expected import load_expected_sql
from tests.support import assert_same_rows

_TITLE_SEARCHES_SQL = (
    "FROM search_log WHERE keyword IN (SELECT most_search FROM keyword_map)"
)
_BROWSER_WHITESPACE = (
    "\t-\r \u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000\ufeff"
)


def _fetch_rows(conn: Tables, sql: str) -> list[tuple]:
    return conn.sql(sql).fetchall()


def _group_by_key(pairs: Iterable[tuple]) -> dict[object, list]:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def find_connected_components(
    nodes: Iterable, edges: Iterable[tuple]
) -> Iterable[list]:
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for a, b in edges:
        parent[find_root(a)] = find_root(b)
    return _group_by_key((find_root(node), node) for node in parent).values()


def _area_under_curve(scores: list[float], labels: list[bool]) -> float:
    ranks = pd.Series(scores).rank()
    positives = sum(labels)
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def _check_classifier(
    rows: list[tuple],
    expected_labels: list[tuple],
    min_class_size: int,
    min_area: float,
) -> None:
    assert_same_rows([(userid, label) for userid, _, label in rows], expected_labels)
    scores = [row[1] for row in rows]
    labels = [row[2] for row in rows]
    assert all(0 <= score <= 1 for score in scores)
    if min(labels.count(True), labels.count(False)) >= min_class_size:
        assert _area_under_curve(scores, labels) >= min_area


def _check_ranked_lists(rows: list[tuple]) -> dict[object, list]:
    """Check for consecutive ranks from 1, descending scores and no duplicates; return the ranked items per key."""
    rankings = {}
    for key, entries in _group_by_key(
        (row[0], row[1:]) for row in sorted(rows)
    ).items():
        ranks, items, scores = map(list, zip(*entries))
        assert ranks == list(range(1, len(entries) + 1)) and len(set(items)) == len(
            items
        )
        assert scores == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )
        rankings[key] = items
    return rankings


def register_accounts(rows: list[tuple], conn: Tables) -> None:
    existing_accounts = _fetch_rows(conn, "SELECT email, username FROM accounts")
    emails = {email for email, _ in existing_accounts}
    usernames = {username for _, username in existing_accounts}
    email_part = f"[^@{_BROWSER_WHITESPACE}]+"
    expected = []
    for seq, email, password, username in _fetch_rows(
        conn, "SELECT seq, email, password, username FROM signups ORDER BY seq"
    ):
        if not (email and password and username):
            outcome = "missing_field"
        elif not re.fullmatch(rf"{email_part}@{email_part}\.{email_part}", email):
            outcome = "invalid_email"
        elif len(password.encode("utf-16-le")) < 12:
            outcome = "short_password"
        elif email in emails or username in usernames:
            outcome = "email_taken" if email in emails else "username_taken"
        else:
            outcome = "accepted"
            emails.add(email)
            usernames.add(username)
        expected.append((seq, email, username, outcome))
    assert_same_rows(rows, expected)


def linked_signups(rows: list[tuple], conn: Tables) -> None:
    signups = {
        seq: values
        for seq, *values in _fetch_rows(
            conn, "SELECT seq, email, username FROM signups"
        )
    }
    seqs_by_key = _group_by_key(
        (key, seq)
        for seq, values in signups.items()
        for key in enumerate(values)
        if key[1]
    )
    expected = []
    for group in find_connected_components(
        signups, ((seqs[0], seq) for seqs in seqs_by_key.values() for seq in seqs)
    ):
        distinct_counts = [
            len({signups[seq][field] for seq in group} - {None, ""}) for field in (0, 1)
        ]
        group_stats = (min(group), len(group), *distinct_counts)
        expected += [(seq, *group_stats) for seq in group]
    assert_same_rows(rows, expected)


def keyword_spelling_clusters(rows: list[tuple], conn: Tables) -> None:
    search_counts = dict(
        _fetch_rows(
            conn,
            f"SELECT keyword, count(*) FROM ({load_expected_sql('folded_searches')}) GROUP BY ALL",
        )
    )
    deletion_index = _group_by_key(
        ((word[:i], word[i + 1 :]), word)
        for word in search_counts
        for i in range(len(word))
    )
    edges = [(words[0], word) for words in deletion_index.values() for word in words]
    edges += [
        (words[0], prefix + suffix)
        for (prefix, suffix), words in deletion_index.items()
        if prefix + suffix in search_counts
    ]
    expected = []
    for cluster in find_connected_components(search_counts, edges):
        canonical = min(cluster, key=lambda word: (-search_counts[word], word))
        total = sum(map(search_counts.get, cluster))
        expected += [
            (word, search_counts[word], canonical, len(cluster), total)
            for word in cluster
        ]
    assert_same_rows(rows, expected)


def keyword_pagerank(rows: list[tuple], conn: Tables) -> None:
    transitions_sql = load_expected_sql("next_search_transitions")
    edges = _fetch_rows(
        conn, f"SELECT from_keyword, to_keyword, probability FROM ({transitions_sql})"
    )
    nodes = {keyword for edge in edges for keyword in edge[:2]}
    dangling_nodes = nodes - {source for source, _, _ in edges}
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(20):
        dangling_mass = sum(map(scores.get, dangling_nodes))
        contributions = {node: dangling_mass / len(nodes) for node in nodes}
        for source, target, probability in edges:
            contributions[target] += scores[source] * probability
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    assert_same_rows(rows, scores.items())


def category_propagation(rows: list[tuple], conn: Tables) -> None:
    transitions = _fetch_rows(
        conn,
        """SELECT lag(keyword) OVER w AS previous, keyword FROM search_log WHERE keyword IS NOT NULL
        WINDOW w AS (PARTITION BY userid ORDER BY createdat, keyword)
        QUALIFY previous <> keyword AND createdat <= lag(createdat) OVER w + INTERVAL 30 MINUTE""",
    )
    labels = {
        keyword: (category, 0)
        for keyword, category in _fetch_rows(
            conn, load_expected_sql("newest_categories")
        )
    }
    edges, distance = transitions + [transition[::-1] for transition in transitions], 0
    while votes_by_keyword := _group_by_key(
        (b, labels[a][0]) for a, b in edges if a in labels and b not in labels
    ):
        distance += 1
        labels |= {
            keyword: (max(sorted(set(votes)), key=votes.count), distance)
            for keyword, votes in votes_by_keyword.items()
        }
    keywords = _fetch_rows(
        conn, "SELECT DISTINCT keyword FROM search_log WHERE keyword IS NOT NULL"
    )
    assert_same_rows(
        rows, [(keyword, *labels.get(keyword, (None, None))) for (keyword,) in keywords]
    )


def approx_distinct_searchers(rows: list[tuple], conn: Tables) -> None:
    exact_counts = _fetch_rows(
        conn,
        """SELECT grain, date_trunc(grain, createdat)::DATE, count(DISTINCT userid)
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM search_log) GROUP BY ALL""",
    )
    for (*period, estimate), (*expected_period, user_count) in zip(
        sorted(rows), sorted(exact_counts), strict=True
    ):
        assert period == expected_period and abs(estimate - user_count) <= max(
            2, 0.05 * user_count
        )


def approx_heavy_keywords(rows: list[tuple], conn: Tables) -> None:
    exact_counts = _fetch_rows(
        conn,
        """SELECT strftime(createdat, '%Y-%m') AS m, keyword, count(*) AS n, sum(n) OVER (PARTITION BY m)
        FROM search_log WHERE keyword IS NOT NULL GROUP BY m, keyword""",
    )
    reported = {(month, keyword): counts for month, keyword, *counts in rows}
    assert len(reported) == len(rows) and reported.keys() <= {
        row[:2] for row in exact_counts
    }
    for month, keyword, search_count, total in exact_counts:
        if counts := reported.get((month, keyword)):
            assert (
                search_count >= 0.004 * total
                and abs(counts[0] - search_count) <= 0.001 * total
                and counts[1] == total
            )
        else:
            assert search_count < 0.005 * total


def approx_lag_quantiles(rows: list[tuple], conn: Tables) -> None:
    groups = _fetch_rows(
        conn,
        """SELECT strftime(cassandra_timestamp, '%Y-%m'), searchtype,
        list_sort(list(epoch_us(cassandra_timestamp) - epoch_us(createdat))) FROM search_log GROUP BY ALL""",
    )
    lags = {
        (month, searchtype): np.array(values) for month, searchtype, values in groups
    }
    assert_same_rows(
        [row[:3] for row in rows],
        [(*group, percentile) for group in lags for percentile in (50, 90, 95, 99)],
    )
    for month, searchtype, percentile, lag, search_count in rows:
        values = lags[month, searchtype]
        rank_errors = abs(
            np.flatnonzero(values == lag) + 1 - search_count * percentile / 100
        )
        assert (
            search_count == len(values)
            and rank_errors.min() <= 0.001 * search_count + 1
        )


def approx_audience_overlap(rows: list[tuple], conn: Tables) -> None:
    labelled_sql = (
        f"FROM ({load_expected_sql('labelled_searches')}) WHERE category IS NOT NULL"
    )
    audiences = _group_by_key(
        _fetch_rows(conn, f"SELECT DISTINCT category, userid {labelled_sql}")
    )
    assert_same_rows([row[:2] for row in rows], combinations(sorted(audiences), 2))
    for a, b, approx_union, approx_overlap in rows:
        union = len({*audiences[a], *audiences[b]})
        overlap = len({*audiences[a]} & {*audiences[b]})
        assert (
            max(abs(approx_union - union), abs(approx_overlap - overlap))
            <= max(2, 0.05 * union)
            and 0 <= approx_overlap <= approx_union
        )


def approx_similar_users(rows: list[tuple], conn: Tables) -> None:
    titles_by_user = _group_by_key(
        _fetch_rows(conn, f"SELECT DISTINCT userid, keyword {_TITLE_SEARCHES_SQL}")
    )
    titles_by_user = {
        userid: titles for userid, titles in titles_by_user.items() if len(titles) >= 3
    }
    users_by_title = _group_by_key(
        (title, userid) for userid, titles in titles_by_user.items() for title in titles
    )
    similar_pairs = set()
    for userid, titles in titles_by_user.items():
        for other_id, overlap in Counter(
            other_id for title in titles for other_id in users_by_title[title]
        ).items():
            if (
                other_id != userid
                and (
                    jaccard := overlap
                    / (len(titles) + len(titles_by_user[other_id]) - overlap)
                )
                >= 0.25
            ):
                similar_pairs.add((userid, other_id, jaccard))
    assert set(rows) <= similar_pairs and len(set(rows)) == len(rows)
    assert all(count <= 5 for count in Counter(row[0] for row in rows).values())
    assert len(rows) >= 0.8 * sum(
        min(5, count) for count in Counter(pair[0] for pair in similar_pairs).values()
    )


def churn_prediction(rows: list[tuple], conn: Tables) -> None:
    labels_sql = """SELECT userid, NOT bool_or(strftime(createdat, '%Y-%m') = '2024-12') FROM search_log
        GROUP BY userid HAVING bool_or(strftime(createdat, '%Y-%m') = '2024-11')"""
    _check_classifier(
        rows, _fetch_rows(conn, labels_sql), min_class_size=30, min_area=0.65
    )


def plan_propensity(rows: list[tuple], conn: Tables) -> None:
    labels_sql = """SELECT userid, bool_or(subscription_type IS NOT DISTINCT FROM 'Ultra') FROM (
        FROM user_map WHERE userid IS NOT NULL QUALIFY snapshot_month = min(snapshot_month) OVER (PARTITION BY userid)
        AND snapshot_month > min(snapshot_month) OVER ()) GROUP BY userid"""
    _check_classifier(
        rows, _fetch_rows(conn, labels_sql), min_class_size=20, min_area=0.6
    )


def recommend_titles(rows: list[tuple], conn: Tables) -> None:
    train_titles, test_titles = (
        _group_by_key(
            _fetch_rows(
                conn,
                f"SELECT DISTINCT userid, keyword {_TITLE_SEARCHES_SQL} AND createdat {operator} '2024-12-01'",
            )
        )
        for operator in ("<", ">=")
    )
    user_counts = Counter(title for titles in train_titles.values() for title in titles)
    popular_titles = sorted(user_counts, key=lambda title: (-user_counts[title], title))
    rankings = _check_ranked_lists(rows)
    num_evaluated = 0
    hits = 0
    baseline_hits = 0
    assert rankings.keys() <= train_titles.keys()
    for userid, titles in train_titles.items():
        seen_titles, recommendations = set(titles), rankings.get(userid, [])
        assert len(recommendations) == min(10, len(popular_titles) - len(seen_titles))
        assert all(
            title in user_counts and title not in seen_titles
            for title in recommendations
        )
        if (
            new_titles := {
                title for title in test_titles[userid] if title in user_counts
            }
            - seen_titles
        ):
            num_evaluated += 1
            hits += bool(new_titles.intersection(recommendations))
            baseline = [
                title
                for title in popular_titles[: len(seen_titles) + 10]
                if title not in seen_titles
            ][:10]
            baseline_hits += bool(new_titles.intersection(baseline))
    assert num_evaluated < 100 or hits > baseline_hits


def related_title_model(rows: list[tuple], conn: Tables) -> None:
    eligible_titles_sql = f"SELECT keyword {_TITLE_SEARCHES_SQL} GROUP BY keyword HAVING count(DISTINCT userid) >= 5"
    titles = {title for (title,) in _fetch_rows(conn, eligible_titles_sql)}
    rankings = _check_ranked_lists(rows)
    assert all(
        len(rankings.get(title, [])) == min(5, len(titles) - 1) for title in titles
    )
    assert all(
        a != b and {a, b} <= titles and abs(cosine) <= 1 for a, _, b, cosine in rows
    )
    categories = {
        title: category
        for title, category in _fetch_rows(conn, load_expected_sql("newest_categories"))
        if title in titles
    }
    if len(categories) >= 200:
        same_category_pairs = sum(
            math.comb(size, 2) for size in Counter(categories.values()).values()
        )
        random_match_rate = same_category_pairs / math.comb(len(categories), 2)
        category_matches = [
            categories[a] == categories[b]
            for a, _, b, _ in rows
            if a in categories and b in categories
        ]
        assert np.mean(category_matches) >= 1.3 * random_match_rate


def keyword_category_model(rows: list[tuple], conn: Tables) -> None:
    train_sql = (
        "SELECT most_search, category FROM keyword_map WHERE snapshot_month < '2024-12'"
    )
    train_labels = _group_by_key(
        pair for pair in _fetch_rows(conn, train_sql) if None not in pair
    )
    test_sql = "SELECT most_search, min(category) FROM keyword_map WHERE snapshot_month = '2024-12' GROUP BY 1"
    test_labels = dict(_fetch_rows(conn, test_sql))
    keywords = {
        keyword
        for (keyword,) in _fetch_rows(conn, "SELECT DISTINCT keyword FROM search_log")
    } | test_labels.keys()
    expected = [
        (keyword, test_labels.get(keyword))
        for keyword in keywords - {None, *train_labels}
    ]
    assert_same_rows([(row[0], row[3]) for row in rows], expected)

    categories = {label for labels in train_labels.values() for label in labels}
    assert all(
        predicted in categories and 0 <= confidence <= 1
        for _, predicted, confidence, _ in rows
    )
    predictions_by_keyword = _group_by_key(
        (keyword.strip(" ").encode().lower(), predicted)
        for keyword, predicted, _, _ in rows
    )
    assert all(
        len(set(predictions)) == 1 for predictions in predictions_by_keyword.values()
    )
    is_correct = [
        predicted == label for _, predicted, _, label in rows if label is not None
    ]
    assert len(is_correct) < 100 or np.mean(is_correct) >= 0.8


def user_taste_segments(rows: list[tuple], conn: Tables) -> None:
    latest_categories_sql = load_expected_sql("newest_categories")
    searches_df = conn.sql(
        f"SELECT userid, category FROM search_log JOIN ({latest_categories_sql}) USING (keyword)"
    ).df()
    assert_same_rows(
        [(userid, count) for userid, _, count in rows],
        Counter(searches_df["userid"]).items(),
    )
    assert all(0 <= segment <= 7 for _, segment, _ in rows)
    if len(rows) >= 100:
        category_shares = pd.crosstab(
            searches_df["userid"], searches_df["category"], normalize="index"
        )
        features = category_shares.loc[[row[0] for row in rows]].to_numpy()
        _, assignments = np.unique([row[1] for row in rows], return_inverse=True)
        centroids = [
            features[assignments == segment].mean(axis=0)
            for segment in range(assignments.max() + 1)
        ]
        sq_distances = np.array(
            [((features - centroid) ** 2).sum(axis=1) for centroid in centroids]
        )
        assigned_sq_distances = sq_distances[assignments, np.arange(len(assignments))]
        assert np.mean(assigned_sq_distances <= sq_distances.min(axis=0)) >= 0.9
        assert (
            assigned_sq_distances.sum()
            <= 0.7 * ((features - features.mean(axis=0)) ** 2).sum()
        )


def search_volume_forecast(rows: list[tuple], conn: Tables) -> None:
    expected = _fetch_rows(
        conn,
        """SELECT g.searchtype, d::DATE, count(*) FILTER (createdat::DATE = d),
            count(*) FILTER (createdat >= '2024-11-20' AND createdat < '2024-12-18') / 28
        FROM (SELECT d, unnest(['movie', 'tv', 'person']) AS searchtype
              FROM generate_series(DATE '2024-12-18', DATE '2024-12-31', INTERVAL 1 DAY) days(d)) g
        LEFT JOIN search_log USING (searchtype) GROUP BY g.searchtype, d""",
    )
    error = baseline_error = 0
    for (*key, forecast, actual), (*expected_key, search_count, baseline) in zip(
        sorted(rows), sorted(expected), strict=True
    ):
        assert (
            key == expected_key and actual == search_count and 0 <= forecast < math.inf
        )
        error += abs(forecast - actual)
        baseline_error += abs(baseline - actual)
    total = sum(row[3] for row in rows)
    assert total < 1_000 or error <= (1.25 if total < 10_000 else 0.8) * baseline_error


def abnormal_account_scores(rows: list[tuple], conn: Tables) -> None:
    """Evaluate the scores against independently identified anomalous accounts, since the model is unsupervised."""
    users = [
        userid
        for (userid,) in _fetch_rows(
            conn, "SELECT userid FROM search_log GROUP BY 1 ORDER BY count(*) DESC"
        )
    ]
    assert sorted(row[0] for row in rows) == sorted(users)
    scores = [row[-3] for row in rows]
    flags = [row[-2] for row in rows]
    assert all(0 <= score < math.inf for score in scores)
    if len(users) >= 100:
        known_anomalies = {
            users[0],
            *(row[0] for row in _fetch_rows(conn, load_expected_sql("search_bursts"))),
        }
        assert (
            _area_under_curve(scores, [row[0] in known_anomalies for row in rows])
            >= 0.95
        )
        assert 0 < np.mean(flags) <= 0.05
