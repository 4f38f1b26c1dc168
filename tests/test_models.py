"""Test the models for holdout data leakage and hot key skew. Accuracy is checked with the other queries."""

import pytest
from pyspark.sql.functions import expr

from searchtrail.models import categories, forecast, titles, users
from searchtrail.models.queries import (
    FORECAST_START,
    HOLDOUT_MONTH,
    HOLDOUT_START,
    LAST_TRAINING_MONTH,
)
from searchtrail.sources.tables import read_tables
from tests.support import data_dir, collect_sorted_rows


@pytest.fixture
def tables(spark):
    return read_tables(
        spark, data_dir("sf0.01"), "search_log", "user_map", "keyword_map"
    )


def assert_same_predictions(left, right, *columns: str) -> None:
    """Assert that predictions match, with a tolerance on the last (numeric) column to allow for summation order."""
    left, right = (
        {row[:-1]: row[-1] for row in collect_sorted_rows(result, *columns)}
        for result in (left, right)
    )
    assert left and left == pytest.approx(right, abs=1e-4)


def test_churn_ignores_holdout_month(tables):
    events, user_map, _ = tables
    training_inputs = events.filter("createdat < '2024-12-01'"), user_map.filter(
        "snapshot_month < '2024-12'"
    )
    results = [
        users.predict_churn(*inputs, LAST_TRAINING_MONTH)
        for inputs in ((events, user_map), training_inputs)
    ]
    assert_same_predictions(*results, "userid", "churn_probability")


def test_propensity_ignores_plans_of_scored_users(tables):
    events, user_map, _ = tables
    masked_plan = expr("if(snapshot_month = '2024-09', subscription_type, 'Ultra')")
    masked_df = user_map.withColumn("subscription_type", masked_plan)
    results = [
        users.predict_plan_propensity(plans, events) for plans in (user_map, masked_df)
    ]
    assert_same_predictions(*results, "userid", "propensity")


def test_recommendations_ignore_holdout_searches_and_row_order(tables):
    events, _, keyword_map = tables
    training_events = events.filter("createdat < '2024-12-01'").repartition(5)
    results = [
        titles.recommend(searches, keyword_map, HOLDOUT_START)
        for searches in (events, training_events)
    ]
    assert_same_predictions(*results, "userid", "title", "score")


def test_category_predictions_ignore_holdout_labels(tables):
    events, _, keyword_map = tables
    masked_df = keyword_map.withColumn(
        "category", expr("if(snapshot_month = '2024-12', 'Other', category)")
    )
    results = [
        categories.predict_categories(labels, events, HOLDOUT_MONTH)
        for labels in (keyword_map, masked_df)
    ]
    assert_same_predictions(*results, "keyword", "predicted_category", "confidence")


def test_forecast_ignores_events_in_forecast_horizon(tables):
    events = tables[0]
    training_events = events.filter("createdat < '2024-12-18'")
    results = [
        forecast.forecast_volume(searches, FORECAST_START)
        for searches in (events, training_events)
    ]
    assert_same_predictions(*results, "searchtype", "event_date", "forecast")


def test_salting_splits_hot_title_into_multiple_items(spark, without_broadcast):
    pairs = spark.range(9_000).selectExpr(
        "int(id div 3) as user", "int(if(id % 3 = 0, 0, id % 300)) as title"
    )
    items, salted_pairs = titles.salt_popular_titles(pairs, item_users=300)
    assert collect_sorted_rows(
        salted_pairs.join(items, "item"), "user", "title"
    ) == collect_sorted_rows(pairs)
    assert collect_sorted_rows(items.groupBy("title").count().filter("count > 1")) == [
        (0, 10)
    ]
    assert max(collect_sorted_rows(salted_pairs.groupBy("item").count(), "count")) < (
        360,
    )


def test_salted_title_is_still_top_recommendation(spark, monkeypatch):
    monkeypatch.setattr(titles, "ITEM_USERS", 300)
    searches = spark.range(1_200).selectExpr(
        "string(id) as userid",
        "timestamp_ntz '2024-10-01 00:00:00' as createdat",
        "explode(array(if(id < 20, null, 'hit'), concat('film ', id % 4))) as keyword",
    )
    keyword_map = searches.selectExpr(
        "keyword as most_search", "'2024-10' as snapshot_month", "'Drama' as category"
    )
    recommendations = titles.recommend(
        searches, keyword_map.distinct(), HOLDOUT_START, k=1
    ).filter("int(userid) < 20")
    assert collect_sorted_rows(recommendations, "title") == [("hit",)] * 20
