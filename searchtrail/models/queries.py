"""Queries that fit the models on the tables in a data directory. December 2024 is held out for evaluation."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from searchtrail.models import abnormal, categories, forecast, titles, users
from searchtrail.sources.scratch import scratch_folder
from searchtrail.sources.tables import read_table, read_tables
from searchtrail.sources.versioned import VersionedTable

LAST_TRAINING_MONTH = "2024-11"
HOLDOUT_MONTH = "2024-12"
HOLDOUT_START = datetime(2024, 12, 1)
FORECAST_START = date(2024, 12, 18)


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the December churn probability of each user active in November."""
    return users.predict_churn(
        *read_tables(spark, data_dir, "search_log", "user_map"), LAST_TRAINING_MONTH
    )


def plan_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each new user's probability of subscribing to the top plan."""
    return users.predict_plan_propensity(
        *read_tables(spark, data_dir, "user_map", "search_log")
    )


def recommend_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten titles per user, excluding those they searched for before December."""
    return titles.recommend(
        *read_tables(spark, data_dir, "search_log", "keyword_map"), before=HOLDOUT_START
    )


def related_title_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and store title embeddings, then return each title's five nearest neighbours."""
    table = titles.title_vector_table(spark, scratch_folder(spark, "title_vectors"))
    table.replace(
        titles.learn_title_vectors(
            *read_tables(spark, data_dir, "search_log", "keyword_map")
        )
    )
    return titles.find_nearest_titles(table.read())


def keyword_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category from the text of each keyword that was unmapped before December."""
    return categories.predict_categories(
        *read_tables(spark, data_dir, "keyword_map", "search_log"), HOLDOUT_MONTH
    )


def user_taste_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to one of eight segments, and store the segment sizes and mean category shares."""
    segments = categories.cluster_users_by_category(
        *read_tables(spark, data_dir, "search_log", "keyword_map")
    )
    VersionedTable(
        spark, scratch_folder(spark, "segments"), categories.SEGMENT_PROFILES_SCHEMA
    ).replace(segments.profiles)
    return segments.members


def search_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual search counts per type for the last two weeks of December."""
    return forecast.forecast_volume(
        read_table(spark, data_dir, "search_log"), FORECAST_START
    )


def abnormal_account_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's anomaly score and its most elevated signal."""
    return abnormal.score_accounts(
        *read_tables(spark, data_dir, "search_log", "user_map")
    )
