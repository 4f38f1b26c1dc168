"""Entry points that run each analytical report on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchtrail.analytics import (
    activity,
    audience,
    audits,
    delivery,
    keywords,
    paths,
    responses,
    sketches,
    titles,
    traffic,
)
from searchtrail.sources.scratch import scratch_folder
from searchtrail.sources.tables import read_lookup_tables, read_table, read_tables


def user_search_habits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one wide row per user and month, with searches by type, time of day and weekend."""
    return activity.compute_search_habits(read_table(spark, data_dir, "search_log"))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, 7-day and 30-day active users for every day."""
    return activity.count_rolling_active_users(
        read_table(spark, data_dir, "search_log")
    )


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for cohorts grouped by the week of their first search."""
    return activity.build_retention_cohorts(read_table(spark, data_dir, "search_log"))


def user_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and lapsed users per week."""
    return activity.user_lifecycle(read_table(spark, data_dir, "search_log"))


def activity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's longest streak of active days and longest inactivity gap."""
    return activity.activity_streaks(read_table(spark, data_dir, "search_log"))


def search_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all users by search count, with their cumulative traffic share."""
    return activity.compute_search_concentration(
        read_table(spark, data_dir, "search_log")
    )


def local_time_habits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches and users per region, day of week and hour in local time."""
    return activity.local_time_habits(
        *read_tables(spark, data_dir, "search_log", "user_map", "region_map")
    )


def audience_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly searches and users by region, plan and category, with all subtotals."""
    return audience.audience_cube(
        read_table(spark, data_dir, "search_log"), read_lookup_tables(spark, data_dir)
    )


def category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute category share and lift for each age band and gender."""
    return audience.compute_category_affinity(
        *read_tables(spark, data_dir, "search_log", "keyword_map", "user_map")
    )


def taste_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each user's most searched category month over month."""
    return audience.compare_monthly_top_categories(
        *read_tables(spark, data_dir, "search_log", "keyword_map")
    )


def plan_change_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare search volume before and after a plan change."""
    return audience.compute_plan_change_activity(
        *read_tables(spark, data_dir, "user_map", "search_log")
    )


def category_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate historical category counts using the latest keyword map."""
    return audience.compute_category_restatement(
        *read_tables(spark, data_dir, "search_log", "keyword_map")
    )


def top_keywords_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 keywords by distinct users for each month and region."""
    return keywords.rank_keywords_by_region(
        *read_tables(spark, data_dir, "search_log", "user_map", "region_map")
    )


def trending_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top 20 keywords by week-over-week gain in distinct users."""
    return keywords.trending(read_table(spark, data_dir, "search_log"))


def keyword_autocomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 autocomplete suggestions for each prefix."""
    return keywords.build_autocomplete(read_table(spark, data_dir, "search_log"))


def unmapped_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each month's keywords that have no category in the keyword map."""
    return keywords.find_unmapped_keywords(
        *read_tables(spark, data_dir, "search_log", "keyword_map")
    )


def keyword_spelling_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match misspelt keywords to the nearest known title by edit distance."""
    return keywords.match_misspellings(
        *read_tables(spark, data_dir, "search_log", "keyword_map")
    )


def keyword_spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster spelling variants, using the most searched as the canonical form."""
    return keywords.cluster_spellings(read_table(spark, data_dir, "search_log"))


def next_search_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transition counts and probabilities from each keyword to the next."""
    return paths.transitions(read_table(spark, data_dir, "search_log"))


def keyword_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each keyword's PageRank over the search transition graph."""
    return paths.compute_keyword_pagerank(read_table(spark, data_dir, "search_log"))


def category_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest categories for unmapped keywords by propagating labels from adjacent searches."""
    return paths.propagate_categories(
        *read_tables(spark, data_dir, "search_log", "keyword_map")
    )


def co_searched_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's 10 most similar titles by audience overlap."""
    return titles.find_co_searched_titles(
        *read_tables(spark, data_dir, "search_log", "keyword_map")
    )


def frequent_title_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs and triples of titles that are frequently searched for on the same day."""
    return titles.find_frequent_itemsets(
        *read_tables(spark, data_dir, "search_log", "keyword_map")
    )


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to 5 approximate nearest neighbours for each user."""
    return titles.find_similar_users(
        *read_tables(spark, data_dir, "search_log", "keyword_map")
    )


def zero_result_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the queries that return no results."""
    return responses.zero_result_queries(
        read_table(spark, data_dir, "search_responses")
    )


def failed_search_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful searches made right after a zero-result search."""
    return responses.find_search_recoveries(
        read_table(spark, data_dir, "search_responses")
    )


def content_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each content item's impressions and rank in search results."""
    return responses.content_exposure(read_table(spark, data_dir, "search_responses"))


def ingest_lag_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the event table's ingest lag per day."""
    return traffic.summarize_daily_ingest_lag(read_table(spark, data_dir, "search_log"))


def export_schedule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the searches that each nightly export includes and misses."""
    return traffic.audit_export_schedule(read_table(spark, data_dir, "search_log"))


def search_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily traffic per search type, with spikes and drops flagged."""
    return traffic.detect_volume_anomalies(read_table(spark, data_dir, "search_log"))


def search_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose search rate suggests automated traffic."""
    return traffic.search_bursts(read_table(spark, data_dir, "search_log"))


def ingest_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ingestion gaps longer than an hour during which users were searching."""
    return delivery.detect_ingest_outages(read_table(spark, data_dir, "search_log"))


def resend_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate deliveries per event date, with the maximum resend delay."""
    return delivery.audit_resends(read_table(spark, data_dir, "search_log"))


def fast_clock_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users whose clock skew puts event time ahead of ingestion time."""
    return delivery.find_fast_clock_users(read_table(spark, data_dir, "search_log"))


def undelivered_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid, timestamped history documents missing from the event table."""
    return delivery.find_undelivered_documents(
        *read_tables(spark, data_dir, "search_history", "search_log")
    )


def dimension_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null, duplicate and conflicting keys in the three lookup tables."""
    return audits.audit_map_keys(read_lookup_tables(spark, data_dir))


def report_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users dropped from the monthly report, with the reason for each."""
    return audits.find_dropped_users(
        *read_tables(spark, data_dir, "lake_rows", "user_map", "region_map")
    )


def report_keyword_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users whose reported top search is not their most searched keyword."""
    return audits.find_top_search_mismatches(
        read_table(spark, data_dir, "lake_rows"), read_lookup_tables(spark, data_dir)
    )


def approx_heavy_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each month's heavy-hitter keywords using a fixed-size sketch."""
    return sketches.find_heavy_hitters(read_table(spark, data_dir, "search_log"))


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ingest lag quantiles per month and search type."""
    return sketches.estimate_lag_quantiles(read_table(spark, data_dir, "search_log"))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of users shared by each pair of categories."""
    return sketches.estimate_audience_overlap(
        *read_tables(spark, data_dir, "search_log", "keyword_map")
    )


def approx_distinct_searchers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per day, week and month from stored daily sketches."""
    sketch_store = sketches.DailySearchers(spark, scratch_folder(spark, "searchers"))
    sketch_store.add(read_table(spark, data_dir, "search_log"))
    return sketch_store.estimates()
