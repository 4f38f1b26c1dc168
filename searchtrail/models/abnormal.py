"""Anomaly detection on search behaviour, to find shared logins and bots."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    covar_pop,
    greatest,
    hour,
    lit,
    log1p,
    sqrt,
    struct,
    to_date,
    zeroifnull,
)

from searchtrail.functions.times import floor_time
from searchtrail.sources.schemas import SEARCH_COLUMNS
from searchtrail.sources.scratch import materialize

SIGNALS = (
    "searches",
    "active_days",
    "active_hours",
    "busiest_day_hours",
    "busiest_hour",
    "busiest_minute",
)
# If the six log-scaled signals were jointly normal, one account in a thousand would exceed the first
# threshold, and one in a million would exceed the second.
TYPICAL_DISTANCE = 4.74
ABNORMAL_DISTANCE = 6.19

_REFITS = 2
# Counts are integers, so a difference of about 0.1 on the log scale is noise.
_NOISE_VARIANCE = 0.01


def compute_account_signals(events: DataFrame) -> DataFrame:
    """Compute each user's search volume, active days and hours, and peak rates from deduplicated events."""
    return (
        events.select(*SEARCH_COLUMNS)
        .distinct()
        .groupBy("userid", floor_time("createdat", 1).alias("minute"))
        .agg(count("*").alias("searches"))
        # At most one row per user per minute bounds skew, and one more shuffle covers all remaining aggregations.
        .repartition("userid")
        .groupBy("userid", to_date("minute").alias("day"), hour("minute"))
        .agg(
            F.sum("searches").alias("searches"),
            F.max("searches").alias("busiest_minute"),
        )
        .groupBy("userid", "day")
        .agg(
            F.sum("searches").alias("searches"),
            count("*").alias("hours"),
            F.max("searches").alias("busiest_hour"),
            F.max("busiest_minute").alias("busiest_minute"),
        )
        .groupBy("userid")
        .agg(
            F.sum("searches").alias("searches"),
            count("*").alias("active_days"),
            F.sum("hours").alias("active_hours"),
            F.max("hours").alias("busiest_day_hours"),
            F.max("busiest_hour").alias("busiest_hour"),
            F.max("busiest_minute").alias("busiest_minute"),
        )
    )


def score_accounts(events: DataFrame, user_map: DataFrame) -> DataFrame:
    """Score each active user by their Mahalanobis distance from typical behaviour.

    The distance accounts for correlation between signals, so a heavy but normal user scores low, while
    round-the-clock activity or bursts out of proportion to the user's volume score high. The model is refitted
    without outliers, which would otherwise inflate the covariance and mask anomalies. `main_signal` is the
    signal with the highest z-score. The latest known plan is included for follow-up.
    """
    accounts = materialize(compute_account_signals(events))
    log_signals = [log1p(name) for name in SIGNALS]
    distance = lit(0.0)
    for _ in range(1 + _REFITS):
        mean, covariance = _mean_and_covariance(
            accounts.filter(distance <= TYPICAL_DISTANCE), log_signals
        )
        centred = [value - float(centre) for value, centre in zip(log_signals, mean)]
        distance = _mahalanobis(centred, covariance)

    z_scores = [
        struct((value / float(stddev)).alias("excess"), lit(name).alias("name"))
        for name, value, stddev in zip(SIGNALS, centred, np.sqrt(np.diag(covariance)))
    ]
    latest_plan = F.max(struct("snapshot_month", "subscription_type"))[
        "subscription_type"
    ]
    plans = user_map.groupBy("userid").agg(latest_plan.alias("subscription_type"))
    return accounts.join(plans, "userid", "left").withColumns(
        {
            "score": distance,
            "abnormal": distance > ABNORMAL_DISTANCE,
            "main_signal": greatest(*z_scores)["name"],
        }
    )


def _mean_and_covariance(
    df: DataFrame, features: list[Column]
) -> tuple[np.ndarray, np.ndarray]:
    pairs = list(combinations_with_replacement(range(len(features)), 2))
    means = array(*(zeroifnull(avg(feature)) for feature in features))
    covariances = array(
        *(zeroifnull(covar_pop(features[i], features[j])) for i, j in pairs)
    )
    mean, entries = df.agg(means, covariances).first()
    covariance = np.zeros((len(features), len(features)))
    for (i, j), entry in zip(pairs, entries):
        covariance[i, j] = covariance[j, i] = entry
    return np.array(mean), covariance + _NOISE_VARIANCE * np.eye(len(features))


def _mahalanobis(centred: list[Column], covariance: np.ndarray) -> Column:
    whitening = np.linalg.inv(np.linalg.cholesky(covariance))
    whitened = [
        sum(value * weight for value, weight in zip(centred, row) if weight)
        for row in np.tril(whitening).tolist()
    ]
    return sqrt(sum(F.pow(component, 2) for component in whitened))
