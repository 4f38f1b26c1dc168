"""User-level models: churn prediction and top-plan propensity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_or,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    exp,
    isnull,
    lag,
    last_day,
    lead,
    lit,
    log1p,
    sqrt,
    struct,
    to_date,
    when,
    zeroifnull,
)

from searchtrail.analytics.audience import VALID_AGE_RANGE
from searchtrail.functions.times import day_bit, is_weekend, shift_month
from searchtrail.labels import USER_MONTH, with_report_month
from searchtrail.sources.scratch import materialize

TOP_PLAN = "Ultra"


def with_probability(
    training: DataFrame, to_score: DataFrame, features: Sequence[Column], label: str
) -> DataFrame:
    """Fit a logistic regression on a boolean label and add the predicted `probability` to `to_score`.

    If the training data is empty or has only one class, every row gets the smoothed base rate.
    """
    training_count, positive_count = training.agg(count("*"), count_if(label)).first()
    if positive_count in (0, training_count):
        return to_score.withColumn(
            "probability", lit((positive_count + 1) / (training_count + 2))
        )
    inputs = [zeroifnull(feature.cast("double")) for feature in features]
    labelled = training.select(
        array_to_vector(array(*inputs)), col(label).cast("double")
    ).toDF("features", "label")
    model = LogisticRegression(regParam=0.02, maxIter=30, tol=1e-4).fit(labelled)
    # Scoring with a column expression uses codegen and avoids sending the model to the executors.
    margin = sum(
        (value * float(weight) for value, weight in zip(inputs, model.coefficients)),
        lit(model.intercept),
    )
    return to_score.withColumn("probability", 1 / (1 + exp(-margin)))


def _monthly_activity(events: DataFrame) -> DataFrame:
    days_to_month_end = datediff(last_day("createdat"), to_date("createdat"))
    return (
        with_report_month(events)
        .groupBy(*USER_MONTH)
        .agg(
            count("*").alias("searches"),
            bit_count(bit_or(day_bit("createdat"))).alias("active_days"),
            count_if(is_weekend("createdat")).alias("weekend_searches"),
            count_if(days_to_month_end < 10).alias("closing_searches"),
            F.min(days_to_month_end).alias("silent_days"),
        )
    )


def _monthly_plans(user_map: DataFrame) -> DataFrame:
    valid_age = when(col("age").between(*VALID_AGE_RANGE), col("age"))
    return (
        user_map.dropna(subset="userid")
        .groupBy(col("snapshot_month").alias("report_month"), "userid")
        .agg(
            bool_or(col("subscription_type").eqNullSafe(TOP_PLAN)).alias("top_plan"),
            F.min(valid_age).alias("age"),
        )
    )


def predict_churn(events: DataFrame, user_map: DataFrame, month: str) -> DataFrame:
    """Predict the probability that each user active in `month` (yyyy-MM) makes no searches the next month.

    Every earlier user-month is a training example, with point-in-time features as of the end of that month.
    `churned` is the actual outcome, for evaluation; no data after `month` leaks into the model.
    """
    user_window = Window.partitionBy("userid").orderBy("report_month")
    was_active_last_month = lag("report_month").over(user_window) == shift_month(
        "report_month", -1
    )
    user_months = materialize(
        _monthly_activity(events)
        .join(_monthly_plans(user_map), list(USER_MONTH), "left")
        .withColumns(
            {
                "days_before": when(
                    was_active_last_month, lag("active_days").over(user_window)
                ),
                "churned": ~lead("report_month")
                .over(user_window)
                .eqNullSafe(shift_month("report_month", 1)),
            }
        )
    )
    count_columns = ("searches", "active_days", "closing_searches", "days_before")
    features = [*map(log1p, count_columns), sqrt("silent_days"), col("top_plan")]
    training = user_months.filter(col("report_month") < month)
    to_score = user_months.filter(col("report_month") == month)
    predictions = with_probability(training, to_score, features, "churned")
    return predictions.select(
        "userid", col("probability").alias("churn_probability"), "churned"
    )


def predict_plan_propensity(user_map: DataFrame, events: DataFrame) -> DataFrame:
    """Predict the probability of starting on the top plan for users who joined after the first snapshot.

    The model is trained on users in the first snapshot. `top_plan` is the actual outcome, for evaluation.
    """
    first_snapshots = (
        _monthly_plans(user_map)
        .groupBy("userid")
        .agg(F.min(struct("report_month", "top_plan", "age")).alias("first"))
        .select("userid", "first.*")
    )
    activity = (
        _monthly_activity(events)
        .groupBy("userid")
        .agg(
            avg("searches").alias("searches"),
            avg("active_days").alias("active_days"),
            (F.sum("weekend_searches") / F.sum("searches")).alias("weekend_share"),
        )
    )
    is_established = (
        col("report_month")
        == user_map.dropna(subset="userid").agg(F.min("snapshot_month")).scalar()
    )
    users = materialize(
        first_snapshots.join(activity, "userid", "left").withColumn(
            "established", is_established
        )
    )
    features = [
        col("age"),
        isnull("age"),
        log1p("searches"),
        log1p("active_days"),
        col("weekend_share"),
    ]
    predictions = with_probability(
        users.filter("established"),
        users.filter("not established"),
        features,
        "top_plan",
    )
    return predictions.select(
        "userid", col("probability").alias("propensity"), "top_plan"
    )
