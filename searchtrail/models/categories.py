"""Content category models: keyword classification and user segmentation by category share."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrays_zip,
    bool_or,
    col,
    collect_list,
    concat,
    from_json,
    inline,
    left,
    lit,
    regexp_extract_all,
    right,
    sort_array,
    struct,
    to_json,
    transform,
)
from pyspark.sql.types import ArrayType

from searchtrail.functions.text import fold
from searchtrail.labels import latest_categories, monthly_categories
from searchtrail.operators.lookup import lookup
from searchtrail.session import task_count
from searchtrail.sources.scratch import materialize, materialize_counted, with_dense_ids

NUM_TEXT_FEATURES = 1 << 13
NUM_SEGMENTS = 8

SEGMENT_PROFILES_SCHEMA = (
    "segment int, users bigint, category string, mean_share double"
)
_PREDICTIONS_SCHEMA = "keyword string, predicted_category string, confidence double, actual_category string"


def _extract_text_features(keyword: str) -> Column:
    """Return the normalized keyword's words plus their prefixes and suffixes, which are robust to most typos."""
    words = regexp_extract_all(fold(keyword), lit(r"[\p{L}\p{M}\p{N}]+|\S"), 0)
    prefixes = transform(words, lambda word: concat(left(word, lit(4)), lit("-")))
    suffixes = transform(words, lambda word: concat(lit("-"), right(word, lit(4))))
    return concat(words, prefixes, suffixes)


def predict_categories(
    keyword_map: DataFrame, events: DataFrame, holdout_month: str
) -> DataFrame:
    """Train a text classifier on snapshots before `holdout_month` and predict categories for all other keywords.

    `actual_category` comes from the holdout snapshot and is for evaluation only. The result is empty if
    there is no training data.
    """
    spark = events.sparkSession
    month = col("snapshot_month")
    mapped = keyword_map.withColumnRenamed("most_search", "keyword")
    training, training_count = materialize_counted(
        mapped.filter(month < holdout_month)
        .select("keyword", "category")
        .dropna()
        .distinct()
    )
    if not training_count:
        return spark.createDataFrame([], _PREDICTIONS_SCHEMA)

    stages = [
        StringIndexer(
            inputCol="category", outputCol="label", stringOrderType="alphabetAsc"
        ),
        HashingTF(
            inputCol="wording",
            outputCol="features",
            numFeatures=NUM_TEXT_FEATURES,
            binary=True,
        ),
        LogisticRegression(
            family="multinomial", regParam=1e-4, standardization=False, maxIter=15
        ),
    ]
    model = Pipeline(stages=stages).fit(
        training.withColumn("wording", _extract_text_features("keyword"))
    )
    label_decoder = IndexToString(
        inputCol="prediction",
        outputCol="predicted_category",
        labels=model.stages[0].labels,
    )

    unlabelled = (
        events.select("keyword", lit(False).alias("known"))
        .union(mapped.filter(month == holdout_month).select("keyword", lit(False)))
        .union(training.select("keyword", lit(True)))
        .dropna()
        .groupBy("keyword")
        .agg(bool_or("known").alias("known"))
        .filter(~col("known"))
        .repartition(task_count(spark), "keyword")
    )
    holdout_labels = monthly_categories(
        keyword_map.filter(month == holdout_month)
    ).select("keyword", col("category").alias("actual_category"))
    return (
        label_decoder.transform(
            model.transform(
                unlabelled.withColumn("wording", _extract_text_features("keyword"))
            )
        )
        .select(
            "keyword",
            "predicted_category",
            array_max(vector_to_array("probability")).alias("confidence"),
        )
        .join(holdout_labels, "keyword", "left")
    )


class Segments(NamedTuple):
    """Clustering output: `members` (userid, segment, searches) and `profiles` (size and mean category shares)."""

    members: DataFrame
    profiles: DataFrame


def cluster_users_by_category(
    events: DataFrame, keyword_map: DataFrame, num_segments: int = NUM_SEGMENTS
) -> Segments:
    """Cluster users with k-means on each category's share of their searches."""
    labels = materialize(latest_categories(keyword_map))
    categories = with_dense_ids(
        labels.select("category").distinct().orderBy("category"), "index"
    )
    indexed_labels = materialize(
        lookup(labels, categories, ["category"], "inner").drop("category")
    )
    users, user_count = materialize_counted(
        lookup(events.select("userid", "keyword"), indexed_labels, ["keyword"], "inner")
        .groupBy("userid", "index")
        .count()
        .groupBy("userid")
        .agg(
            F.sum("count").alias("searches"),
            sort_array(collect_list(struct("index", "count"))).alias("mix"),
        )
        .withColumn(
            "share", transform("mix.count", lambda count: count / col("searches"))
        )
        .select("userid", "searches", "mix.index", "share")
    )
    assignments = users.withColumn("segment", lit(0))
    if user_count:
        user_features = users.withColumn(
            "features", _sparse_vector(categories.count(), "index", "share")
        )
        kmeans = KMeans(
            k=num_segments, predictionCol="segment", maxIter=30, tol=1e-3, seed=0
        )
        assignments = kmeans.fit(user_features).transform(user_features)

    segment_sizes = assignments.groupBy("segment").agg(F.count("*").alias("users"))
    grouped_shares = assignments.select(
        "segment", inline(arrays_zip("index", "share"))
    ).groupBy("segment", "index")
    profiles = (
        grouped_shares.agg(F.sum("share").alias("total"))
        .join(segment_sizes, "segment")
        .join(categories, "index")
        .select(
            "segment",
            "users",
            "category",
            (col("total") / col("users")).alias("mean_share"),
        )
    )
    return Segments(assignments.select("userid", "segment", "searches"), profiles)


def _sparse_vector(size: int, indices: str, values: str) -> Column:
    """Build a sparse vector column through a JSON round trip, since Spark has no built-in function for it."""
    fields = {
        "type": lit(0),
        "size": lit(size),
        "indices": col(indices),
        "values": col(values),
    }
    vector = struct(*(value.alias(name) for name, value in fields.items()))
    return from_json(to_json(array(vector)), ArrayType(VectorUDT()))[0]
