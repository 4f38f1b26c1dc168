"""Recommendations and related titles from matrix factorization of user-title searches."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    transform,
    try_divide,
    zeroifnull,
)

from searchtrail.functions.times import time_literal
from searchtrail.labels import known_titles
from searchtrail.operators.cooccurrence import collect_item_sets
from searchtrail.operators.lookup import lookup
from searchtrail.operators.scoring import find_top_k_items
from searchtrail.session import task_count
from searchtrail.sources.scratch import checkpoint_root, with_dense_ids
from searchtrail.sources.versioned import VersionedTable

ALS_RANK = 12
# Target limit on users per ALS item. This many user vectors take 48 MB in the task that solves the item.
ITEM_USERS = 1_000_000
_VECTORS_SCHEMA = "id int, vector array<float>"


class PreferenceModel(NamedTuple):
    """ALS factors (id, vector) with id mappings: `titles` (keyword, id) and `users` (userid, title ids, id)."""

    titles: DataFrame
    users: DataFrame
    title_vectors: DataFrame
    user_vectors: DataFrame


def fit_preference_model(events: DataFrame, keyword_map: DataFrame) -> PreferenceModel:
    """Fit implicit-feedback ALS on distinct user-title pairs, so repeated searches add no weight.

    ALS solves each item in one task, so very popular titles are salted into several items. A title's vector is
    the sum of its item vectors, because each of its users is assigned to exactly one of those items.
    """
    spark = events.sparkSession
    titles = with_dense_ids(known_titles(keyword_map).orderBy("keyword"), "id")
    title_searches = lookup(
        events.select("userid", "keyword"), titles, ["keyword"], "inner"
    )
    users = with_dense_ids(
        collect_item_sets(title_searches, ["userid"], "id")
        .toDF("userid", "titles")
        .orderBy("userid"),
        "id",
    )
    if users.isEmpty():
        return PreferenceModel(
            titles, users, *[spark.createDataFrame([], _VECTORS_SCHEMA)] * 2
        )

    checkpoint_root(spark)
    num_blocks = task_count(spark)
    als = ALS(
        rank=ALS_RANK,
        implicitPrefs=True,
        regParam=0.05,
        maxIter=6,
        numUserBlocks=num_blocks,
        numItemBlocks=num_blocks,
        seed=0,
    )
    pairs = users.select(col("id").alias("user"), explode("titles").alias("title"))
    items, salted_pairs = salt_popular_titles(pairs, ITEM_USERS)
    model = als.fit(salted_pairs.withColumn("rating", lit(1.0)))
    summed_factors = array(
        *(F.sum(col("features")[factor]).cast("float") for factor in range(ALS_RANK))
    )
    title_vectors = (
        model.itemFactors.toDF("item", "features")
        .join(items, "item")
        .groupBy("title")
        .agg(summed_factors)
    )
    return PreferenceModel(
        titles,
        users,
        title_vectors.toDF("id", "vector"),
        model.userFactors.toDF("id", "vector"),
    )


def salt_popular_titles(
    pairs: DataFrame, item_users: int
) -> tuple[DataFrame, DataFrame]:
    """Salt each `title` into enough items that each has roughly `item_users` users or fewer.

    Returns the item mapping (`item`, `title`) and the salted pairs (`user`, `item`). A title's items have
    consecutive ids, which ALS assigns to different blocks.
    """
    salt_counts = pairs.groupBy("title").agg(
        ceil(count("*") / item_users).cast("int").alias("ways")
    )
    salted_titles = salt_counts.withColumn(
        "part", explode(sequence(lit(0), col("ways") - 1))
    )
    items = with_dense_ids(salted_titles.orderBy("title", "part"), "item")
    base_items = items.filter(col("part") == 0).select("title", "ways", "item")
    salted_item = col("item") + pmod(F.hash("user", "title"), col("ways"))
    return items.select("item", "title"), lookup(
        pairs, base_items, ["title"], "inner"
    ).select("user", salted_item.alias("item"))


def recommend(
    events: DataFrame, keyword_map: DataFrame, before: datetime, k: int = 10
) -> DataFrame:
    """Recommend the top `k` titles per user, excluding those they searched for prior to `before`."""
    model = fit_preference_model(
        events.filter(col("createdat") < time_literal(before)), keyword_map
    )
    queries = model.user_vectors.join(
        model.users.select("id", col("titles").alias("excluded")), "id"
    )
    recommendations = find_top_k_items(queries, model.title_vectors, k).join(
        model.users.select("id", "userid"), "id"
    )
    with_titles = lookup(
        recommendations, model.titles.toDF("title", "item"), ["item"], "inner"
    )
    return with_titles.select("userid", "position", "title", "score")


def title_vector_table(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(spark, folder, "id int, title string, vector array<double>")


def learn_title_vectors(
    events: DataFrame, keyword_map: DataFrame, min_users: int = 5
) -> DataFrame:
    """Learn an L2-normalized embedding for each title with at least `min_users` users, from behaviour alone."""
    model = fit_preference_model(events, keyword_map)
    user_counts = (
        model.users.select(explode("titles").alias("id")).groupBy("id").count()
    )
    norm = sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
    unit_vector = transform(
        "vector", lambda x: zeroifnull(try_divide(x, col("length")))
    )
    return (
        model.title_vectors.join(
            user_counts.filter(col("count") >= min_users), "id", "left_semi"
        )
        .join(model.titles, "id")
        .withColumn("length", norm)
        .select("id", col("keyword").alias("title"), unit_vector.alias("vector"))
    )


def find_nearest_titles(vectors: DataFrame, k: int = 5) -> DataFrame:
    """Return each title's `k` nearest neighbours, excluding itself, by cosine similarity of the stored vectors."""
    items = vectors.select("id", "vector")
    names = vectors.select("id", "title")
    neighbours = find_top_k_items(
        items.withColumn("excluded", array("id")), items, k
    ).join(names, "id")
    similarity = greatest(lit(-1.0), least("score", lit(1.0))).alias("similarity")
    with_titles = lookup(neighbours, names.toDF("item", "related"), ["item"], "inner")
    return with_titles.select("title", "position", "related", similarity)
