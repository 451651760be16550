"""Implicit-feedback factor models and the tables they produce.

The model is Hu, Koren and Volinsky's implicit ALS with weighted regularization: for a rating
r the confidence is 1 + alpha*|r| and the preference 1 when r > 0, and each user's and item's
regularization is scaled by its number of ratings above 0. This module prepares the integer triples, fits
block by block over stored factors, and exposes the result as a pyspark.ml ALSModel and as plain tables.
"""

from __future__ import annotations

import gc
import uuid

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlens.functions.vectors import dot
from playlens.operators.alternating import RatingBlocks, alternate, store_ratings
from playlens.operators.joins import lookup_join
from playlens.operators.topk import recommendations, top_lists
from playlens.session import default_parallelism, passing_folder

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1

ALS_INPUT_SQL = """
-- integer (user, item, rating) triples from labeled train rows with a count
WITH ul AS (SELECT user_id, CAST(row_number() OVER (ORDER BY rows DESC, user_id) - 1 AS INTEGER) AS user_label
            FROM (SELECT user_id, COUNT(*) AS rows FROM plays_train WHERE user_id IS NOT NULL GROUP BY user_id)),
     tl AS (SELECT track_id, CAST(row_number() OVER (ORDER BY track_id) - 1 AS INTEGER) AS track_label FROM track_meta)
SELECT ul.user_label AS "user", tl.track_label AS item, CAST(p.count AS FLOAT) AS rating
FROM plays_train p JOIN ul ON p.user_id = ul.user_id JOIN tl ON p.track_id = tl.track_id
WHERE p.count IS NOT NULL
"""


def _whole_number_problem(c: F.Column, dtype: T.DataType) -> F.Column:
    """True where a label value is not a whole number within int range."""
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType)):
        return F.lit(False)
    as_double = c.try_cast("double")
    return c.isNotNull() & (
        as_double.isNull() | F.isnan(as_double) | (F.floor(as_double) != as_double)
        | (as_double < F.lit(INT_MIN)) | (as_double > F.lit(INT_MAX)))


def als_input(labeled: DataFrame, user_col: str = "user_label", item_col: str = "track_label",
              rating_col: str = "count") -> DataFrame:
    """Integer (user, item, rating float) triples; rows with a null rating are left out.

    Label columns that are not already integers are checked first: a value that is not a whole
    number within int range (0.5, text, ...) stops the job instead of being cast.
    """
    checks = [
        F.sum(F.when(_whole_number_problem(F.col(c), labeled.schema[c].dataType), 1).otherwise(0)).alias(c)
        for c in (user_col, item_col)
        if not isinstance(labeled.schema[c].dataType, (T.ByteType, T.ShortType, T.IntegerType))
    ]
    if checks:
        bad = labeled.agg(*checks).collect()[0].asDict()
        problems = {k: v for k, v in bad.items() if v}
        if problems:
            raise ValueError(
                "label columns must hold whole numbers within int range; offending rows: "
                + ", ".join(f"{k}={v}" for k, v in problems.items()))
    return labeled.filter(F.col(rating_col).isNotNull()).select(
        F.col(user_col).cast("double").cast("int").alias("user"),
        F.col(item_col).cast("double").cast("int").alias("item"),
        F.col(rating_col).cast("float").alias("rating"),
    )


def fit_als(
    triples: DataFrame,
    *,
    rank: int = 10,
    max_iter: int = 5,
    reg_param: float = 0.1,
    alpha: float = 1.0,
    seed: int = 1,
    cold_start: str = "nan",
    blocks: int | None = None,
    stored: RatingBlocks | None = None,
    user_col: str = "user",
    item_col: str = "item",
    rating_col: str = "rating",
) -> ALSModel:
    """Fit implicit ALS on (user, item, rating) triples.

    ``blocks`` sets the least number of user and item blocks (default: the session's task slots). ``stored`` has the
    same triples as written by :func:`store_ratings`, so that several fits can share them.
    """
    spark = triples.sparkSession
    with passing_folder(spark, "fit") as path:
        if stored is None:
            rows = triples.select(F.col(user_col).alias("user"), F.col(item_col).alias("item"), F.col(rating_col).alias("rating"))
            stored = store_ratings(rows, f"{path}/ratings", blocks or default_parallelism(spark))
        users, items = alternate(spark, stored, path, rank=rank, iterations=max_iter, alpha=alpha, reg_param=reg_param, seed=seed)
        # The model keeps its factors in the session, and Spark frees them once nothing refers to it any more.
        users, items = users.localCheckpoint(), items.localCheckpoint()
    model = ALSModel(spark.sparkContext._jvm.org.apache.spark.ml.recommendation.ALSModel(
        f"ALS_{uuid.uuid4().hex[:12]}", rank, users._jdf, items._jdf))
    return model.setUserCol(user_col).setItemCol(item_col).setColdStartStrategy(cold_start)


def free_finished_fits(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files and stored factors of fits that nothing refers to any more.

    It does so when the JVM collects their objects, which a driver with free memory puts off while the disks fill.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def factor_table(model: ALSModel) -> DataFrame:
    """User and item factors as one table: (side, id, features array<float>)."""
    return (model.userFactors.select(F.lit("user").alias("side"), "id", "features")
            .unionByName(model.itemFactors.select(F.lit("item").alias("side"), "id", "features")))


def recommend_for_users(model: ALSModel, users: DataFrame, k: int, user_col: str = "user_label",
                        item_col: str = "track_label") -> DataFrame:
    """Top-k (item, rating) lists from the model for the given users that have factors.

    ``users`` has one column of user ids. Output (user_col, recommendations
    array<struct<item_col:int, rating:float>>), by rating descending.
    """
    ids = users.select(F.col(users.columns[0]).cast("int").alias("id")).distinct()
    return _top_lists(model.userFactors.join(ids, "id", "left_semi"), model.itemFactors, k, user_col, item_col)


def recommend_all(model: ALSModel, k: int, user_col: str = "user_label",
                  item_col: str = "track_label") -> DataFrame:
    """Top-k (item, rating) lists for every user the model knows, by rating descending.

    Scored with the exact block top-k over the model's factor tables (ties by item id, so the
    lists are reproducible); the ratings are the dot products, stored as float like the model's.
    """
    return _top_lists(model.userFactors, model.itemFactors, k, user_col, item_col)


def _top_lists(user_factors: DataFrame, item_factors: DataFrame, k: int, user_col: str, item_col: str) -> DataFrame:
    return top_lists(user_factors, item_factors, k).select(
        F.col("query").alias(user_col), recommendations(item_col, "rating", "float"))


def pair_scores(pairs: DataFrame, user_factors: DataFrame, item_factors: DataFrame, *,
                cold: str = "nan", user_col: str = "user_label", item_col: str = "track_label") -> DataFrame:
    """Predicted preference (dot product, double) for each (user, item) row of ``pairs``.

    ``cold='nan'`` keeps rows whose user or item has no factors with a NaN prediction;
    ``cold='drop'`` leaves them out. Other columns of ``pairs`` pass through.
    """
    if cold not in ("nan", "drop"):
        raise ValueError("cold must be 'nan' or 'drop'")
    how = "left" if cold == "nan" else "inner"
    uf = user_factors.select(F.col("id").alias(user_col), F.col("features").alias("_uf"))
    itf = item_factors.select(F.col("id").alias(item_col), F.col("features").alias("_if"))
    scored = lookup_join(lookup_join(pairs, itf, item_col, how=how), uf, user_col, how=how)
    prediction = F.when(F.col("_uf").isNull() | F.col("_if").isNull(), F.lit(float("nan"))) \
        .otherwise(dot("_uf", "_if"))
    out = scored.withColumn("prediction", prediction).drop("_uf", "_if")
    return out.select(*pairs.columns, "prediction")


def save_model(model: ALSModel, path: str, *, overwrite: bool = False) -> None:
    """Save a model folder (metadata, userFactors, itemFactors); overwriting must be asked for."""
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)


def load_model(path: str) -> ALSModel:
    """Load a model saved by :func:`save_model`."""
    return ALSModel.load(path)
