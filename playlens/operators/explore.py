"""Exploring learned factors: long-form columns, tags on items, top tags, 2-D maps.

The 2-D maps use principal components: pyspark.ml's PCA computes the covariance of the factor
vectors with a distributed aggregation (only the rank x rank matrix meets on the driver), and the
coordinates are then plain column expressions (projections onto two fixed axes).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlens.functions.vectors import project
from playlens.operators.indexing import label_to_id

_EXPLORE_CTE = """ul AS (SELECT user_id FROM plays_train WHERE user_id IS NOT NULL GROUP BY user_id),
     tl AS (SELECT track_id, CAST(row_number() OVER (ORDER BY track_id) - 1 AS INTEGER) AS track_label FROM track_meta),
     items AS (SELECT DISTINCT tl.track_id FROM plays_train p JOIN ul USING (user_id) JOIN tl USING (track_id))"""

TOP_TAGS_SQL = """
-- the n most frequent tags on tracks that occur in labeled train rows (ties by tag)
WITH {ctes}
SELECT CAST(row_number() OVER (ORDER BY tag_rows DESC, tag) AS INTEGER) AS position, tag, tag_rows
FROM (SELECT g.tag, COUNT(*)::BIGINT AS tag_rows FROM track_tags g JOIN items USING (track_id)
      WHERE g.tag IS NOT NULL GROUP BY g.tag)
ORDER BY tag_rows DESC, tag LIMIT {n}
""".replace("{ctes}", _EXPLORE_CTE)

TAG_COVERAGE_SQL = """
-- items of the labeled train rows with and without tags, distinct tags overall and on items
WITH {ctes},
     tagged AS (SELECT DISTINCT track_id FROM track_tags WHERE tag IS NOT NULL)
SELECT (SELECT COUNT(*) FROM items)::BIGINT AS items,
       (SELECT COUNT(*) FROM items WHERE track_id IN (SELECT track_id FROM tagged))::BIGINT AS items_with_tags,
       (SELECT COUNT(*) FROM items WHERE track_id NOT IN (SELECT track_id FROM tagged))::BIGINT AS items_without_tags,
       (SELECT COUNT(DISTINCT tag) FROM track_tags)::BIGINT AS tags_all,
       (SELECT COUNT(DISTINCT tag) FROM track_tags WHERE track_id IN (SELECT track_id FROM items))::BIGINT
         AS tags_matched
""".replace("{ctes}", _EXPLORE_CTE)


def factor_columns(item_factors: DataFrame) -> DataFrame:
    """Long form (id, dim, value double): one row per id and dimension; null vectors give none."""
    return item_factors.select("id", F.posexplode("features").alias("dim", "_v")).select(
        F.col("id").cast("int"), F.col("dim").cast("int"), F.col("_v").cast("double").alias("value"))


def factor_tags(item_factors: DataFrame, tracks: DataFrame, tags: DataFrame) -> DataFrame:
    """(id, track_id, tag, features): one row per factor row and matching non-null tag row."""
    ids = label_to_id(item_factors.select("id"), tracks)
    with_ids = item_factors.select(F.col("id").cast("int").alias("id"), "features").join(ids.distinct(), "id")
    tag_rows = tags.filter(F.col("tag").isNotNull()).select("track_id", "tag")
    return with_ids.join(tag_rows, "track_id").select("id", "track_id", "tag", "features")


def top_tags(tags: DataFrame, track_ids: DataFrame, n: int) -> DataFrame:
    """(position, tag, tag_rows): the n most frequent non-null tags on the given tracks."""
    rows = tags.filter(F.col("tag").isNotNull()).select("track_id", "tag").join(
        track_ids.select("track_id").distinct(), "track_id", "left_semi")
    counted = rows.groupBy("tag").agg(F.count(F.lit(1)).cast("bigint").alias("tag_rows"))
    top = counted.orderBy(F.col("tag_rows").desc(), F.col("tag").asc()).limit(n)
    order = Window.orderBy(F.col("tag_rows").desc(), F.col("tag").asc())
    return top.select(F.row_number().over(order).cast("int").alias("position"), "tag", "tag_rows")


def tag_coverage(track_ids: DataFrame, tags: DataFrame) -> DataFrame:
    """(items, items_with_tags, items_without_tags, tags_all, tags_matched) for the given tracks."""
    items = track_ids.select("track_id").distinct()
    tag_rows = tags.filter(F.col("tag").isNotNull()).select("track_id", "tag")
    tagged_tracks = tag_rows.select("track_id").distinct().withColumn("_tagged", F.lit(True))
    item_counts = items.join(tagged_tracks, "track_id", "left").agg(
        F.count(F.lit(1)).cast("bigint").alias("items"),
        F.count("_tagged").cast("bigint").alias("items_with_tags"))
    tags_all = tag_rows.select("tag").distinct().count()
    tags_matched = tag_rows.join(items, "track_id", "left_semi").select("tag").distinct().count()
    return item_counts.select(
        "items", "items_with_tags", (F.col("items") - F.col("items_with_tags")).alias("items_without_tags"),
        F.lit(tags_all).cast("bigint").alias("tags_all"), F.lit(tags_matched).cast("bigint").alias("tags_matched"))


@dataclass(frozen=True)
class PlaneAxes:
    """Two principal axes of a set of vectors, and their mean."""

    mean: list[float]
    x_axis: list[float]
    y_axis: list[float]


def principal_axes(rows: DataFrame, features_col: str = "features") -> PlaneAxes:
    """Mean and the two leading principal axes of the vectors in ``features_col``.

    Each axis is signed so that its largest-magnitude component is positive.
    """
    vectors = rows.select(array_to_vector(F.col(features_col)).alias("_v")).filter(F.col("_v").isNotNull())
    model = PCA(k=2, inputCol="_v", outputCol="_p").fit(vectors)
    pc = model.pc.toArray()
    axes = []
    for j in range(2):
        axis = pc[:, j].astype(float)
        if axis[int(np.argmax(np.abs(axis)))] < 0:
            axis = -axis
        axes.append(axis.tolist())
    mean = vectors.select(Summarizer.mean(F.col("_v")).alias("m")).first()["m"].toArray().tolist()
    return PlaneAxes(mean, axes[0], axes[1])


def plane_coordinates(rows: DataFrame, axes: PlaneAxes, features_col: str = "features") -> DataFrame:
    """``rows`` with x, y = projections of (features - mean) onto the two axes."""
    return rows.withColumn("x", project(features_col, axes.x_axis, axes.mean)) \
        .withColumn("y", project(features_col, axes.y_axis, axes.mean))
