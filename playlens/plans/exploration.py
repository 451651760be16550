"""Exploration jobs: tags of the trained items, and 2-D maps of items and users.

Items are the tracks that occur in the labeled train rows (the items a model learns factors
for). The maps are written as coordinate tables for plotting elsewhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.operators import explore, tsne
from playlens.operators.indexing import label_to_id
from playlens.operators.joins import lookup_join
from playlens.plans.data import PlayData
from playlens.plans.modeling import fit_default
from playlens.session import work_path
from playlens.sources import read_table, write_table

TOP_TAG_COUNT = 15


def _trained_tracks(data: PlayData) -> DataFrame:
    items = data.labeled_split("train").select("track_label").distinct()
    return items.join(data.track_labels, "track_label").select("track_id")


def top_tags(spark: SparkSession, data_dir: str, n: int = TOP_TAG_COUNT) -> DataFrame:
    """(position, tag, tag_rows): the n most frequent tags on tracks of the labeled train rows."""
    data = PlayData(spark, data_dir)
    return explore.top_tags(data.track_tags, _trained_tracks(data), n)


def tag_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many trained items carry tags, and distinct tags overall and on those items."""
    data = PlayData(spark, data_dir)
    return explore.tag_coverage(_trained_tracks(data), data.track_tags)


def factor_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, track_id, tag, features): fitted item factors with their tags."""
    fitted = fit_default(spark, data_dir)
    return explore.factor_tags(fitted.item_factors, fitted.data.track_labels, fitted.data.track_tags)


def _factors_top_tags(spark: SparkSession, data_dir: str, n: int):
    fitted = fit_default(spark, data_dir)
    data = fitted.data
    tagged = explore.factor_tags(fitted.item_factors, data.track_labels, data.track_tags)
    top = explore.top_tags(data.track_tags, _trained_tracks(data), n).select("tag")
    return fitted, tagged.join(F.broadcast(top), "tag", "left_semi").select("id", "track_id", "tag", "features")


def factors_top_tags(spark: SparkSession, data_dir: str, n: int = TOP_TAG_COUNT) -> DataFrame:
    """Item-tag rows of the fitted factors whose tag is among the n most frequent."""
    return _factors_top_tags(spark, data_dir, n)[1]


def items_pca_map(spark: SparkSession, data_dir: str, n: int = TOP_TAG_COUNT,
                  output: str | None = None) -> DataFrame:
    """2-D principal-component map of the items of the top tags (one row per item and tag)."""
    _, rows = _factors_top_tags(spark, data_dir, n)
    rows = rows.checkpoint(eager=True)
    coords = explore.plane_coordinates(rows, explore.principal_axes(rows)).select("id", "track_id", "tag", "x", "y")
    path = output or work_path(spark, "items_map")
    write_table(coords, path)
    return read_table(spark, path)


def items_tsne_map(spark: SparkSession, data_dir: str, n: int = TOP_TAG_COUNT, output: str | None = None,
                   params: tsne.TsneParams = tsne.TsneParams()) -> DataFrame:
    """t-SNE map of the items of the top tags: (id, track_id, tag, x, y), one row per item and tag.

    Each item is placed once (an item with several top tags is one point, repeated per tag).
    Defaults: perplexity 20, 300 steps, started from the items' principal-component map.
    """
    _, rows = _factors_top_tags(spark, data_dir, n)
    rows = rows.checkpoint(eager=True)
    points = rows.select("id", "features").dropDuplicates(["id"])
    start = explore.plane_coordinates(points, explore.principal_axes(points)).select("id", "x", "y")
    coords = tsne.tsne_map(points, start, work_path(spark, "items_tsne_run"), params)
    path = output or work_path(spark, "items_tsne")
    write_table(rows.select("id", "track_id", "tag").join(coords, "id").select("id", "track_id", "tag", "x", "y"),
                path)
    return read_table(spark, path)


def items_pca_map_all(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """2-D principal-component map of all fitted items: (id, track_id, x, y)."""
    fitted = fit_default(spark, data_dir)
    items = fitted.item_factors
    ids = label_to_id(items.select("id"), fitted.data.track_labels)
    coords = explore.plane_coordinates(items, explore.principal_axes(items)).join(ids.distinct(), "id")
    path = output or work_path(spark, "items_map_all")
    write_table(coords.select("id", "track_id", "x", "y"), path)
    return read_table(spark, path)


def users_pca_map(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """2-D principal-component map of the fitted users with their ids and train activity."""
    fitted = fit_default(spark, data_dir)
    users = fitted.user_factors
    coords = explore.plane_coordinates(users, explore.principal_axes(users))
    labels = fitted.data.user_labels.select(F.col("user_label").alias("id"), "user_id", "rows")
    out = lookup_join(coords, labels, "id", how="left").select("id", "user_id", "rows", "x", "y")
    path = output or work_path(spark, "users_map")
    write_table(out, path)
    return read_table(spark, path)
