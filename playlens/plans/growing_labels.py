"""Label tables that grow: play deliveries are taken in one after another, and labels once given never change.

New listeners and tracks get the numbers behind the ones in use, so a model fitted earlier still fits the
labels. Each delivery writes its new labels and its labeled rows to a folder of its own, and a log names
the folders of finished deliveries. Only these are read, so an interrupted delivery is simply taken in again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.operators.indexing import apply_labels, dense_index
from playlens.operators.joins import key_filter
from playlens.sources import path_exists, read_table, write_table

LABELS = "side string, id string, label int, delivery int"


def _finished(spark: SparkSession, output: str) -> dict[int, str]:
    """Folder of each finished delivery; one row per delivery comes to the driver."""
    if not path_exists(spark, f"{output}/deliveries"):
        return {}
    log = spark.read.schema("delivery int, folder string").parquet(f"{output}/deliveries")
    return {r["delivery"]: r["folder"] for r in log.collect()}


def stored_labels(spark: SparkSession, output: str) -> DataFrame:
    """All labels given so far: (side, id, label, delivery), with the delivery that first held the id."""
    folders = _finished(spark, output).values()
    if not folders:
        return spark.createDataFrame([], LABELS)
    return spark.read.schema(LABELS).parquet(*[f"{output}/{folder}/labels" for folder in folders])


def labeled_rows(spark: SparkSession, output: str, delivery: int) -> DataFrame:
    """The rows of a finished delivery whose listener and track have labels."""
    return read_table(spark, f"{output}/{_finished(spark, output)[delivery]}/plays")


def take_in_delivery(plays: DataFrame, catalog: DataFrame, output: str, delivery: int) -> None:
    """Give labels to the new ids of ``plays`` (user_id, track_id, count) and write its rows with their labels.

    Listeners need an id, tracks must be in ``catalog``; ids are compared exactly, whatever else their rows hold. Both sides
    are numbered from 0 without gaps; the new ids of a delivery by their rows in it, most first, then by id. A
    delivery number that is finished already is left alone. Deliveries are taken in one at a time.
    """
    spark, output = plays.sparkSession, output.rstrip("/")
    if delivery in _finished(spark, output):
        return
    folder, known = f"delivery-{delivery}-{uuid.uuid4().hex[:12]}", stored_labels(spark, output)
    used = {r["side"]: r["next"] for r in known.groupBy("side").agg((F.max("label") + 1).alias("next")).collect()}
    held = plays.select(F.lit("user").alias("side"), F.col("user_id").alias("id")).union(
        key_filter(plays, catalog, "track_id").select(F.lit("track"), "track_id"))
    counts = held.filter("id is not null").groupBy("side", "id").agg(F.count("*").alias("rows"))
    new = dense_index(counts.join(known, ["side", "id"], "left_anti"), [F.col("side"), F.col("rows").desc(), F.col("id")], "place")
    # One order numbers both sides; each side's labels start behind those in use.
    shift = {r["side"]: used.get(r["side"], 0) - r["first"] for r in new.groupBy("side").agg(F.min("place").alias("first")).collect()}
    label = F.col("place") + F.when(F.col("side") == "user", shift.get("user", 0)).otherwise(shift.get("track", 0))
    added = new.select("side", "id", label.alias("label"), F.lit(delivery).alias("delivery"))
    write_table(added, f"{output}/{folder}/labels")
    labels = known.union(spark.read.schema(LABELS).parquet(f"{output}/{folder}/labels"))
    users, tracks = (labels.filter(F.col("side") == side).select(F.col("id").alias(f"{side}_id"), F.col("label").alias(f"{side}_label"))
                     for side in ("user", "track"))
    # Only the listeners of this delivery matter to its rows, with the rows they have in it.
    active = counts.filter("side = 'user'").select(F.col("id").alias("user_id"), "rows")
    labeled = apply_labels(plays, active.join(users, "user_id"), tracks)
    write_table(labeled.select("user_label", "track_label", F.col("count").cast("long").alias("count")), f"{output}/{folder}/plays")
    write_table(spark.createDataFrame([(delivery, folder)], "delivery int, folder string").coalesce(1),
                f"{output}/deliveries", mode="append")
