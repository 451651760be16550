"""Label play files as they arrive, with the fixed label tables, and set unusable rows aside.

New play exports land in a folder as Parquet files with the play schema. A Structured Streaming
query reads them, joins each micro-batch with the static user and track label tables (a
stream-static join: the label tables are read once per batch, the stream is never held), and
writes two tables per batch: the labeled rows and the quarantined rows with the first failing
check (null_user_id, null_track_id, null_count, unknown_track, unknown_user). Each batch is
written under its batch id with overwrite, so a batch replayed after a failure replaces its own
output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

PLAY_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("count", T.IntegerType()),
    T.StructField("track_id", T.StringType()),
])


def classify_plays(plays: DataFrame, users: DataFrame, tracks: DataFrame) -> DataFrame:
    """Play rows with ``user_label``, ``track_label`` and ``reason`` (null for usable rows).

    ``users`` is a user label table (user_id, user_label), ``tracks`` a track label table
    (track_id, track_label); a row whose track or listener has no label is unknown.
    """
    labeled = (plays.join(tracks.select("track_id", "track_label"), "track_id", "left")
               .join(users.select("user_id", "user_label"), "user_id", "left"))
    reason = (F.when(F.col("user_id").isNull(), "null_user_id")
              .when(F.col("track_id").isNull(), "null_track_id")
              .when(F.col("count").isNull(), "null_count")
              .when(F.col("track_label").isNull(), "unknown_track")
              .when(F.col("user_label").isNull(), "unknown_user"))
    return labeled.withColumn("reason", reason)


def _write_batch(users: DataFrame, tracks: DataFrame, output: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        classified = classify_plays(batch, users, tracks).persist()
        try:
            (classified.filter(F.col("reason").isNull())
             .select("user_id", "count", "track_id", "user_label", "track_label")
             .write.mode("overwrite").parquet(f"{output}/labeled/batch={batch_id:08d}"))
            (classified.filter(F.col("reason").isNotNull())
             .select("user_id", "track_id", "count", "reason")
             .write.mode("overwrite").parquet(f"{output}/quarantine/batch={batch_id:08d}"))
        finally:
            classified.unpersist()
    return write


def start_labeling_stream(spark: SparkSession, incoming: str, user_labels: str, track_labels: str,
                          output: str, checkpoint: str, *, available_now: bool = False,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream from the ``incoming`` folder; label tables are read from their paths.

    ``checkpoint`` must be on shared storage (it records which files were processed);
    ``available_now`` processes what is there and stops, for scheduled runs.
    """
    reader = spark.readStream.schema(PLAY_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    plays = reader.parquet(incoming)
    users = spark.read.parquet(user_labels)
    tracks = spark.read.parquet(track_labels)
    writer = plays.writeStream.foreachBatch(_write_batch(users, tracks, output.rstrip("/"))) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_labeling_output(spark: SparkSession, output: str) -> DataFrame:
    """Everything the stream wrote, as one table.

    (user_id, track_id, count, user_label, track_label, reason): labeled rows have a null
    reason, quarantined rows null labels. The batch folder is not a column, so the table does
    not depend on how the files were cut into micro-batches.
    """
    root = output.rstrip("/")
    labeled = (spark.read.parquet(f"{root}/labeled")
               .select("user_id", "track_id", "count", "user_label", "track_label",
                       F.lit(None).cast("string").alias("reason")))
    bad = (spark.read.parquet(f"{root}/quarantine")
           .select("user_id", "track_id", "count", F.lit(None).cast("int").alias("user_label"),
                   F.lit(None).cast("int").alias("track_label"), "reason"))
    return labeled.unionByName(bad)
