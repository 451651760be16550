"""Intermediate tables of the training-data jobs.

A job that needs a result more than once writes it as Parquet below the session's shared
checkpoint folder and reads it back: this cuts the lineage, and a lost executor costs no more
than the tasks it was running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from playlens.session import work_path


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and return the written table."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
