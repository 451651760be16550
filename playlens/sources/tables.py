"""Writing and reading intermediate and output tables.

Tables are Parquet folders. By default a write fails if the folder already exists, the way the
preprocessing jobs are expected to behave; callers ask for ``overwrite`` explicitly.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def write_table(
    df: DataFrame,
    path: str,
    *,
    mode: str = "errorifexists",
    partition_by: Sequence[str] | None = None,
    partitions: int | None = None,
) -> None:
    """Write ``df`` as Parquet.

    ``partition_by`` hash-partitions the rows by those columns before writing, so each
    output file holds whole groups (for example all rows of a user), and ``partitions`` fixes
    the number of files. Without ``partitions`` the session's shuffle settings (and adaptive
    coalescing) decide.
    """
    if partition_by:
        cols = list(partition_by)
        df = df.repartition(partitions, *cols) if partitions else df.repartition(*cols)
    elif partitions:
        df = df.repartition(partitions)
    df.write.mode(mode).parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by :func:`write_table`."""
    return spark.read.parquet(path)


def write_bucketed(df: DataFrame, path: str, key: str, buckets: int) -> None:
    """Write ``df`` to a new folder in ``buckets`` parts by the hash of ``key``, each sorted by it.

    Joins and aggregations by ``key`` over :func:`read_bucketed` need no shuffle of this table.
    """
    spark, name = df.sparkSession, f"bucketed_{uuid.uuid4().hex}"
    if path_exists(spark, path):
        raise FileExistsError(path)
    # Only catalog tables can be bucketed: the entry points at the folder and is removed again.
    df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(name)
    spark.sql(f"DROP TABLE {name}")


def read_bucketed(spark: SparkSession, path: str, key: str, buckets: int) -> DataFrame:
    """Read a table written by :func:`write_bucketed` with the same key and number of buckets."""
    name = f"bucketed_{uuid.uuid4().hex}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema)
    location = path.replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({key}) SORTED BY ({key}) "
              f"INTO {buckets} BUCKETS LOCATION '{location}'")
    try:
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system the session writes to."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)
