"""Play-count tables: (user_id, count, track_id) rows split into train, validation and test.

The exported files may carry a stray ``__index_level_0__`` column holding the row position of
the exporting tool. It is the only record of file order, so the readers keep it available as
``position`` for the jobs that subset by order, and drop it everywhere else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPLITS = ("train", "validation", "test")
POSITION_COLUMN = "__index_level_0__"
_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)

LOAD_PLAYS_SQL = """
-- every stored play row of the three splits, tagged, count widened
SELECT 'train' AS split, user_id, track_id, CAST(count AS BIGINT) AS count FROM plays_train
UNION ALL SELECT 'validation', user_id, track_id, CAST(count AS BIGINT) FROM plays_validation
UNION ALL SELECT 'test', user_id, track_id, CAST(count AS BIGINT) FROM plays_test
"""


def plays_path(data_dir: str, split: str) -> str:
    """Path of one split's play table inside a data folder."""
    if split not in SPLITS:
        raise ValueError(f"unknown split {split!r}; expected one of {SPLITS}")
    return f"{data_dir.rstrip('/')}/plays_{split}.parquet"


def check_play_schema(schema: T.StructType, source: str) -> None:
    """Reject a play table whose columns cannot be read as string ids and an integer count."""
    fields = {f.name: f.dataType for f in schema.fields}
    problems = []
    for name in ("user_id", "track_id"):
        if name not in fields:
            problems.append(f"missing column {name}")
        elif not isinstance(fields[name], T.StringType):
            problems.append(f"column {name} is {fields[name].simpleString()}, expected string")
    if "count" not in fields:
        problems.append("missing column count")
    elif not isinstance(fields["count"], _INTEGRAL):
        problems.append(f"column count is {fields['count'].simpleString()}, expected an integer type")
    if POSITION_COLUMN in fields and not isinstance(fields[POSITION_COLUMN], _INTEGRAL):
        problems.append(f"column {POSITION_COLUMN} is {fields[POSITION_COLUMN].simpleString()}")
    if problems:
        raise ValueError(f"play table {source} cannot be read: " + "; ".join(problems))


def read_plays(spark: SparkSession, path: str, *, with_position: bool = False) -> DataFrame:
    """Read one play table after validating its schema.

    Returns ``user_id string, count int, track_id string`` (count narrowed or widened to int
    only if the file stores another integer type) and, when ``with_position`` is set, the file
    order as ``position bigint`` (null when the file has no position column).
    """
    df = spark.read.parquet(path)
    check_play_schema(df.schema, path)
    cols = [
        F.col("user_id"),
        F.col("count").cast("int").alias("count") if not isinstance(
            df.schema["count"].dataType, T.IntegerType) else F.col("count"),
        F.col("track_id"),
    ]
    if with_position:
        if POSITION_COLUMN in df.columns:
            cols.append(F.col(POSITION_COLUMN).cast("bigint").alias("position"))
        else:
            cols.append(F.lit(None).cast("bigint").alias("position"))
    return df.select(*cols)


def read_split(spark: SparkSession, data_dir: str, split: str, *, with_position: bool = False) -> DataFrame:
    """Read a split of the play tables from a data folder."""
    return read_plays(spark, plays_path(data_dir, split), with_position=with_position)


def load_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three splits in one table tagged by ``split``, count widened to bigint.

    Every stored row is kept as it is (repeated rows, nulls, untrimmed ids); only the stray
    position column is dropped.
    """
    parts = [
        read_split(spark, data_dir, split).select(
            F.lit(split).alias("split"),
            "user_id",
            "track_id",
            F.col("count").cast("bigint").alias("count"),
        )
        for split in SPLITS
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
