"""Joins of a large fact table against a lookup table with one row per key.

The lookup is broadcast only when a row count shows it is small. Past that bound the join
shuffles, and keys known to be hot (one listener account can hold a large share of all plays)
are spread over several salted sub-keys so no single task receives all of their rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookups up to this many rows are broadcast (labels are an id string plus an int).
DEFAULT_MAX_BROADCAST_ROWS = 500_000
# A key with at least this many fact rows is hot and is split into ceil(rows / HOT_ROWS) parts.
DEFAULT_HOT_ROWS = 2_000_000


def hot_keys(key_rows: DataFrame, key: str, rows_col: str = "rows", hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Keys with at least ``hot_rows`` rows and the number of parts to split each into.

    The result has at most total_rows / hot_rows rows, which bounds what is broadcast.
    """
    return key_rows.filter(F.col(rows_col) >= F.lit(hot_rows)).select(
        key, F.ceil(F.col(rows_col) / F.lit(hot_rows)).cast("int").alias("_fan"))


def lookup_join(
    big: DataFrame,
    lookup: DataFrame,
    key: str,
    *,
    how: str = "inner",
    key_rows: DataFrame | None = None,
    rows_col: str = "rows",
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    hot_rows: int = DEFAULT_HOT_ROWS,
) -> DataFrame:
    """Join ``big`` to ``lookup`` (unique in ``key``) on ``key``.

    ``how`` is ``inner`` or ``left``. ``key_rows`` gives (key, rows) counts of the big side, for
    example the row counts kept in a label table; with it, hot keys are salted when the join
    has to shuffle.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type {how!r}")
    if lookup.count() <= max_broadcast_rows:
        return big.join(F.broadcast(lookup), key, how)
    if key_rows is None:
        return big.join(lookup, key, how)
    hot = F.broadcast(hot_keys(key_rows, key, rows_col, hot_rows))
    row_hash = F.xxhash64(*[F.col(c) for c in big.columns])
    salted_big = big.join(hot, key, "left").withColumn(
        "_salt",
        F.when(F.col("_fan").isNull(), F.lit(0)).otherwise(F.pmod(row_hash, F.col("_fan")).cast("int")),
    ).drop("_fan")
    salted_lookup = lookup.join(hot, key, "left").withColumn(
        "_salt",
        F.explode(F.when(F.col("_fan").isNull(), F.array(F.lit(0)))
                  .otherwise(F.sequence(F.lit(0), F.col("_fan") - 1))),
    ).drop("_fan")
    return salted_big.join(salted_lookup, [key, "_salt"], how).drop("_salt")


def key_filter(big: DataFrame, keys: DataFrame, key: str, *, how: str = "left_semi",
               max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Keep (``left_semi``) or drop (``left_anti``) rows of ``big`` whose ``key`` is in ``keys``;
    the key set is broadcast only when a count shows it is small."""
    if how not in ("left_semi", "left_anti"):
        raise ValueError(f"unsupported filter join {how!r}")
    distinct = keys.select(key).distinct()
    if distinct.count() <= max_broadcast_rows:
        return big.join(F.broadcast(distinct), key, how)
    return big.join(distinct, key, how)
