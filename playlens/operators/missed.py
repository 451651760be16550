"""Which held-back plays a model's top-k lists find or miss, by how active listeners and how popular tracks are.

Listeners and tracks are put into bands by the number of digits of their distinct partners in the
training plays. The lists are counted by band where they are made, so they never become rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.functions.vectors import to_double_array
from playlens.operators.joins import lookup_join
from playlens.operators.topk import USERS_PER_BLOCK, RunningTopK, search_stored, store_items, stored_files
from playlens.session import work_path

# Ids carry their band in the last bits: an int has at most ten digits.
BAND_BITS = 4
BANDS = 1 << BAND_BITS
COUNTS = ("truth_pairs", "rec_pairs", "found_pairs")


def band(count: Column) -> Column:
    """Number of decimal digits of a count, 0 for none."""
    return F.when(count > 0, F.length(count.cast("string"))).otherwise(0)


def partner_bands(pairs: DataFrame, key: str) -> DataFrame:
    """(id, band) of each ``key`` by its number of rows in distinct (user, item) pairs."""
    return pairs.groupBy(F.col(key).alias("id")).agg(F.count("*").alias("n")).select("id", band(F.col("n")).alias("band"))


def _with_band(id_col: str = "id", band_col: str = "band") -> Column:
    return F.shiftleft(F.col(id_col).cast("long"), BAND_BITS) + F.coalesce(F.col(band_col), F.lit(0))


def _count_bands(best: RunningTopK, queries: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Truth, listed and found pairs of a block for each combination of bands."""
    user, rank = np.nonzero(np.isfinite(best.scores))
    listed = best.items[user, rank]
    known = [batch.column("known") for batch in queries]
    truth = np.concatenate([k.flatten().to_numpy() for k in known])
    owner = np.repeat(np.arange(len(best.user_ids)), np.concatenate([k.value_lengths().to_numpy() for k in known]))
    found = np.isin((owner << 40) + truth, (user << 40) + listed)
    user_band = best.user_ids % BANDS * BANDS
    cells = [user_band[owner] + truth % BANDS, user_band[user] + listed % BANDS, (user_band[owner] + truth % BANDS)[found]]
    counts = [np.bincount(c, minlength=BANDS * BANDS) for c in cells]
    used = np.flatnonzero(sum(counts))
    yield pa.RecordBatch.from_arrays(
        [pa.array(used // BANDS, pa.int32()), pa.array(used % BANDS, pa.int32()), *[pa.array(c[used], pa.int64()) for c in counts]],
        ["user_band", "track_band", *COUNTS])


def missed_plays(user_factors: DataFrame, item_factors: DataFrame, train_pairs: DataFrame, truth_pairs: DataFrame,
                 catalog: DataFrame, k: int, *, users_per_block: int = USERS_PER_BLOCK) -> DataFrame:
    """(user_band, track_band, truth_pairs, rec_pairs, found_pairs, recall) for every combination of bands.

    ``train_pairs`` are distinct (user, item) pairs that set the bands, ``truth_pairs`` distinct held-back ones, and
    ``catalog`` has the ids of all items. Users with truth and factors get ``k`` items each. Combinations of a band
    of theirs and one of the catalog appear also when empty; recall is then null.
    """
    item_bands = catalog.select("id").join(partner_bands(train_pairs, "item"), "id", "left").select(
        "id", F.coalesce("band", F.lit(0)).alias("band")).persist()
    try:
        bands = [r["band"] for r in item_bands.select("band").distinct().collect()]
        popular = truth_pairs.groupBy("item").agg(F.count("*").alias("rows"))
        coded = lookup_join(truth_pairs, item_bands.withColumnRenamed("id", "item"), "item", key_rows=popular)
        known = coded.groupBy(F.col("user").alias("id")).agg(F.collect_list(_with_band("item")).alias("known"))
        features = to_double_array("features").alias("features")
        queries = known.join(user_factors.filter("features is not null"), "id").join(
            partner_bands(train_pairs, "user"), "id", "left").select(_with_band().alias("id"), features, "known")
        items = item_factors.filter("features is not null").join(item_bands, "id", "left").select(_with_band().alias("id"), features)
        spark = truth_pairs.sparkSession
        path = work_path(spark, "search_items")
        store_items(items, path)
        counted = search_stored(
            queries, stored_files(spark, path), k, queries_per_block=users_per_block,
            finish=_count_bands, schema="user_band int, track_band int, truth_pairs long, rec_pairs long, found_pairs long")
        sums = counted.groupBy("user_band", "track_band").agg(*[F.sum(c).alias(c) for c in COUNTS]).collect()
    finally:
        item_bands.unpersist()
    found = {(r["user_band"], r["track_band"]): [r[c] for c in COUNTS] for r in sums}
    rows = [(user, track, *counts, counts[2] / counts[0] if counts[0] else None)
            for user in sorted({user for user, _ in found}) for track in sorted(bands)
            for counts in [found.get((user, track), [0, 0, 0])]]
    return truth_pairs.sparkSession.createDataFrame(
        rows, "user_band int, track_band int, truth_pairs long, rec_pairs long, found_pairs long, recall double")
