"""Deal documents to shards of equal size through a fixed number of virtual slots.

A document's slot is a hash of its id and never changes. A small stored table maps slots to
shards. When sizes drift or shards are added, a new version of that table moves a few slots;
documents of all other slots stay where they are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlens.llm.tables import materialize
from playlens.sources import path_exists, read_table, write_table

SLOTS = 8192
ROW_BYTES = 8
# Shard sizes may differ by this share of their mean before slots move.
SPREAD = 0.001


def slot_of(id_col: Column, slots: int = SLOTS) -> Column:
    """The virtual slot of an id; a null id has a slot, too."""
    return F.pmod(F.xxhash64(id_col), F.lit(slots)).cast("int")


def balance(sizes: np.ndarray, shard_of: np.ndarray, shards: int, spread: float = SPREAD) -> np.ndarray:
    """The shard of each slot after evening out ``sizes``, starting from ``shard_of``.

    The emptiest shard takes a slot from a fuller one, or swaps one for a smaller, until the loads lie within
    ``spread`` of their mean or no such step helps. So a balanced map stays as it is, and new shards fill up.
    """
    shard_of = shard_of.copy()
    load = np.bincount(shard_of, sizes, shards)
    while np.ptp(load) > spread * load.mean():
        low = int(load.argmin())
        theirs = np.append(np.flatnonzero(shard_of == low), -1)  # -1: nothing comes back
        returned = np.where(theirs >= 0, sizes[theirs], 0)
        theirs, returned = theirs[np.argsort(returned)], np.sort(returned)
        for high in np.argsort(-load, kind="stable"):
            gap = load[high] - load[low]
            ours = np.flatnonzero(shard_of == high)
            # For each slot of the fuller shard, the two partners whose swap comes closest to half the gap.
            near = np.searchsorted(returned, sizes[ours] - gap / 2)
            partners = np.clip(np.stack([near - 1, near]), 0, len(theirs) - 1)
            moved = sizes[ours] - returned[partners]
            miss = np.where((moved > 0) & (moved < gap), np.abs(moved - gap / 2), np.inf)
            if miss.min(initial=np.inf) < np.inf:
                side, at = np.unravel_index(miss.argmin(), miss.shape)
                shard_of[ours[at]] = low
                if theirs[partners[side, at]] >= 0:
                    shard_of[theirs[partners[side, at]]] = high
                load[high] -= moved[side, at]
                load[low] += moved[side, at]
                break
        else:
            break
    return shard_of


def slot_totals(sized: DataFrame, slots: int = SLOTS) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and rows per slot from rows (slot, size); only these two numbers per slot come to the driver."""
    totals = np.zeros((2, slots), np.int64)
    for row in sized.groupBy("slot").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect():
        totals[:, row["slot"]] = row["size"], row["rows"]
    return totals[0], totals[1]


def latest_map(spark: SparkSession, path: str) -> tuple[int, list[int]]:
    """The newest version number of a stored map and its shard for each slot; (0, []) if nothing is stored."""
    if not path_exists(spark, path):
        return 0, []
    stored = read_table(spark, path)
    version = stored.agg(F.max("version")).first()[0]
    return version, [r["shard"] for r in stored.filter(F.col("version") == version).orderBy("slot").collect()]


def rebalance(spark: SparkSession, path: str, sizes: np.ndarray, shards: int) -> list[int]:
    """Store a new version (version, slot, shard) of the map at ``path`` that evens out ``sizes``; returns its shards.

    The first version starts from slots dealt in turn. A later one edits the version before it, and is
    stored only if something moved. Slots of shards that no longer exist are dealt in turn again.
    """
    version, before = latest_map(spark, path)
    if before and len(before) != len(sizes):
        raise ValueError(f"{path} maps {len(before)} slots, not {len(sizes)}")
    in_turn = np.arange(len(sizes)) % shards
    start = np.where(np.array(before) < shards, before, in_turn) if before else in_turn
    after = balance(np.asarray(sizes, float), start, shards).tolist()
    if after != before:
        rows = [(version + 1, slot, shard) for slot, shard in enumerate(after)]
        write_table(spark.createDataFrame(rows, "version int, slot int, shard int").coalesce(1), path, mode="append")
    return after


def shard_documents(docs: DataFrame, shards: int, map_path: str, *, id_col: str = "doc_id", text_col: str = "text",
                    slots: int = SLOTS) -> DataFrame:
    """One row per document: id, size, text_crc32, virtual_slot, shard and ``place``, its number within the shard.

    Sizes are the UTF-8 bytes of the text (null: none) and eight more; shards get nearly equal sums. The map at
    ``map_path`` is made, or edited if it exists. Places count from 0 without gaps, slot by slot, so that no
    task numbers a whole shard. Repeated ids share a slot and have places of their own. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")
    sized = materialize(docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), slot_of(F.col(id_col), slots).alias("slot")), "document-sizes")
    spark = docs.sparkSession
    sizes, rows = slot_totals(sized, slots)
    shard_of = rebalance(spark, map_path, sizes, shards)
    first, filled = [], [0] * shards
    for slot, shard in enumerate(shard_of):
        first.append((slot, shard, filled[shard]))
        filled[shard] += int(rows[slot])
    places = spark.createDataFrame(first, "slot int, shard int, first long")
    within = F.row_number().over(Window.partitionBy("slot").orderBy("id", "text_crc32", "size")) - 1
    return sized.withColumn("within", within).join(F.broadcast(places), "slot").select(
        F.col("id").alias(id_col), "size", "text_crc32", F.col("slot").alias("virtual_slot"), "shard",
        (F.col("first") + F.col("within")).cast("long").alias("place"))


def write_shards(docs: DataFrame, map_path: str, output: str, *, id_col: str = "doc_id", files: int = 8) -> None:
    """Write the documents with all their columns below ``output``, a folder per shard of the newest map.

    Each shard's slots are spread over at most ``files`` files. An existing column ``shard`` is replaced.
    """
    _, shard_of = latest_map(docs.sparkSession, map_path)
    slot = slot_of(F.col(id_col), len(shard_of))
    (docs.withColumn("shard", F.get(F.lit(shard_of), slot)).repartition(
        max(shard_of) * files + files, "shard", F.pmod(slot, F.lit(files))).write.partitionBy("shard").parquet(output))
