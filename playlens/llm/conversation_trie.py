"""The prefix trie of all conversations: which openings they share, and what sharing them saves.

Conversations are range-partitioned by their sequences of turn hashes, so that those with a common
opening lie side by side. Each partition sorts its padded matrix of turn ids with numpy; masks of
the columns that differ from the row above, accumulated along each row, mark where nodes start, and
one reduceat adds up the nodes of many depths at once. Everything a node needs is a sum over its
conversations, so the few nodes that continue in the next partition are added up in the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlens.llm.tables import materialize
from playlens.session import checkpoint_root, default_parallelism

# Columns of the turn matrix looked at together; longer conversations take several steps.
WINDOW = 16
TURNS_PER_PARTITION = 200_000
PAD = np.iinfo(np.int64).min

SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
PARTS = f"{NODE}, ends string, start int, parent_start int, part int"
JOINED = f"{NODE}, ends_sha256 string, start int, parent_start int"


class Conversations:
    """Conversations of one partition as flat arrays: ids, and two hashes and a size for each turn."""

    def __init__(self, batches: list[pa.RecordBatch]):
        table = pa.Table.from_batches(batches).combine_chunks()
        self.ids = table.column("conv_id").to_numpy()
        self.length = table.column("sizes").combine_chunks().value_lengths().to_numpy().astype(np.int64)
        self.first = np.cumsum(self.length) - self.length
        hashes = table.column("hashes").combine_chunks().flatten().to_numpy()
        self.hashes = np.append(hashes, [PAD, PAD]).reshape(-1, 2)
        self.bytes = np.append(0, np.cumsum(table.column("sizes").combine_chunks().flatten().to_numpy()))

    def matrix(self, rows: np.ndarray, at: int) -> np.ndarray:
        """The hashes of WINDOW turns from ``at`` on, padded behind a conversation's end."""
        turn = at + np.arange(WINDOW)
        place = np.where(turn < self.length[rows, None], self.first[rows, None] + turn, len(self.hashes) - 1)
        return self.hashes[place].reshape(len(rows), -1)

    def order(self) -> np.ndarray:
        """Rows by turn hashes, then by id; a conversation comes before those that continue it."""
        order, open_ = np.argsort(self.ids, kind="stable"), [(0, len(self.ids), 0)]
        while open_:
            low, high, at = open_.pop()
            matrix = self.matrix(order[low:high], at)
            by = np.lexsort(matrix.T[::-1])
            order[low:high], matrix = order[low:high][by], matrix[by]
            runs = np.flatnonzero(np.append(True, (matrix[1:] != matrix[:-1]).any(axis=1)))
            ends = np.append(runs[1:], high - low)
            longer = np.maximum.reduceat(self.length[order[low:high]], runs) > at + WINDOW
            for i in np.flatnonzero(longer & (ends - runs > 1)):
                open_.append((low + runs[i], low + ends[i], at + WINDOW))
        return order

    def shared(self, order: np.ndarray) -> np.ndarray:
        """How many first turns each row in ``order`` has in common with the row above it; the first row has none."""
        shared, rows, at = np.zeros(len(order), np.int64), np.arange(1, len(order)), 0
        while len(rows):
            differs = self.matrix(order[rows], at) != self.matrix(order[rows - 1], at)
            changed = np.logical_or.accumulate(differs.reshape(len(rows), WINDOW, 2).any(axis=2), axis=1)
            shared[rows] += (~changed).sum(axis=1)
            rows, at = rows[~changed[:, -1] & (self.length[order[rows]] > at + WINDOW)], at + WINDOW
        return np.minimum(shared, self.length[order])


def partition_nodes(convs: Conversations, part: int, before: list[int], through: list[int]) -> Iterator[pd.DataFrame]:
    """All nodes of a partition, with what its own conversations add to their sums.

    ``before`` tells for each partition, and for one behind the last, how many turns its first conversation
    shares with the one before it (-1: there is none), and ``through`` how many of these the whole partition
    shares. A node that lies in several partitions has ``start``, the one in which it begins; ``parent_start``
    is the same for its parent.
    """
    order = convs.order()
    ids, length, first = convs.ids[order], convs.length[order], convs.first[order]
    above = convs.shared(order)
    # Turns shared with the last conversation of the partition before, and with the first of the next one.
    back = np.minimum.accumulate(np.append(min(length[0], before[part]), above[1:]))
    ahead = np.minimum.accumulate(np.append(min(length[-1], before[part + 1]), above[:0:-1]))[::-1]
    reach = np.maximum(back, ahead)
    begins = []
    for depth in range(before[part] + 1):
        at = part - 1
        while through[at] >= depth:
            at -= 1
        begins.append(at)
    begins = np.array([*begins, part])
    new_from = np.append(-1, above[1:])
    above[0] = before[part]
    leaf = np.append(above[1:], before[part + 1]) < length
    owner = np.full(len(order), -1, np.int64)

    def start_of(rows: np.ndarray, depth: np.ndarray) -> pd.Series:
        begin = begins[np.where(back[rows] >= depth, depth, -1)]
        return pd.Series(begin, dtype="Int32").mask((reach[rows] < depth) | (depth < 0))

    for at in range(0, int(length.max()) + 1, WINDOW):
        open_ = np.flatnonzero(length >= at)
        level, place = np.nonzero(at + np.arange(WINDOW)[:, None] <= length[open_])
        depth, row = at + level, open_[place]
        new = np.flatnonzero(new_from[row] < depth)
        n_convs = np.diff(new, append=len(row))
        lowest = np.minimum.reduceat(ids[row], new)
        owners = np.full((WINDOW + 1, len(open_)), -1, np.int64)  # each conversation's node by depth
        owners[0], owners[level + 1, place] = owner[open_], np.repeat(lowest, n_convs)
        owner[open_] = owners[-1]
        parent = owners[level[new], place[new]]
        since = (depth - 1).clip(0)
        saved = convs.bytes[first[row] + np.maximum(above[row], since)] - convs.bytes[first[row] + since]
        ended = np.add.reduceat((length[row] == depth).astype(np.int64), new)
        ends = np.full(len(new), "", object)
        for i in np.flatnonzero(ended):
            ends[i] = ",".join(map(str, ids[row[new[i]:new[i] + ended[i]]].tolist()))
        yield pd.DataFrame({
            "conv_id": lowest, "depth": depth[new], "parent_conv_id": pd.Series(parent).mask(depth[new] == 0).astype("Int64"),
            "n_convs": n_convs,
            "n_children": np.add.reduceat(((length[row] > depth) & (above[row] <= depth)).astype(np.int64), new),
            "n_leaves": np.add.reduceat(leaf[row].astype(np.int64), new), "saved_tokens": np.add.reduceat(saved, new),
            "ends": ends, "start": start_of(row[new], depth[new]), "parent_start": start_of(row[new], depth[new] - 1),
            "part": np.int32(part)})


def join_parts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add up the parts of nodes that lie in several partitions; rows come by node, in the order of partitions."""
    def rows() -> Iterator:
        for frame in frames:
            yield from frame.itertuples(index=False)

    for _, parts in groupby(rows(), key=lambda r: (r.start, r.depth)):
        node, ends, some = None, hashlib.sha256(), False
        for part in parts:
            if part.ends:
                ends.update((f",{part.ends}" if some else part.ends).encode())
                some = True
            if node is None:
                node = part._asdict()
            else:
                node |= {name: node[name] + getattr(part, name) for name in SUMS}
                node["conv_id"] = min(node["conv_id"], part.conv_id)
        del node["ends"], node["part"]
        yield pd.DataFrame([node | {"ends_sha256": ends.hexdigest()}])


def _shared_turns(a: Column, b: Column) -> Column:
    """How many first turns two arrays with two hashes per turn have in common; -1 if one is null."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), F.lit(False))
    hashes = F.when(differs == 0, F.size(a)).otherwise(differs - 1)
    return F.coalesce(F.floor(hashes / 2).cast("int"), F.lit(-1))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, *, id_col: str = "conv_id",
                      turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
                      turns_per_partition: int = TURNS_PER_PARTITION) -> DataFrame:
    """One row per node: a distinct sequence of first turns (role and text) of some conversation.

    Columns: conv_id, the smallest id among the node's conversations; depth, 0 for the root; parent_conv_id, the
    parent's conv_id; n_convs; n_children; n_leaves, the childless nodes below and including this one; saved_tokens, the
    UTF-8 bytes of last turns that need not be repeated in the node's subtree; ends_sha256, the hash of the
    ascending ids of conversations that end here. Turns are taken by number, null first, and equal numbers
    in a fixed order; null roles and texts count as empty, and null ids are left out. ``conversations`` (a
    column of ids) adds those without turns. Without any conversation there is no node. Other columns are ignored.
    Each conversation's turn hashes, 24 bytes a turn, have to fit into a task.
    """
    spark = turns.sparkSession
    checkpoint_root(spark)
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    hashes = [F.shiftright(F.xxhash64(F.lit(seed), role, text), 1).alias(f"h{seed}") for seed in (1, 2)]
    turn = F.struct(F.col(turn_col).alias("turn"), *hashes, F.octet_length(text).cast("long").alias("size"))
    listed = turns.select(F.col(id_col).cast("long").alias("conv_id"), turn.alias("t")).filter("conv_id is not null").groupBy(
        "conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    if conversations is not None:
        ids = conversations.select(F.col(id_col).cast("long").alias("conv_id")).filter("conv_id is not null").distinct()
        listed = ids.join(listed, "conv_id", "full")
    listed = listed.withColumn("t", F.coalesce("t", F.array().cast(listed.schema["t"].dataType)))
    rows = materialize(listed.select(
        "conv_id", F.flatten(F.transform("t", lambda t: F.array(t["h1"], t["h2"]))).alias("hashes"),
        F.transform("t", lambda t: t["size"]).alias("sizes")), "conversation-turns")
    total = rows.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    count = max(default_parallelism(spark), -(-total // turns_per_partition))
    # A checkpoint keeps the partitions as they are for the two passes over them.
    rows = rows.repartitionByRange(count, "hashes", "conv_id").checkpoint().withColumn("part", F.spark_partition_id())
    edge = F.struct("hashes", "conv_id")
    edges = rows.groupBy("part").agg(F.min(edge)["hashes"].alias("low"), F.max(edge)["hashes"].alias("high"))
    edges = edges.select("part", _shared_turns(F.lag("high").over(Window.orderBy("part")), F.col("low")).alias("before"),
                         _shared_turns(F.col("low"), F.col("high")).alias("within")).orderBy("part").collect()
    place, before = {r["part"]: i for i, r in enumerate(edges)}, [*[r["before"] for r in edges], -1]
    through = [min(r["before"], r["within"]) for r in edges]

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [batch for batch in batches if len(batch)]
        if batches:
            part = place[batches[0].column("part")[0].as_py()]
            for frame in partition_nodes(Conversations(batches), part, before, through):
                yield pa.RecordBatch.from_pandas(frame, preserve_index=False)

    parts = materialize(rows.mapInArrow(nodes, PARTS), "trie-parts")
    split = parts.filter("start is not null").repartition("start", "depth").sortWithinPartitions("start", "depth", "part")
    split = materialize(split.mapInPandas(join_parts, JOINED), "split-nodes")
    whole = parts.filter("start is null").withColumn("ends_sha256", F.sha2("ends", 256)).select(*split.columns)
    parents = split.select(F.col("start").alias("parent_start"), (F.col("depth") + 1).alias("depth"),
                           F.col("conv_id").alias("parent"))
    return whole.union(split).join(parents, ["parent_start", "depth"], "left").select(
        "conv_id", "depth", F.coalesce("parent", "parent_conv_id").alias("parent_conv_id"), *SUMS, "ends_sha256")
