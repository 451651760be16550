"""Mix document sources to target weights.

Each source's documents fall into blocks. A source gives as many blocks as its target needs:
whole passes over all its blocks in a permuted order, then a part of one more pass. A binary tree
splits these block quotas among the output shards by multivariate hypergeometric draws, so every
shard gets a random but exact share of every source; shards take disjoint runs of the permuted
blocks and shuffle their documents locally.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlens.llm.tables import materialize

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
BLOCKS = 4096
SHARDS = 64
SEED = 17
# Documents from which the last words of a source's target are picked to measure, and how many words that are.
FILL_DOCUMENTS = 1000
FILL_WORDS = 1 << 17


def target_sizes(sizes: Sequence[int], weights: Sequence[float], max_repeats: float) -> list[float]:
    """Share the sum of ``sizes`` by ``weights``; what exceeds ``max_repeats`` times a size is shared again."""
    sizes, weights = np.asarray(sizes, float), np.asarray(weights, float)
    targets, open_ = np.zeros(len(sizes)), np.ones(len(sizes), bool)
    while open_.any():
        rest = sizes.sum() - targets[~open_].sum()
        share = rest * weights / weights[open_].sum()
        over = open_ & (share > max_repeats * sizes)
        if not over.any():
            targets[open_] = share[open_]
            break
        targets[over], open_ = max_repeats * sizes[over], open_ & ~over
    return targets.tolist()


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Deal ``quotas`` blocks per source to ``shards``: a row per shard, summing to ``quotas``."""
    if shards == 1:
        return quotas[None, :]
    total, half = int(quotas.sum()), shards // 2
    left = quotas * 0 if not total else rng.multivariate_hypergeometric(
        quotas, total * half // shards, method="marginals")
    return np.concatenate([split_quotas(left, half, rng), split_quotas(quotas - left, shards - half, rng)])


def nearest_sum(sizes: Sequence[int], wanted: int) -> list[int]:
    """Positions of ``sizes`` whose sum comes nearest to ``wanted``, exactly, by the set of all reachable sums."""
    # Bit s of a number says whether the sizes so far reach the sum s.
    reached, mask = [1], (1 << 2 * wanted + 1) - 1
    for size in sizes:
        reached.append((reached[-1] | reached[-1] << size) & mask)
    below = (reached[-1] & ((1 << wanted + 1) - 1)).bit_length() - 1
    above = reached[-1] >> wanted
    above = wanted + (above & -above).bit_length() - 1 if above else below
    total, chosen = below if wanted - below <= above - wanted or above < wanted else above, []
    for i in range(len(sizes) - 1, -1, -1):
        if not reached[i] >> total & 1:
            chosen.append(i)
            total -= sizes[i]
    return chosen


def _best_fill(rows: pd.DataFrame) -> pd.DataFrame:
    """Choose documents for what is left of the source's target: in random order first, the last ones to measure."""
    left, chosen, rest = round(rows["missing"].iloc[0]), [], []
    rows = rows[rows["size"] > 0].sort_values("id").sample(frac=1, random_state=SEED)
    for doc, size in zip(rows["id"].tolist(), rows["size"].tolist()):
        if left > FILL_WORDS and size <= left:
            left -= size
            chosen.append(doc)
        elif len(rest) < FILL_DOCUMENTS:
            rest.append((doc, size))
    chosen += [rest[i][0] for i in nearest_sum([size for _, size in rest], left)]
    return pd.DataFrame({"id": np.array(chosen, np.int64)})


def plan_mix(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS, shards: int = SHARDS,
             seed: int = SEED) -> DataFrame:
    """One row per document: id, size, source_size, target and ``shards``, the shard of each time it is taken.

    Size counts words; a null text has none. Sources in code-point order, null last, take the
    ``weights`` in turn. No document is taken more than ``max_repeats`` times. The same documents
    and seed give the same plan. Ids are unique integers; the list of sources fits the driver.
    """
    spark = docs.sparkSession
    sized = materialize(docs.select(
        F.col(id_col).cast("long").alias("id"), F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col).cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))
        .cast("long").alias("size")), "document-sizes")
    sources = sorted(sized.groupBy("source").agg(F.sum("size")).collect(), key=lambda r: (r[0] is None, r[0] or ""))
    if not sources:
        return spark.createDataFrame(
            [], "id long, size long, source_size long, target double, shards array<int>").withColumnRenamed("id", id_col)
    sizes = [r[1] for r in sources]
    targets = target_sizes(sizes, [weights[i % len(weights)] for i in range(len(sources))], max_repeats)
    passes = [min(max_repeats, int((t + 1e-6) // s)) if s else 0 for t, s in zip(targets, sizes)]
    totals = spark.createDataFrame(
        [(i, r[0], s, t, p, t - p * s) for i, (r, s, t, p) in enumerate(zip(sources, sizes, targets, passes))],
        "source_no int, source string, source_size long, target double, passes int, part double")
    same_source = sized["source"].eqNullSafe(totals["source"])
    placed = sized.join(F.broadcast(totals), same_source).drop(sized["source"]).withColumn(
        "block", F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(BLOCKS)).cast("int"))

    # Blocks in permuted order; those that end well within the source's part of a pass are taken once more.
    order = F.xxhash64("source_no", "block", F.lit(seed))
    blocks = placed.groupBy("source_no", "block", "passes", "part").agg(
        F.sum("size").alias("words"), F.count("*").alias("documents"))
    in_order = Window.partitionBy("source_no").orderBy("order", "block")
    blocks = blocks.withColumn("order", order).withColumns({
        "until": F.sum("words").over(in_order), "rank": F.row_number().over(in_order),
        "before": F.sum("documents").over(in_order) - F.col("documents")})
    boundary = F.max(F.when(F.col("until") <= F.col("part"), F.col("before") + F.col("documents")))
    boundary = F.coalesce(boundary.over(Window.partitionBy("source_no")), F.lit(0))
    blocks = blocks.withColumn("boundary", boundary).withColumn("whole", (F.col("until") <= F.col("part")) & (
        F.col("before") + F.col("documents") + FILL_DOCUMENTS // 2 <= F.col("boundary")))
    blocks = materialize(blocks, "mix-blocks")
    missing = blocks.groupBy("source_no").agg(
        (F.max("part") - F.coalesce(F.max(F.when(F.col("whole"), F.col("until"))), F.lit(0))).alias("missing"))
    # The blocks around the boundary fill the rest: so many that they hold enough documents.
    around = blocks.filter(~F.col("whole") & (F.col("before") < F.col("boundary") + FILL_DOCUMENTS))
    near = placed.join(around.select("source_no", "block"), ["source_no", "block"]).select("source_no", "id", "size")
    fill = near.join(missing.filter("missing > 0"), "source_no").groupBy("source_no").applyInPandas(_best_fill, "id long")

    # Every source's sequence of drawn blocks is cut into runs, one per shard.
    counts = {r[0]: (r[1], r[2]) for r in blocks.groupBy("source_no").agg(
        F.count("*"), F.count_if("whole")).collect()}
    quotas = np.array([passes[i] * counts[i][0] + counts[i][1] for i in range(len(sources))], np.int64)
    runs = np.cumsum(split_quotas(quotas, shards, np.random.default_rng(seed)), axis=0)
    bounds = spark.createDataFrame([(i, counts[i][0], runs[:, i].tolist()) for i in range(len(sources))],
                                   "source_no int, blocks long, bounds array<long>")
    drawn = F.expr("transform(sequence(0, passes), p -> p * blocks + rank - 1)")
    drawn = F.when(F.col("whole"), drawn).otherwise(F.slice(drawn, F.lit(1), F.col("passes")))
    dealt = blocks.join(F.broadcast(bounds), "source_no").select("source_no", "block", F.transform(
        drawn, lambda at: F.size(F.filter("bounds", lambda b: b <= at))).alias("shards"))
    last = F.array(F.pmod(F.xxhash64("id", F.lit(seed + 1)), F.lit(shards)).cast("int"))
    return (placed.join(dealt, ["source_no", "block"]).join(fill.withColumn("extra", F.lit(True)), "id", "left")
            .select(F.col("id").alias(id_col), "size", "source_size", "target",
                    F.when(F.col("extra"), F.concat("shards", last)).otherwise(F.col("shards")).alias("shards")))


def mixed_documents(docs: DataFrame, *, id_col: str = "doc_id", seed: int = SEED, **options) -> DataFrame:
    """The mix itself: each document once per time it is taken, with its ``mix_shard``, shuffled within shards.

    Options are those of :func:`plan_mix`. Existing columns of the name mix_shard are replaced.
    """
    plan = plan_mix(docs, id_col=id_col, seed=seed, **options)
    taken = plan.select(id_col, F.posexplode("shards").alias("_turn", "_shard"))
    return (docs.drop("mix_shard").join(taken, id_col).repartition("_shard", F.pmod(F.xxhash64(id_col), F.lit(16)))
            .sortWithinPartitions("_shard", F.xxhash64(id_col, "_turn", F.lit(seed)))
            .withColumnRenamed("_shard", "mix_shard").drop("_turn"))
