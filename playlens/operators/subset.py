"""Smaller train sets: positional tail, reproducible user samples, random samples.

The train split stores full histories first and the kept part of the evaluation listeners'
histories last, so "the last N rows" keeps every evaluation listener. The positional tail is
found without sorting the table: a histogram of positions in coarse buckets locates the bucket
holding the N-th row from the end, a histogram of that one bucket locates the exact cut
position, and the tail is then a plain range filter on the position (pushed into the scan).
Rows sharing a position are copies, so at the cut position only as many copies are kept as
still fit into N.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlens.functions.hashing import in_hash_sample
from playlens.operators.joins import lookup_join

# Number of coarse position buckets in the first histogram pass.
TAIL_BUCKETS = 65_536

SAMPLE_HASH_SQL = """
-- all rows of listeners whose md5 bucket (first 8 hex digits mod 1000) is below f = {per_mille}
SELECT user_id, track_id, count FROM plays_train
WHERE user_id IS NOT NULL
  AND CAST(('0x' || substr(md5(user_id), 1, 8)) AS BIGINT) % 1000 < {per_mille}
"""

SUBSET_KEEP_EVAL_USERS_SQL = """
-- evaluation listeners' whole train history plus the hash sample of everybody else
WITH eval_users AS (
  SELECT user_id FROM plays_validation WHERE user_id IS NOT NULL
  UNION SELECT user_id FROM plays_test WHERE user_id IS NOT NULL
)
SELECT t.user_id, t.track_id, t.count FROM plays_train t
WHERE t.user_id IS NOT NULL AND (
  t.user_id IN (SELECT user_id FROM eval_users)
  OR CAST(('0x' || substr(md5(t.user_id), 1, 8)) AS BIGINT) % 1000 < {per_mille})
"""

TAIL_COVERAGE_SQL = """
-- evaluation listeners still present in the last N train rows (by stored position)
WITH ranked AS (
  SELECT user_id, row_number() OVER (ORDER BY __index_level_0__ DESC) AS rn FROM plays_train
), ns AS (SELECT unnest({ns}) AS n),
tail AS (SELECT ns.n, r.user_id FROM ns JOIN ranked r ON r.rn <= ns.n),
val AS (SELECT DISTINCT user_id FROM plays_validation WHERE user_id IS NOT NULL),
tst AS (SELECT DISTINCT user_id FROM plays_test WHERE user_id IS NOT NULL)
SELECT ns.n::BIGINT AS n,
  (SELECT COUNT(*) FROM tail WHERE tail.n = ns.n)::BIGINT AS tail_rows,
  (SELECT COUNT(DISTINCT user_id) FROM tail WHERE tail.n = ns.n)::BIGINT AS tail_users,
  (SELECT COUNT(*) FROM val WHERE user_id IN (SELECT user_id FROM tail WHERE tail.n = ns.n))::BIGINT
    AS validation_users_kept,
  (SELECT COUNT(*) FROM val)::BIGINT AS validation_users,
  (SELECT COUNT(*) FROM tst WHERE user_id IN (SELECT user_id FROM tail WHERE tail.n = ns.n))::BIGINT
    AS test_users_kept,
  (SELECT COUNT(*) FROM tst)::BIGINT AS test_users
FROM ns
"""


@dataclass(frozen=True)
class TailCut:
    """Where the last ``n`` rows begin: all rows above ``position``, plus ``copies_at_cut``
    of the (identical) rows at ``position``. ``position`` is None when the table has at most
    ``n`` rows, in which case the tail is the whole table."""

    n: int
    position: int | None
    copies_at_cut: int
    total_rows: int


def _cuts_in_histogram(hist: DataFrame, key: str, wanted: Sequence[tuple[object, int]],
                       group: str | None = None) -> dict[int, tuple[int, int, int]]:
    """For each (group, n) wanted, the key of the histogram ``hist`` (key, rows[, group]) that
    holds the n-th row counted from the largest key within its group, the rows above it, and
    its own rows. Only one row per wanted cut reaches the driver."""
    order = Window.orderBy(F.col(key).desc()) if group is None else \
        Window.partitionBy(group).orderBy(F.col(key).desc())
    above = order.rowsBetween(Window.unboundedPreceding, -1)
    with_above = hist.withColumn("_above", F.coalesce(F.sum("rows").over(above), F.lit(0)))
    hits = None
    for g, n in wanted:
        cond = (F.col("_above") < F.lit(n)) & (F.col("_above") + F.col("rows") >= F.lit(n))
        if group is not None:
            cond = cond & (F.col(group) == F.lit(g))
        hits = cond if hits is None else hits | cond
    cols = [key, "_above", "rows"] + ([group] if group is not None else [])
    found = with_above.filter(hits).select(*cols).collect()
    out = {}
    for i, (g, n) in enumerate(wanted):
        for row in found:
            if (group is None or row[3] == g) and row[1] < n <= row[1] + row[2]:
                out[i] = (int(row[0]), int(row[1]), int(row[2]))
                break
    return out


def tail_cuts(df: DataFrame, ns: Sequence[int], position_col: str = "position") -> list[TailCut]:
    """Locate the cuts for the last ``n`` rows of ``df`` by ``position_col``, for every n at once.

    Three passes whatever the number of cuts: row count and position range; a histogram of
    positions in at most TAIL_BUCKETS buckets (so the window accumulating bucket sizes is
    bounded), which gives each cut's bucket; and a histogram of exact positions inside only
    those buckets.
    """
    ns = [int(n) for n in ns]
    if any(n < 0 for n in ns):
        raise ValueError("n must be non-negative")
    stats = df.agg(F.count(F.lit(1)).alias("rows"), F.min(position_col).alias("lo"),
                   F.max(position_col).alias("hi")).collect()[0]
    total = int(stats["rows"])
    cuts: list[TailCut | None] = [None] * len(ns)
    open_ = []
    for i, n in enumerate(ns):
        if total <= n:
            cuts[i] = TailCut(n, None, 0, total)
        elif n == 0:
            cuts[i] = TailCut(n, int(stats["hi"]) + 1, 0, total)
        else:
            open_.append(i)
    if open_:
        lo, hi = int(stats["lo"]), int(stats["hi"])
        width = max(1, -(-(hi - lo + 1) // TAIL_BUCKETS))
        bucket = F.floor((F.col(position_col) - F.lit(lo)) / F.lit(width)).cast("bigint")
        coarse = df.groupBy(bucket.alias("_bucket")).agg(F.count(F.lit(1)).alias("rows"))
        located = _cuts_in_histogram(coarse, "_bucket", [(None, ns[i]) for i in open_])
        buckets = sorted({located[j][0] for j in range(len(open_))})
        inside = (df.filter(bucket.isin(buckets))
                  .groupBy(bucket.alias("_bucket"), F.col(position_col).alias("_pos"))
                  .agg(F.count(F.lit(1)).alias("rows")))
        wanted = [(located[j][0], ns[i] - located[j][1]) for j, i in enumerate(open_)]
        exact = _cuts_in_histogram(inside, "_pos", wanted, group="_bucket")
        for j, i in enumerate(open_):
            pos, above_in_bucket, rows_at = exact[j]
            remaining = ns[i] - located[j][1] - above_in_bucket
            cuts[i] = TailCut(ns[i], pos, min(rows_at, remaining), total)
    return cuts


def tail_cut(df: DataFrame, n: int, position_col: str = "position") -> TailCut:
    """Locate the cut for the last ``n`` rows of ``df`` by ``position_col``."""
    return tail_cuts(df, [n], position_col)[0]


def tail_rows(df: DataFrame, n: int, position_col: str = "position") -> DataFrame:
    """The ``n`` rows of ``df`` with the highest positions (all rows if fewer), copies kept."""
    cut = tail_cut(df, n, position_col)
    if cut.position is None:
        return df
    above = df.filter(F.col(position_col) > F.lit(cut.position))
    if cut.copies_at_cut == 0:
        return above
    at_cut = df.filter(F.col(position_col) == F.lit(cut.position)).limit(cut.copies_at_cut)
    return above.unionByName(at_cut)


def tail_coverage(train: DataFrame, validation: DataFrame, test: DataFrame, ns: Sequence[int],
                  position_col: str = "position") -> DataFrame:
    """For each n: size of the last-n tail of train and how many evaluation listeners it keeps.

    A listener is in the tail exactly when its last train row lies at or above the cut (rows at
    one position are copies, so a cut between copies keeps the listener), so one aggregation
    of each listener's last position answers every n.
    """
    cuts = tail_cuts(train, ns, position_col)
    last_pos = (train.filter(F.col("user_id").isNotNull())
                .groupBy("user_id").agg(F.max(position_col).alias("_last")))

    def kept(c: TailCut):
        if c.position is None:
            return F.lit(True)
        if c.copies_at_cut == 0:
            return F.col("_last") > F.lit(c.position)
        return F.col("_last") >= F.lit(c.position)

    val_users = validation.filter(F.col("user_id").isNotNull()).select("user_id").distinct()
    test_users = test.filter(F.col("user_id").isNotNull()).select("user_id").distinct()
    flagged = (last_pos.select("user_id", "_last", *[kept(c).alias(f"_k{i}") for i, c in enumerate(cuts)])
               .join(val_users.withColumn("_val", F.lit(True)), "user_id", "full")
               .join(test_users.withColumn("_test", F.lit(True)), "user_id", "full"))
    aggs = []
    for i, _ in enumerate(cuts):
        k = F.coalesce(F.col(f"_k{i}"), F.lit(False))
        aggs += [
            F.sum(F.when(k & F.col("_last").isNotNull(), 1).otherwise(0)).alias(f"tu{i}"),
            F.sum(F.when(k & F.col("_last").isNotNull() & F.col("_val").isNotNull(), 1).otherwise(0)).alias(f"vk{i}"),
            F.sum(F.when(k & F.col("_last").isNotNull() & F.col("_test").isNotNull(), 1).otherwise(0)).alias(f"tk{i}"),
        ]
    aggs += [F.count("_val").alias("vu"), F.count("_test").alias("su")]
    one = flagged.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c.n).cast("bigint").alias("n"),
            F.lit(min(c.n, c.total_rows)).cast("bigint").alias("tail_rows"),
            F.col(f"tu{i}").cast("bigint").alias("tail_users"),
            F.col(f"vk{i}").cast("bigint").alias("validation_users_kept"),
            F.col("vu").cast("bigint").alias("validation_users"),
            F.col(f"tk{i}").cast("bigint").alias("test_users_kept"),
            F.col("su").cast("bigint").alias("test_users"),
        )
        for i, c in enumerate(cuts)
    ]
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def sample_hash(plays: DataFrame, per_mille: int) -> DataFrame:
    """Every row of the listeners whose id hashes into the first ``per_mille`` thousandths."""
    return plays.filter(in_hash_sample("user_id", per_mille)).select("user_id", "track_id", "count")


def subset_keep_eval_users(train: DataFrame, validation: DataFrame, test: DataFrame,
                           per_mille: int) -> DataFrame:
    """Train rows of every validation and test listener plus the hash sample of the others.

    Each qualifying stored row appears once; rows with a null user_id are dropped.
    """
    eval_users = (validation.select("user_id").unionByName(test.select("user_id"))
                  .filter(F.col("user_id").isNotNull()).distinct()
                  .withColumn("_eval", F.lit(True)))
    flagged = lookup_join(train.filter(F.col("user_id").isNotNull()), eval_users, "user_id", how="left")
    return (flagged.filter(F.col("_eval").isNotNull() | in_hash_sample("user_id", per_mille))
            .select("user_id", "track_id", "count"))


def bernoulli_sample(plays: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction`` (seeded)."""
    return plays.sample(withReplacement=False, fraction=fraction, seed=seed)
