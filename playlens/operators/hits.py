"""Hits of a recommender in a held-out split, and dense ranks over them.

Dense ranks are computed on the distinct values first: ranking the distinct (group, value)
pairs and joining the rank back means a user with many repeated hits, or a global ranking over
all hits, never sorts every hit row in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlens.operators.indexing import dense_index

_HITS_CTE = """ul AS (SELECT user_id, CAST(row_number() OVER (ORDER BY rows DESC, user_id) - 1 AS INTEGER) AS user_label
            FROM (SELECT user_id, COUNT(*) AS rows FROM plays_train WHERE user_id IS NOT NULL GROUP BY user_id)),
     tl AS (SELECT track_id, CAST(row_number() OVER (ORDER BY track_id) - 1 AS INTEGER) AS track_label FROM track_meta),
     tr AS (SELECT tl.track_label, p.count FROM plays_train p JOIN ul USING (user_id) JOIN tl USING (track_id)),
     pop AS (SELECT CAST(row_number() OVER (ORDER BY total DESC, track_label) AS INTEGER) AS position, track_label, total
             FROM (SELECT track_label, SUM(count)::BIGINT AS total FROM tr WHERE count IS NOT NULL GROUP BY track_label)
             ORDER BY total DESC, track_label LIMIT {k}),
     hits AS (SELECT ul.user_label, tl.track_label, pop.position, pop.total AS score, CAST(p.count AS BIGINT) AS count
              FROM plays_test p JOIN ul USING (user_id) JOIN tl USING (track_id) JOIN pop USING (track_label))"""

REC_HITS_SQL = """
-- test rows whose track is on the popularity list, with its position and train total
WITH {ctes}
SELECT user_label, track_label, position, score, count FROM hits
""".replace("{ctes}", _HITS_CTE)

HIT_RANKS_GLOBAL_SQL = """
-- dense ranks of all hits by score and by true count (nulls last)
WITH {ctes}
SELECT user_label, track_label,
       CAST(dense_rank() OVER (ORDER BY score DESC) AS INTEGER) AS score_rank,
       CAST(dense_rank() OVER (ORDER BY count DESC NULLS LAST) AS INTEGER) AS count_rank
FROM hits
""".replace("{ctes}", _HITS_CTE)

HIT_RANKS_PER_USER_SQL = """
-- dense ranks of each listener's hits by score and by true count (nulls last)
WITH {ctes}
SELECT user_label, track_label,
       CAST(dense_rank() OVER (PARTITION BY user_label ORDER BY score DESC) AS INTEGER) AS score_rank,
       CAST(dense_rank() OVER (PARTITION BY user_label ORDER BY count DESC NULLS LAST) AS INTEGER) AS count_rank
FROM hits
""".replace("{ctes}", _HITS_CTE)


def shared_list_hits(labeled_eval: DataFrame, shared: DataFrame, item_col: str = "track_label",
                     score_col: str = "total") -> DataFrame:
    """Evaluation rows whose item is on a list given to every user (repeated rows repeat):
    (user_label, track_label, position, score, count). The list has k rows and is broadcast."""
    lst = F.broadcast(shared.select(item_col, "position", F.col(score_col).alias("score")))
    return labeled_eval.join(lst, item_col).select(
        "user_label", item_col, "position", "score", F.col("count").cast("bigint").alias("count"))


def dense_rank_desc(df: DataFrame, value_col: str, out_col: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add ``out_col`` = dense rank of ``value_col`` descending (nulls last) within ``group_cols``
    (over all rows when empty)."""
    group_cols = list(group_cols)
    values = df.select(*group_cols, value_col).distinct()
    order = [F.col(value_col).desc_nulls_last()]
    if group_cols:
        ranked = values.withColumn(
            out_col, F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order)).cast("int"))
    else:
        ranked = dense_index(values, order, out_col).withColumn(out_col, (F.col(out_col) + 1).cast("int"))
    keys = group_cols + [value_col]
    ranks = ranked.select(*[F.col(k).alias(f"_r_{k}") for k in keys], out_col)
    cond = [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys]
    return df.join(ranks, cond, "left").select(*df.columns, out_col)
