"""Error analysis: how recommendations distribute over an item attribute (tag, decade, artist)
compared with what users really played.

Pairs are first reduced to a weight per item (how many (user, item) pairs name the item), so
the join with the attribute table and the final grouping run over items, not over pairs. A
list shared by every user weighs each of its items by the number of users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BIAS_CTE = """ul AS (SELECT user_id, CAST(row_number() OVER (ORDER BY rows DESC, user_id) - 1 AS INTEGER) AS user_label
            FROM (SELECT user_id, COUNT(*) AS rows FROM plays_train WHERE user_id IS NOT NULL GROUP BY user_id)),
     tl AS (SELECT track_id, CAST(row_number() OVER (ORDER BY track_id) - 1 AS INTEGER) AS track_label FROM track_meta),
     tr AS (SELECT ul.user_label, tl.track_label, p.count FROM plays_train p JOIN ul USING (user_id) JOIN tl USING (track_id)),
     pop AS (SELECT track_label FROM (SELECT track_label, SUM(count) AS total FROM tr WHERE count IS NOT NULL
             GROUP BY track_label) ORDER BY total DESC, track_label LIMIT {k}),
     truth AS (SELECT DISTINCT ul.user_label, tl.track_label FROM plays_test p JOIN ul USING (user_id) JOIN tl USING (track_id)
               WHERE ul.user_label IN (SELECT user_label FROM tr)),
     users AS (SELECT DISTINCT user_label FROM truth),
     rec AS (SELECT u.user_label, p.track_label FROM users u, pop p)"""

_BIAS_SELECT = """
SELECT {attr}, rec_pairs::BIGINT AS rec_pairs, truth_pairs::BIGINT AS truth_pairs,
       rec_pairs / (SELECT COUNT(*) FROM rec) AS rec_share, truth_pairs / (SELECT COUNT(*) FROM truth) AS truth_share,
       CASE WHEN truth_pairs = 0 THEN NULL
            ELSE (rec_pairs / (SELECT COUNT(*) FROM rec)) / (truth_pairs / (SELECT COUNT(*) FROM truth)) END AS ratio
FROM (SELECT {attr}, SUM(r) AS rec_pairs, SUM(t) AS truth_pairs FROM (
        SELECT a.{attr}, 1 AS r, 0 AS t FROM rec JOIN attrs a USING (track_label)
        UNION ALL SELECT a.{attr}, 0, 1 FROM truth JOIN attrs a USING (track_label)) GROUP BY {attr})
"""

TAG_BIAS_SQL = ("-- share of each tag among recommended pairs against played pairs (test, popularity lists)\n"
                "WITH " + _BIAS_CTE + """,
     attrs AS (SELECT DISTINCT tl.track_label, g.tag FROM track_tags g JOIN tl USING (track_id) WHERE g.tag IS NOT NULL)"""
                + _BIAS_SELECT.replace("{attr}", "tag"))

YEAR_BIAS_SQL = ("-- share of each release decade among recommended pairs against played pairs\n"
                 "WITH " + _BIAS_CTE + """,
     attrs AS (SELECT tl.track_label, CASE WHEN m.year = 0 THEN NULL ELSE CAST(floor(m.year / 10) * 10 AS INTEGER) END
               AS decade FROM track_meta m JOIN tl USING (track_id))"""
                 + _BIAS_SELECT.replace("{attr}", "decade"))

ARTIST_BIAS_SQL = ("-- share of each artist among recommended pairs against played pairs\n"
                   "WITH " + _BIAS_CTE + """,
     attrs AS (SELECT tl.track_label, m.artist_id FROM track_meta m JOIN tl USING (track_id))"""
                   + _BIAS_SELECT.replace("{attr}", "artist_id"))


def share_bias(rec_weights: DataFrame, truth_weights: DataFrame, item_attrs: DataFrame,
               attr_col: str, item_col: str = "track_label") -> DataFrame:
    """(attr, rec_pairs, truth_pairs, rec_share, truth_share, ratio).

    ``rec_weights`` and ``truth_weights`` are (item, pairs) tables; shares divide by all pairs
    of the side (items without the attribute included); ratio is null when truth_share is 0.
    ``item_attrs`` holds distinct (item, attr) rows; a null attr is a group of its own.
    """
    rec_total = rec_weights.agg(F.sum("pairs")).first()[0] or 0
    truth_total = truth_weights.agg(F.sum("pairs")).first()[0] or 0
    sides = (rec_weights.select(item_col, F.col("pairs").alias("_r"), F.lit(0).cast("bigint").alias("_t"))
             .unionByName(truth_weights.select(item_col, F.lit(0).cast("bigint").alias("_r"),
                                               F.col("pairs").alias("_t"))))
    per_attr = (sides.join(item_attrs, item_col)
                .groupBy(attr_col).agg(F.sum("_r").cast("bigint").alias("rec_pairs"),
                                       F.sum("_t").cast("bigint").alias("truth_pairs")))
    nan = F.lit(float("nan"))
    rec_share = F.col("rec_pairs") / F.lit(rec_total) if rec_total else nan
    truth_share = F.col("truth_pairs") / F.lit(truth_total) if truth_total else nan
    return per_attr.select(
        attr_col, "rec_pairs", "truth_pairs",
        rec_share.cast("double").alias("rec_share"), truth_share.cast("double").alias("truth_share"),
        F.when(F.col("truth_pairs") == 0, F.lit(None).cast("double"))
        .otherwise(rec_share / truth_share).cast("double").alias("ratio"))


def pair_weights(pairs: DataFrame, item_col: str = "track_label") -> DataFrame:
    """(item, pairs): number of (user, item) pairs per item."""
    return pairs.groupBy(item_col).agg(F.count(F.lit(1)).cast("bigint").alias("pairs"))


def shared_list_weights(shared: DataFrame, n_users: int, item_col: str = "track_label") -> DataFrame:
    """(item, pairs) for a list given to every one of ``n_users`` users."""
    return shared.select(item_col, F.lit(int(n_users)).cast("bigint").alias("pairs"))
