"""Connected groups from links, and links from buckets of likely partners.

Nothing here collects ids to Spark's driver or puts a whole bucket into one task: each step is a
join or an aggregation that can be combined before the shuffle and split when skewed.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.llm.tables import materialize

# A key with one in so many rows is too frequent for one task; there are at most so many of them.
FREQUENT_SHARE = 2000


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in the undirected ``links`` (a, b); component is the smallest id reachable.

    Alternates two contractions until nothing changes: every id hands its larger neighbours, then
    its smaller ones, to its smallest neighbour. The number of rounds grows with the logarithm of
    the number of ids. Loops and repeated links are harmless.
    """
    edges = materialize(links.filter("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = _fingerprint(edges)
    while before[0]:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        larger = materialize(larger, "larger-links")
        lowest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a <> b")
        edges = materialize(smaller.union(lowest.select("a", F.col("m").alias("b"))).distinct(), "links")
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())


def shared_buckets(buckets: DataFrame) -> DataFrame:
    """Rows of ``buckets`` (key, id) whose key has more than one id."""
    shared = buckets.groupBy("key").agg(F.min("id").alias("lo"), F.max("id").alias("hi")).filter("lo < hi")
    return buckets.join(shared.select("key"), "key")


def link_buckets(buckets: DataFrame, verify: Callable[[DataFrame], DataFrame],
                 comparable: Callable[[Column, Column], Column],
                 first_key: Callable[[Column, Column], Column] | None = None,
                 traits: DataFrame | None = None) -> DataFrame:
    """Groups (id, component) of the ids that ``verify`` links among those sharing a bucket; see :func:`bucket_links`."""
    groups = bucket_links(buckets, verify, comparable, first_key, traits)[1]
    return groups if groups is not None else buckets.sparkSession.createDataFrame([], "id long, component long")


def bucket_links(buckets: DataFrame, verify: Callable[[DataFrame], DataFrame],
                 comparable: Callable[[Column, Column], Column],
                 first_key: Callable[[Column, Column], Column] | None = None,
                 traits: DataFrame | None = None) -> tuple[DataFrame | None, DataFrame | None]:
    """Verified links (a, b) among ids sharing a bucket (key, id, traits), and their groups (id, component).

    The links connect all that belongs together but need not be all there are. Both are None where
    no pair came up.

    ``comparable`` tells from the traits of two ids whether a link is possible at all; it is part of the
    joins, so other pairs never become rows. ``verify`` takes distinct pairs (a, b), a < b, and returns
    those that are linked. First every id is compared with one pivot per bucket: the id that shares
    buckets with most others, as the original of a large group of edited copies does. That joins large
    groups through few pairs. Then all pairs are compared that share a bucket and still lie in
    different groups. So each pair that shares a bucket is either examined or already connected. With ``first_key``, the
    first key that the traits share, a pair comes up in that bucket only. Wide traits can come as a table
    (id, traits) of their own: then they are not stored with each bucket but attached for the comparisons.
    """
    def with_traits(rows: DataFrame) -> DataFrame:
        return rows if traits is None else rows.join(traits, "id")

    crowd = buckets.groupBy("key").agg(F.count("*").alias("crowd"))
    partners = buckets.join(crowd, "key").groupBy("id").agg(F.sum("crowd").alias("partners"))
    buckets = materialize(buckets.join(partners, "id"), "ranked-buckets")
    groups, links, tested = None, None, None
    for pivots in (True, False):
        if groups is None:
            members = buckets.withColumn("group", F.col("id"))
        else:
            members = buckets.join(groups, "id", "left").withColumn("group", F.coalesce("component", "id"))
        mixed = members.groupBy("key").agg(
            F.min("group").alias("lo"), F.max("group").alias("hi"),
            F.min(F.struct(-F.col("partners"), "id", "group")).alias("pivot")).filter("lo < hi")
        if pivots:
            pivot = mixed.select("key", F.col("pivot.id").alias("other_id"), F.col("pivot.group").alias("other_group"))
            source, on = (buckets, ["key", "other_id"]) if traits is None else (traits, ["other_id"])
            others = pivot.join(source.withColumnsRenamed({"id": "other_id", "traits": "other_traits"}).select(
                *on, "other_traits"), on)
            members = with_traits(members)
            chosen = F.col("group") != F.col("other_group")
        else:
            members = with_traits(members.join(mixed.select("key"), "key")).select("key", "id", "traits", "group")
            members = materialize(members, "open-buckets")
            others = members.toDF("key", *[f"other_{c}" for c in ("id", "traits", "group")])
            chosen = F.col("group") < F.col("other_group")
            if first_key:
                chosen &= F.col("key") == first_key(F.col("traits"), F.col("other_traits"))
        near = members.join(others.withColumnRenamed("key", "other_key"), (F.col("key") == F.col("other_key")) & chosen
                            & comparable(F.col("traits"), F.col("other_traits")))
        pairs = near.select(F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b")).distinct()
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti")
        pairs = materialize(pairs, "pairs")
        if not pairs.isEmpty():
            found = materialize(verify(pairs).select("a", "b"), "verified")
            links = found if links is None else links.union(found)
            tested = pairs if tested is None else tested.union(pairs)
            groups = materialize(components(links), "groups")
        elif groups is None:
            break
    return links, groups


def representatives(links: DataFrame) -> DataFrame:
    """(id, kept) for ids that a link (a, b) ties to one that stays; ids not listed stay.

    The id with the most links stays and its neighbours go, then the same among the rest, until no
    link is left. So no two linked ids stay, and each id that goes is linked to one that stays.
    """
    links = links.select("a", "b").distinct()
    rounds = []
    while not links.isEmpty():
        both = materialize(links.union(links.select("b", "a")), "open-links")
        rank = both.groupBy("a").agg(F.struct(F.count("*").alias("n"), F.col("a").alias("id")).alias("rank"))
        best = both.join(rank.select(F.col("a").alias("b"), "rank"), "b").groupBy("a").agg(F.max("rank").alias("best"))
        kept = rank.join(best, "a").filter(F.col("rank") > F.col("best")).select(F.col("a").alias("kept"))
        gone = materialize(both.join(kept, both["a"] == kept["kept"]).groupBy(F.col("b").alias("id")).agg(
            F.min("kept").alias("kept")), "replaced")
        rounds.append(gone)
        links = links.join(gone.select(F.col("id").alias("a")), "a", "left_anti").join(
            gone.select(F.col("id").alias("b")), "b", "left_anti").select("a", "b")
        links = materialize(links, "links-left")
    return reduce(DataFrame.union, rounds) if rounds else links.toDF("id", "kept")


def join_frequent(rows: DataFrame, counted: DataFrame, key: str) -> DataFrame:
    """Inner join of ``rows`` with ``counted``, which has the number of rows of each ``key`` as ``times``.

    Keys that hold a fixed share of the rows, a limited number, are broadcast, so no task gets all their rows.
    """
    frequent = F.col("times") * FREQUENT_SHARE >= rows.count()
    hot = F.broadcast(counted.filter(frequent))
    return rows.join(hot, key).unionByName(
        rows.join(hot.select(key), key, "left_anti").join(counted.filter(~frequent), key))
