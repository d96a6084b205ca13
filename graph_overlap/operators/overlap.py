"""Shared members of two users' neighbour sets.

For a pair (a, b) the shared members are N(a) ∩ N(b). Only the smaller of the
two sets travels to the other one, as one array per pair, and the two are
intersected there. A set of more than ``LONG_LIST`` members never becomes an
array, or a celebrity's list would be searched anew for each of its pairs:
its pairs look up the members of their smaller set one by one, in the arc
table keyed by (user, member). The cost is the sum over pairs of
min(|N(a)|, |N(b)|), which stays near-linear on social graphs (Chiba and
Nishizeki, 1985; Suri and Vassilvitskii, 2011).

Arrays are joined by users of bounded degree and lookups by (user, member);
neither key is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graph_overlap.sources.storage import checkpointed, stored_by

#: Longer lists are looked up member by member.
LONG_LIST = 1000


def distinct_arcs(arcs: DataFrame) -> DataFrame:
    """The set of directed arcs ``user_id -> friend_id`` (NULL friends dropped)."""
    return (
        arcs.select("user_id", "friend_id")
        .where(F.col("friend_id").isNotNull() & F.col("user_id").isNotNull())
        .distinct()
    )


def set_sizes(nbr: DataFrame) -> DataFrame:
    """``user_id, degree``: the size of each user's set in ``nbr``."""
    return nbr.groupBy("user_id").agg(F.count("*").alias("degree"))


def listed_pairs(nbr: DataFrame, sizes: DataFrame | None = None) -> DataFrame:
    """Every unordered pair listed by at least one side, from a set of arcs.

    Returns ``user_a <= user_b``, ``sides`` (1 or 2 listing directions; a
    self-loop has 1), ``reciprocated`` (two different users listing each
    other) and, when ``sizes`` is given, ``deg_a`` and ``deg_b``.
    """
    src = nbr
    if sizes is not None:
        src = nbr.join(sizes, "user_id")
    a = F.least("user_id", "friend_id")
    b = F.greatest("user_id", "friend_id")
    aggs = [F.count("*").alias("sides")]
    if sizes is not None:
        aggs += [
            F.max(F.when(F.col("user_id") == a, F.col("degree"))).alias("deg_a"),
            F.max(F.when(F.col("user_id") != a, F.col("degree"))).alias("deg_b"),
        ]
    grouped = src.groupBy(a.alias("user_a"), b.alias("user_b")).agg(*aggs)
    return grouped.withColumn(
        "reciprocated", (F.col("sides") == 2) & (F.col("user_a") != F.col("user_b"))
    )


def stored_pairs(nbr: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The arc set, stored by user, and its pairs with their users' set sizes.

    Both feed several branches. With the arcs stored by user, counting a
    user's arcs, attaching the counts and gathering a user's set need no
    shuffle of the arcs.
    """
    nbr = stored_by(nbr.select("user_id", "friend_id"), "user_id", "arc_sets")
    return nbr, checkpointed(listed_pairs(nbr, set_sizes(nbr)), "listed_pairs")


def attach_sizes(pairs: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add ``deg_a`` and ``deg_b`` (0 when a user has no set) to pairs."""
    sa = sizes.select(F.col("user_id").alias("user_a"), F.col("degree").alias("deg_a"))
    sb = sizes.select(F.col("user_id").alias("user_b"), F.col("degree").alias("deg_b"))
    return (
        pairs.join(sa, "user_a", "left")
        .join(sb, "user_b", "left")
        .fillna(0, ["deg_a", "deg_b"])
    )


def intersected(pairs: DataFrame, lists: DataFrame) -> DataFrame:
    """``user_a, user_b, mutual_ids``: what the lists ``smaller`` and ``larger`` of each pair have in common, ascending.

    ``lists`` has ``key, ids``, where no ID occurs twice in ``ids``. Pairs that lack a list are left out.
    """
    smaller = lists.select(F.col("key").alias("smaller"), F.col("ids").alias("carried"))
    larger = lists.select(F.col("key").alias("larger"), "ids")
    carried = pairs.select("user_a", "user_b", "smaller", "larger").join(smaller, "smaller").drop("smaller")
    return carried.join(larger, "larger").select(
        "user_a", "user_b", F.sort_array(F.array_intersect("carried", "ids")).alias("mutual_ids")
    )


def _by_size(pairs: DataFrame, nbr: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The shared lists of pairs without a long set; for the others each ``member`` of the smaller set, ``found`` or not."""
    a_smaller = F.struct("deg_a", "user_a") <= F.struct("deg_b", "user_b")
    oriented = pairs.select(
        "user_a",
        "user_b",
        F.when(a_smaller, F.col("user_a")).otherwise(F.col("user_b")).alias("smaller"),
        F.when(a_smaller, F.col("user_b")).otherwise(F.col("user_a")).alias("larger"),
        (F.greatest("deg_a", "deg_b") > LONG_LIST).alias("long"),
    )
    long_sets = set_sizes(nbr).where(F.col("degree") > LONG_LIST).select("user_id")
    lists = (
        nbr.join(long_sets, "user_id", "left_anti")
        .groupBy(F.col("user_id").alias("key"))
        .agg(F.collect_list("friend_id").alias("ids"))
    )
    scan = nbr.select(F.col("user_id").alias("smaller"), F.col("friend_id").alias("member"))
    lookup = nbr.join(long_sets, "user_id", "left_semi").select(
        F.col("user_id").alias("larger"), F.col("friend_id").alias("member"), F.lit(True).alias("found")
    )
    candidates = oriented.where("long").join(scan, "smaller").join(lookup, ["larger", "member"], "left")
    return intersected(oriented.where("not long"), lists), candidates.select("user_a", "user_b", "member", "found")


def shared_lists(pairs: DataFrame, nbr: DataFrame) -> DataFrame:
    """``user_a, user_b, mutual_ids``: N(user_a) ∩ N(user_b), ascending, also where it is empty.

    Takes what :func:`shared_members` takes; pairs in which a user has no set are left out.
    """
    lists, candidates = _by_size(pairs, nbr)
    found = F.sort_array(F.collect_list(F.when(F.col("found"), F.col("member"))))
    return lists.unionByName(candidates.groupBy("user_a", "user_b").agg(found.alias("mutual_ids")))


def shared_counts(pairs: DataFrame, nbr: DataFrame) -> DataFrame:
    """``user_a, user_b, mutual_count`` for the pairs of :func:`shared_lists`."""
    lists, candidates = _by_size(pairs, nbr)
    counts = lists.select("user_a", "user_b", F.size("mutual_ids").cast("bigint").alias("mutual_count"))
    return counts.unionByName(candidates.groupBy("user_a", "user_b").agg(F.count("found").alias("mutual_count")))


def shared_members(pairs: DataFrame, nbr: DataFrame) -> DataFrame:
    """``user_a, user_b, member`` for every member of N(user_a) ∩ N(user_b).

    ``pairs`` must carry ``user_a, user_b, deg_a, deg_b`` (the set sizes);
    ``nbr`` is the set of arcs ``user_id, friend_id``. Both are read several
    times, so pass written tables where they are costly to work out.
    """
    lists, candidates = _by_size(pairs, nbr)
    members = lists.select("user_a", "user_b", F.explode("mutual_ids").alias("member"))
    return members.unionByName(candidates.where("found").drop("found"))


def probe_costs(nbr: DataFrame) -> DataFrame:
    """Per user, the work its pairs cause when mutual friends are probed.

    ``user_id, set_size, pairs, probed_pairs, probe_rows``: the size of its
    set, how many reciprocated pairs it belongs to, for how many of them it is
    the scanned (smaller) side, and the rows that scanning produces
    (probed_pairs × set_size). Users at the top of ``probe_rows`` are the
    ones whose partitions adaptive execution will have to split.
    """
    sizes = set_sizes(nbr)
    pairs = listed_pairs(nbr, sizes).where("reciprocated")
    a_smaller = F.struct("deg_a", "user_a") <= F.struct("deg_b", "user_b")
    ends = pairs.select(
        F.explode(
            F.array(
                F.struct(F.col("user_a").alias("user_id"), a_smaller.alias("probed")),
                F.struct(F.col("user_b").alias("user_id"), (~a_smaller).alias("probed")),
            )
        ).alias("e")
    ).select("e.*")
    per_user = ends.groupBy("user_id").agg(
        F.count("*").alias("pairs"), F.count_if("probed").alias("probed_pairs")
    )
    return sizes.join(per_user, "user_id", "left").select(
        "user_id",
        F.col("degree").alias("set_size"),
        F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"),
        F.coalesce("probed_pairs", F.lit(0)).cast("bigint").alias("probed_pairs"),
        (F.coalesce("probed_pairs", F.lit(0)) * F.col("degree")).cast("bigint").alias("probe_rows"),
    )
