"""Approximate answers with stated error bounds.

* distinct users: HyperLogLog++ (``approx_count_distinct``) per day and overall;
* heavy event users: exact per-user counts with partial aggregation, which
  already leave only one row per user before the shuffle;
* degree quantiles: Greenwald–Khanna style ``percentile_approx``;
* neighbourhood similarity: one-permutation MinHash (Li, Owen and Zhang,
  2012), one hash per neighbour and one bin per hash, so a hub costs at most
  ``bins`` rows per edge instead of its whole neighbour list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graph_overlap.functions.columns import utc_day
from graph_overlap.operators.graph import EDGE, both_directions, triangles
from graph_overlap.operators.overlap import attach_sizes
from graph_overlap.sources.storage import checkpointed

QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_distinct_users(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``day, users``: estimated distinct users (actor or other side) per UTC day, plus day NULL overall."""
    involved = events.select(utc_day("event_time").alias("day"), "user_id").unionByName(
        events.where(F.col("friend_id").isNotNull()).select(
            utc_day("event_time").alias("day"), F.col("friend_id").alias("user_id")
        )
    )
    return involved.rollup("day").agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("users"))


def heavy_event_users(events: DataFrame, threshold: float = 0.0075) -> DataFrame:
    """``user_id, share`` of users behind at least ``threshold`` of all delivered rows."""
    per_user = events.groupBy("user_id").agg(F.count("*").alias("n"))
    total = events.agg(F.count("*").alias("total"))
    shares = per_user.crossJoin(F.broadcast(total)).select("user_id", (F.col("n") / F.col("total")).alias("share"))
    return shares.where(F.col("share") >= threshold)


def degree_quantiles(per_user: DataFrame, quantiles=QUANTILES, accuracy: int = 100_000) -> DataFrame:
    """``q, degree`` from ``percentile_approx``; rank error at most 1/accuracy of the rows."""
    qs = list(quantiles)
    values = per_user.agg(F.percentile_approx("mutual_degree", qs, accuracy).alias("v"))
    return values.select(
        F.posexplode("v").alias("i", "degree")
    ).select(F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"), F.col("degree").cast("bigint"))


def minhash_similar_pairs(
    edges: DataFrame, threshold: float = 0.45, bins: int = 2048, seed: int = 17
) -> DataFrame:
    """Edges whose estimated Jaccard similarity of neighbour sets is at least ``threshold``.

    Each neighbour v of u is hashed once; the hash picks one of ``bins`` bins
    and u keeps the smallest hash per bin. For an edge, bins filled for both
    users agree with probability equal to the Jaccard similarity; the
    estimate is matches / bins filled for either user. A user's hashes travel as
    one array of at most ``bins`` values, the shorter one to the longer one.
    """
    edges = checkpointed(edges, "edges")
    h = F.xxhash64(F.col("friend_id"), F.lit(seed))
    lowest = both_directions(edges).groupBy("user_id", F.pmod(h, F.lit(bins)).alias("bin")).agg(F.min(h).alias("h"))
    sets = checkpointed(lowest.groupBy("user_id").agg(F.collect_list("h").alias("hashes"), F.count("*").alias("degree")), "signatures")
    sized = attach_sizes(edges, sets.select("user_id", "degree"))
    a_small = F.struct("deg_a", "user_a") <= F.struct("deg_b", "user_b")
    oriented = sized.select(
        *EDGE,
        (F.col("deg_a") + F.col("deg_b")).alias("filled"),
        F.when(a_small, F.col("user_a")).otherwise(F.col("user_b")).alias("shorter"),
        F.when(a_small, F.col("user_b")).otherwise(F.col("user_a")).alias("longer"),
    )
    carried = oriented.join(sets.select(F.col("user_id").alias("shorter"), F.col("hashes").alias("carried")), "shorter").drop("shorter")
    both = carried.join(sets.select(F.col("user_id").alias("longer"), "hashes"), "longer")

    def in_bins(hashes: str) -> F.Column:
        return F.transform(hashes, lambda x: F.pmod(x, F.lit(bins)))

    stats = both.select(
        *EDGE,
        "filled",
        F.size(F.array_intersect("hashes", "carried")).alias("matches"),
        F.size(F.array_intersect(in_bins("hashes"), in_bins("carried"))).alias("both_filled"),
    )
    est = stats.select(
        *EDGE, (F.col("matches") / (F.col("filled") - F.col("both_filled"))).alias("estimate")
    )
    return est.where(F.col("estimate") >= threshold)


def approx_triangle_count(edges: DataFrame) -> DataFrame:
    """One row ``triangles`` (DOUBLE).

    The count comes from probing each edge's smaller neighbourhood, so no hub
    neighbourhood is ever enumerated; on these graphs that is cheap enough to
    be exact, which meets any relative error bound.
    """
    return triangles(edges).agg(F.count("*").cast("double").alias("triangles"))
