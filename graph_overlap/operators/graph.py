"""Analyses of the reciprocated friendship graph built from the edge table.

The *mutual graph* links users u != v when each lists the other; NULL
friends, self-loops, repeated rows and timestamps are ignored. Edges are
stored once as ``user_a < user_b``; :func:`both_directions` gives the
neighbour relation ``user_id -> friend_id``.

Triangles and per-edge overlaps all come from one primitive,
:func:`graph_overlap.operators.overlap.shared_members`, which takes the
smaller neighbour set of each edge to the other one. No operator
enumerates the pairs inside a neighbourhood, so a celebrity's friends are
never paired up with each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graph_overlap.operators.overlap import attach_sizes, distinct_arcs, shared_counts, shared_members, stored_pairs

EDGE = ["user_a", "user_b"]


def mutual_graph(arcs: DataFrame) -> DataFrame:
    """Edges ``user_a < user_b`` of users who list each other."""
    nbr = distinct_arcs(arcs).where(F.col("user_id") != F.col("friend_id"))
    return (
        nbr.groupBy(
            F.least("user_id", "friend_id").alias("user_a"),
            F.greatest("user_id", "friend_id").alias("user_b"),
        )
        .agg(F.count("*").alias("sides"))
        .where(F.col("sides") == 2)
        .select(*EDGE)
    )


def both_directions(edges: DataFrame) -> DataFrame:
    """Neighbour relation ``user_id, friend_id`` of an undirected edge table."""
    return edges.select(F.col("user_a").alias("user_id"), F.col("user_b").alias("friend_id")).unionByName(
        edges.select(F.col("user_b").alias("user_id"), F.col("user_a").alias("friend_id"))
    )


def degrees(edges: DataFrame) -> DataFrame:
    """``user_id, degree`` for every user with at least one edge."""
    return both_directions(edges).groupBy("user_id").agg(F.count("*").alias("degree"))


def edge_overlaps(edges: DataFrame) -> DataFrame:
    """``user_a, user_b, member``: each common neighbour of each edge."""
    nbr, pairs = stored_pairs(both_directions(edges))
    return shared_members(pairs, nbr)


def common_counts(edges: DataFrame) -> DataFrame:
    """``user_a, user_b, mutual_count`` for every edge (0 when nothing is shared)."""
    nbr, pairs = stored_pairs(both_directions(edges))
    return shared_counts(pairs, nbr)


def triangles(edges: DataFrame) -> DataFrame:
    """Every triangle once: ``user_a < user_b < user_c``.

    A triangle {x < y < z} is seen from each of its edges; keeping the view
    from edge (x, y), whose common neighbour z is the largest, lists it once.
    """
    hits = edge_overlaps(edges)
    return hits.where(F.col("member") > F.col("user_b")).select(*EDGE, F.col("member").alias("user_c"))


def triangle_count(edges: DataFrame) -> DataFrame:
    """One row: ``triangles``."""
    return triangles(edges).agg(F.count("*").alias("triangles"))


def triangles_per_user(edges: DataFrame) -> DataFrame:
    """``user_id, degree, triangles`` for every user with an edge."""
    deg = degrees(edges)
    tri = triangles(edges)
    corners = tri.select(F.explode(F.array("user_a", "user_b", "user_c")).alias("user_id"))
    per_user = corners.groupBy("user_id").agg(F.count("*").alias("triangles"))
    return deg.join(per_user, "user_id", "left").select(
        "user_id", "degree", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles")
    )


def clustering_coefficient(edges: DataFrame) -> DataFrame:
    """``user_id, degree, coefficient`` = 2T / (deg (deg - 1)) for users with deg >= 2."""
    t = triangles_per_user(edges).where(F.col("degree") >= 2)
    return t.select(
        "user_id",
        "degree",
        (F.col("triangles") * 2.0 / (F.col("degree") * (F.col("degree") - 1))).alias("coefficient"),
    )


def jaccard_per_edge(edges: DataFrame) -> DataFrame:
    """``user_a, user_b, common, jaccard`` with jaccard = |N(a) ∩ N(b)| / |N(a) ∪ N(b)|."""
    deg = degrees(edges)
    counts = common_counts(edges)
    with_deg = attach_sizes(counts, deg)
    union = F.col("deg_a") + F.col("deg_b") - F.col("mutual_count")
    return with_deg.select(
        *EDGE,
        F.col("mutual_count").alias("common"),
        (F.col("mutual_count") / union).alias("jaccard"),
    )


def adamic_adar_per_edge(edges: DataFrame) -> DataFrame:
    """``user_a, user_b, score`` = sum over common neighbours w of 1 / ln(deg(w))."""
    deg = degrees(edges)
    hits = edge_overlaps(edges)
    weighted = hits.join(
        deg.select(F.col("user_id").alias("member"), F.col("degree").alias("deg_w")), "member"
    )
    scores = weighted.groupBy(*EDGE).agg(F.sum(1.0 / F.log(F.col("deg_w"))).alias("s"))
    return edges.join(scores, EDGE, "left").select(
        *EDGE, F.coalesce("s", F.lit(0.0)).alias("score")
    )


def degree_per_user(arcs: DataFrame) -> DataFrame:
    """``user_id, out_degree, in_degree, mutual_degree`` for every ID in the edge table."""
    nbr = distinct_arcs(arcs)
    proper = nbr.where(F.col("user_id") != F.col("friend_id"))
    out_deg = proper.groupBy("user_id").agg(F.count("*").alias("out_degree"))
    in_deg = proper.groupBy(F.col("friend_id").alias("user_id")).agg(F.count("*").alias("in_degree"))
    mutual = degrees(mutual_graph(arcs)).withColumnRenamed("degree", "mutual_degree")
    nodes = (
        arcs.select("user_id")
        .unionByName(arcs.where(F.col("friend_id").isNotNull()).select(F.col("friend_id").alias("user_id")))
        .distinct()
    )
    out = nodes.join(out_deg, "user_id", "left").join(in_deg, "user_id", "left").join(mutual, "user_id", "left")
    return out.select(
        "user_id",
        F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"),
        F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree"),
        F.coalesce("mutual_degree", F.lit(0)).cast("bigint").alias("mutual_degree"),
    )


def degree_distribution(per_user: DataFrame) -> DataFrame:
    """``mutual_degree, users``: how many users have each reciprocated degree."""
    return per_user.groupBy("mutual_degree").agg(F.count("*").alias("users"))


def top_degree_users(per_user: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` users with most reciprocated friends, ties by ID: ``rank, user_id, mutual_degree``.

    ``orderBy(...).limit(k)`` runs as a top-k on every partition and merges
    only k rows per partition; the rank is then numbered over those k rows.
    """
    top = per_user.orderBy(F.col("mutual_degree").desc(), F.col("user_id")).limit(k)
    order = Window.orderBy(F.col("mutual_degree").desc(), F.col("user_id"))
    return top.select(F.row_number().over(order).alias("rank"), "user_id", "mutual_degree")


def arcs_quality_summary(arcs: DataFrame) -> DataFrame:
    """One row of defect counts of the edge table."""
    basic = arcs.agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("friend_id").isNull()).alias("null_friend"),
        F.count_if(F.col("user_id") == F.col("friend_id")).alias("self_loops"),
        F.count_if(F.col("created_at").isNull()).alias("null_created"),
    )
    distinct_rows = arcs.select("user_id", "friend_id", "created_at").distinct().agg(F.count("*").alias("d"))
    proper = distinct_arcs(arcs).where(F.col("user_id") != F.col("friend_id"))
    pairs = proper.groupBy(
        F.least("user_id", "friend_id").alias("a"), F.greatest("user_id", "friend_id").alias("b")
    ).agg(F.count("*").alias("sides"))
    pair_stats = pairs.agg(
        F.sum("sides").alias("arcs"),
        F.count("*").alias("friendships"),
        F.count_if(F.col("sides") == 1).alias("one_sided"),
    )
    return basic.crossJoin(distinct_rows).crossJoin(pair_stats).select(
        "rows",
        "null_friend",
        "self_loops",
        (F.col("rows") - F.col("d")).alias("repeated_rows"),
        F.coalesce("arcs", F.lit(0)).cast("bigint").alias("arcs"),
        "friendships",
        "one_sided",
        "null_created",
    )


def undirected_friendships(arcs: DataFrame) -> DataFrame:
    """Unordered pairs ``user_a < user_b`` listed by at least one side."""
    return (
        arcs.where(F.col("friend_id").isNotNull() & (F.col("user_id") != F.col("friend_id")))
        .select(
            F.least("user_id", "friend_id").alias("user_a"),
            F.greatest("user_id", "friend_id").alias("user_b"),
        )
        .distinct()
    )


def snapshot_diff(line_arcs: DataFrame, table_arcs: DataFrame) -> DataFrame:
    """Friendships found in only one of two sources: ``user_a, user_b, source``."""
    a = undirected_friendships(line_arcs).withColumn("in_lines", F.lit(True))
    b = undirected_friendships(table_arcs).withColumn("in_arcs", F.lit(True))
    both = a.join(b, EDGE, "full_outer")
    return both.where(F.col("in_lines").isNull() | F.col("in_arcs").isNull()).select(
        *EDGE, F.when(F.col("in_lines").isNull(), F.lit("arcs")).otherwise(F.lit("lines")).alias("source")
    )
