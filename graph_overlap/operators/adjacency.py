"""Arcs, pairs and adjacency lists derived from parsed lines or the edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graph_overlap.functions.columns import id_list_text
from graph_overlap.operators.overlap import distinct_arcs


def arcs_from_lines(parsed: DataFrame) -> DataFrame:
    """One arc per listed friend, repeats kept: ``user_id, friend_id, user_a, user_b``."""
    arcs = parsed.select("user_id", F.explode("friend_ids").alias("friend_id"))
    return arcs.select(
        "user_id",
        "friend_id",
        F.least("user_id", "friend_id").alias("user_a"),
        F.greatest("user_id", "friend_id").alias("user_b"),
    )


def line_sets(parsed: DataFrame) -> DataFrame:
    """The set N(u) of each user over all its valid lines, as distinct arcs."""
    return distinct_arcs(parsed.select("user_id", F.explode("friend_ids").alias("friend_id")))


def friend_pairs(arcs: DataFrame) -> DataFrame:
    """Per unordered pair: ``n_lists`` arcs (repeats included), ``n_sides`` listing users.

    The listing user is always one of the pair's two users, so the number of
    distinct listers is 1 when the smallest and largest agree and 2 otherwise;
    no distinct aggregate is needed.
    """
    return arcs.groupBy("user_a", "user_b").agg(
        F.count("*").alias("n_lists"),
        F.when(F.min("user_id") == F.max("user_id"), F.lit(1)).otherwise(F.lit(2)).cast("bigint").alias("n_sides"),
    )


def one_sided_pairs(nbr: DataFrame) -> DataFrame:
    """Pairs of different users where exactly one lists the other: ``user_a, user_b, listed_by``."""
    pairs = (
        nbr.where(F.col("user_id") != F.col("friend_id"))
        .groupBy(
            F.least("user_id", "friend_id").alias("user_a"),
            F.greatest("user_id", "friend_id").alias("user_b"),
        )
        .agg(F.count("*").alias("sides"), F.min("user_id").alias("listed_by"))
    )
    return pairs.where(F.col("sides") == 1).select("user_a", "user_b", "listed_by")


def merged_adjacency(parsed: DataFrame) -> DataFrame:
    """One row per user: distinct friends over all lines (ascending), degree, line count."""
    lists = line_sets(parsed).groupBy("user_id").agg(
        F.array_sort(F.collect_list("friend_id")).alias("friend_ids")
    )
    lines = parsed.groupBy("user_id").agg(F.count("*").alias("n_lines"))
    return lines.join(lists, "user_id").select(
        "user_id",
        id_list_text("friend_ids").alias("friends"),
        F.size("friend_ids").cast("bigint").alias("degree"),
        "n_lines",
    )


def adjacency_from_arcs(arcs: DataFrame) -> DataFrame:
    """Edge table to adjacency: ``user_id, friends`` (distinct, ascending, as text), ``degree``."""
    lists = distinct_arcs(arcs).groupBy("user_id").agg(
        F.array_sort(F.collect_list("friend_id")).alias("friend_ids")
    )
    return lists.select(
        "user_id",
        id_list_text("friend_ids").alias("friends"),
        F.size("friend_ids").cast("bigint").alias("degree"),
    )


def adjacency_text(adjacency: DataFrame) -> DataFrame:
    """``user_id, value``: the adjacency line ``<user>TAB<friend>,<friend>,...``."""
    return adjacency.select(
        "user_id",
        F.concat(F.col("user_id").cast("string"), F.lit("\t"), F.col("friends")).alias("value"),
    )


def write_adjacency_text(text: DataFrame, path: str) -> None:
    """Write adjacency lines as plain text part files; fails if ``path`` exists."""
    text.select("value").write.mode("errorifexists").text(path)
