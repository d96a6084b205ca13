"""What holds the network together: bridges between its parts, and circles of users who reach each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graph_overlap.operators.components import components
from graph_overlap.operators.graph import EDGE, both_directions
from graph_overlap.sources.storage import Rounds, checkpointed, stored_by


def _spanning_forest(edges: DataFrame) -> DataFrame:
    """``user_id, parent, root, depth`` of a breadth-first tree from the smallest ID of every component."""
    nbr = stored_by(both_directions(edges), "user_id", "neighbours")
    rounds = Rounds(edges.sparkSession, "forest")
    roots = components(edges).where("node = component")
    none = F.lit(None).cast("long")
    forest = rounds.write(roots.select(F.col("node").alias("user_id"), none.alias("parent"), F.col("node").alias("root"), F.lit(0).alias("depth")))
    depth = 0
    while not forest.where(F.col("depth") == depth).isEmpty():
        newest = forest.where(F.col("depth") == depth).select("user_id", "root")
        depth += 1
        met = nbr.join(newest, "user_id").groupBy(F.col("friend_id").alias("user_id")).agg(F.min("user_id").alias("parent"), F.first("root").alias("root"))
        met = met.join(forest.select("user_id"), "user_id", "left_anti")
        forest = rounds.write(forest.unionByName(met.withColumn("depth", F.lit(depth))))
    return forest


def _subtree_totals(forest: DataFrame) -> DataFrame:
    """``forest`` with ``size`` summed and ``left, right`` XORed over each user and everybody below.

    In each round a user's totals go to the ancestor as far up as the totals
    already reach down, and that distance doubles.
    """
    rounds = Rounds(forest.sparkSession, "subtrees")
    held = rounds.write(forest.withColumn("up", F.col("parent")))
    while not held.where("up IS NOT NULL").isEmpty():
        given = held.where("up IS NOT NULL").groupBy(F.col("up").alias("user_id")).agg(
            F.sum("size").alias("more"), F.bit_xor("left").alias("left_below"), F.bit_xor("right").alias("right_below")
        )
        further = held.select(F.col("user_id").alias("up"), F.col("up").alias("next"))
        held = rounds.write(
            held.join(given, "user_id", "left").join(further, "up", "left").select(
                "user_id", "parent", "root",
                (F.col("size") + F.coalesce("more", F.lit(0))).alias("size"),
                F.col("left").bitwiseXOR(F.coalesce("left_below", F.lit(0))).alias("left"),
                F.col("right").bitwiseXOR(F.coalesce("right_below", F.lit(0))).alias("right"),
                F.col("next").alias("up"),
            )
        )
    return held


def bridges(edges: DataFrame) -> DataFrame:
    """``user_a, user_b, side_a, side_b``: friendships without which their two users no longer reach each other.

    A bridge lies in every spanning forest. A friendship of the forest is one if
    no other friendship leads out of the part below it. Friendships outside the
    forest get 128 random bits, XORed into both of their users: below a
    bridge everything cancels out, and elsewhere it does not, but for a chance of one in 2 to the power 128.
    """
    edges = checkpointed(edges.select(*EDGE), "edges")
    forest = _spanning_forest(edges)
    in_forest = forest.where("parent IS NOT NULL").select(F.least("user_id", "parent").alias("user_a"), F.greatest("user_id", "parent").alias("user_b"))
    others = edges.join(in_forest, EDGE, "left_anti").select(
        F.explode(F.array(*EDGE)).alias("user_id"), F.xxhash64(*EDGE).alias("l"), F.xxhash64(F.lit("right"), *EDGE).alias("r")
    )
    bits = others.groupBy("user_id").agg(F.bit_xor("l").alias("l"), F.bit_xor("r").alias("r"))
    marked = forest.join(bits, "user_id", "left").select(
        "user_id", "parent", "root", F.lit(1).cast("long").alias("size"),
        F.coalesce("l", F.lit(0)).alias("left"), F.coalesce("r", F.lit(0)).alias("right"),
    )
    totals = _subtree_totals(marked)
    whole = totals.where("parent IS NULL").select("root", F.col("size").alias("whole"))
    cut = totals.where("parent IS NOT NULL AND left = 0 AND right = 0").join(whole, "root")
    first = F.col("user_id") < F.col("parent")
    above = F.col("whole") - F.col("size")
    return cut.select(
        F.least("user_id", "parent").alias("user_a"),
        F.greatest("user_id", "parent").alias("user_b"),
        F.when(first, F.col("size")).otherwise(above).alias("side_a"),
        F.when(first, above).otherwise(F.col("size")).alias("side_b"),
    )


def _lowest_arriving(start: DataFrame, links: DataFrame) -> DataFrame:
    """``node, value``: the lowest value of ``start(node, value)`` that reaches each node along ``links(node, to)``."""
    links = stored_by(links, "node", "links")
    rounds = Rounds(start.sparkSession, "arriving")
    state = rounds.write(start.select("node", "value", F.lit(True).alias("new")))
    while not state.where("new").isEmpty():
        sent = links.join(state.where("new"), "node").groupBy(F.col("to").alias("node")).agg(F.min("value").alias("arrived"))
        lower = F.coalesce(F.col("arrived") < F.col("value"), F.lit(False))
        state = rounds.write(
            state.join(sent, "node", "left").select("node", F.when(lower, F.col("arrived")).otherwise(F.col("value")).alias("value"), lower.alias("new"))
        )
    return state.drop("new")


def _trimmed(arcs: DataFrame) -> DataFrame:
    """``arcs(node, to)`` without those that cannot lie on a circle: nothing leads to their start or on from their end."""
    rounds = Rounds(arcs.sparkSession, "trimmed")
    arcs = rounds.write(arcs)
    count, before = arcs.count(), None
    while count != before:
        led_to = arcs.select(F.col("to").alias("node")).distinct()
        leads_on = arcs.select(F.col("node").alias("to")).distinct()
        arcs = rounds.write(arcs.join(led_to, "node", "left_semi").join(leads_on, "to", "left_semi").select("node", "to"))
        count, before = arcs.count(), count
    return arcs


def circles(arcs: DataFrame) -> DataFrame:
    """``user_id, circle, size``: users who reach each other along ``arcs(user_id, friend_id)``, named by the smallest ID.

    Each user takes the smallest ID that reaches them. The users with one such
    ID from whom its owner can be reached in turn are that owner's circle. What is left
    between users with the same ID is searched in the same way.
    """
    arcs = checkpointed(arcs.select(F.col("user_id").alias("node"), F.col("friend_id").alias("to")).distinct(), "arcs")
    users = arcs.select("node").unionByName(arcs.select(F.col("to").alias("node"))).distinct()
    left, found = _trimmed(arcs.where("node != to")), None
    while not left.isEmpty():
        on_arcs = left.select("node").distinct()  # every end of an arc begins another one
        first = checkpointed(_lowest_arriving(on_arcs.select("node", F.col("node").alias("value")), left).toDF("node", "first"), "first")
        inside = left.join(first, "node").join(first.toDF("to", "first"), ["to", "first"])
        inside = checkpointed(inside.select("node", "to"), "inside")
        back = inside.select(F.col("to").alias("node"), F.col("node").alias("to"))
        owners = first.select("node", F.when(F.col("node") == F.col("first"), 0).otherwise(1).alias("value"))
        members = _lowest_arriving(owners, back).where("value = 0").select("node")
        placed = checkpointed(first.join(members, "node", "left_semi").withColumnRenamed("first", "circle"), "placed")
        found = placed if found is None else checkpointed(found.unionByName(placed), "circles")
        others = inside.join(placed.select("node"), "node", "left_anti").join(placed.select(F.col("node").alias("to")), "to", "left_anti")
        left = _trimmed(others.select("node", "to"))
    named = users.withColumn("circle", F.col("node")) if found is None else users.join(found, "node", "left")
    named = named.select(F.col("node").alias("user_id"), F.coalesce("circle", "node").alias("circle"))
    return named.join(named.groupBy("circle").agg(F.count("*").alias("size")), "circle").select("user_id", "circle", "size")
