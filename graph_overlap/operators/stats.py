"""Statistics over mutual-friend results, and the filters built on them.

A result here is a Mutuals table: ``user_a, user_b, mutual_ids, mutual_count``.
Global values (maximum, means) are one-row aggregates computed with partial
aggregation on every partition; filters against them join a one-row
broadcast, so the comparison never gathers pairs in one task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graph_overlap.functions.columns import DEFAULT_PREFIXES, id_starts_with_any, pair_key
from graph_overlap.sources.storage import checkpointed

PAIR = ["user_a", "user_b"]

#: ``monotonically_increasing_id`` holds a row's place in its partition in so many low bits.
PARTITION_BITS = 33


def pairs_with_mutuals(m: DataFrame) -> DataFrame:
    """Pairs that share at least one friend."""
    return m.where(F.col("mutual_count") > 0)


def max_mutual_count(m: DataFrame) -> DataFrame:
    """One row: ``max_count`` over all pairs, zero counts included; NULL without pairs."""
    return m.agg(F.max("mutual_count").cast("bigint").alias("max_count"))


def mutual_totals(m: DataFrame) -> DataFrame:
    """One row: ``total_mutual``, ``nonempty_pairs``, ``all_pairs``."""
    return m.agg(
        F.coalesce(F.sum("mutual_count"), F.lit(0)).cast("bigint").alias("total_mutual"),
        F.count_if(F.col("mutual_count") > 0).alias("nonempty_pairs"),
        F.count("*").alias("all_pairs"),
    )


def average_nonzero(m: DataFrame) -> DataFrame:
    """One row: mean count over pairs sharing someone; NULL when none does."""
    t = mutual_totals(m)
    return t.select(F.try_divide(F.col("total_mutual").cast("double"), F.col("nonempty_pairs")).alias("avg_mutual"))


def average_all(m: DataFrame) -> DataFrame:
    """One row: mean count over all pairs; 0.0 when nobody shares, NULL without pairs."""
    t = mutual_totals(m)
    return t.select(F.try_divide(F.col("total_mutual").cast("double"), F.col("all_pairs")).alias("avg_mutual"))


def above(m: DataFrame, mean: DataFrame) -> DataFrame:
    """Pairs whose count is strictly above the one-row ``avg_mutual``; none if it is NULL."""
    return (
        m.crossJoin(F.broadcast(mean.select("avg_mutual")))
        .where(F.col("mutual_count") > F.col("avg_mutual"))
        .select(*PAIR, "mutual_count")
    )


def above_average_nonzero(m: DataFrame) -> DataFrame:
    return above(m, average_nonzero(m))


def above_average_all(m: DataFrame) -> DataFrame:
    return above(m, average_all(m))


def mutual_count_histogram(m: DataFrame) -> DataFrame:
    """How many pairs have each count: ``mutual_count, pairs``."""
    return m.groupBy("mutual_count").agg(F.count("*").alias("pairs"))


def _at_maximum(m: DataFrame) -> DataFrame:
    top = m.agg(F.max("mutual_count").alias("mutual_count"))
    return m.join(F.broadcast(top), "mutual_count", "left_semi")


def top_pairs(m: DataFrame) -> DataFrame:
    """Every pair tied at the highest count among pairs sharing someone."""
    return _at_maximum(pairs_with_mutuals(m))


def top_pairs_with_zero(m: DataFrame) -> DataFrame:
    """Every pair tied at the highest count, empty pairs competing."""
    return _at_maximum(m)


def with_endpoint_prefix(pairs: DataFrame, prefixes: Iterable[str] = DEFAULT_PREFIXES) -> DataFrame:
    """Pairs of which both users' decimal IDs start with a prefix."""
    prefixes = list(prefixes)
    return pairs.where(id_starts_with_any("user_a", prefixes) & id_starts_with_any("user_b", prefixes))


def pairs_by_endpoint_prefix(m: DataFrame, prefixes: Iterable[str] = DEFAULT_PREFIXES) -> DataFrame:
    """Pairs sharing someone where both users' decimal IDs start with a prefix."""
    return with_endpoint_prefix(pairs_with_mutuals(m), prefixes)


def pairs_by_mutual_prefix(m: DataFrame, prefixes: Iterable[str] = DEFAULT_PREFIXES) -> DataFrame:
    """Pairs where some shared friend's decimal ID starts with a prefix (whole list kept)."""
    prefixes = list(prefixes)
    return pairs_with_mutuals(m).where(
        F.exists("mutual_ids", lambda x: id_starts_with_any(x, prefixes))
    )


def rank_by(df: DataFrame, key: str, name: str = "position") -> DataFrame:
    """Add the 1-based rank of each row by ``key`` without a single-task window.

    Rows are range-partitioned on the key and sorted inside each partition;
    while they are written, each gets its partition and its place there
    (``monotonically_increasing_id`` holds both). A row's rank is that place
    plus the rows in earlier partitions, from a table with one row per
    partition. The data is shuffled once; rows with equal keys are ranked in
    any order.
    """
    ranged = df.repartitionByRange(key).sortWithinPartitions(key).withColumn("_at", F.monotonically_increasing_id())
    ranged = checkpointed(ranged.withColumn("_part", F.shiftright("_at", PARTITION_BITS)), "ranked")
    sizes = ranged.groupBy("_part").agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")
    place = F.col("_at").bitwiseAND((1 << PARTITION_BITS) - 1)
    return (
        ranged.join(F.broadcast(sizes.select("_part", before.alias("_before"))), "_part")
        .withColumn(name, (F.col("_before") + place + 1).cast("bigint"))
        .drop("_part", "_before", "_at")
    )


def pairs_in_key_order(m: DataFrame) -> DataFrame:
    """Pairs sharing someone with ``position``: rank of 'a,b' in byte order."""
    keyed = pairs_with_mutuals(m).withColumn("_key", pair_key())
    return rank_by(keyed, "_key").drop("_key")
