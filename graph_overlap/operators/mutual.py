"""Mutual friends per listed pair, in the three forms the jobs use.

* **set** (:func:`mutual_friends`): one neighbour set per user, merged over
  all its lines and arcs; a pair that both users list shares N(a) ∩ N(b).
* **multiset** (:func:`mutual_friends_multiset`): every line (u, F) sends its
  whole list F to the pair {u, f} once per member f; a pair that received at
  least two lists keeps each ID with its smallest multiplicity in any one of
  them (a bag intersection).
* **repeats** (:func:`mutual_friends_repeats`): the same lists, but an ID seen
  k times among all lists a pair received is emitted k − 1 times.

Nearly every pair receives two lists that name nobody twice. There the
multiset and the repeats form both come to what the lists have in common, so
one list travels to the other and they are intersected. All other pairs (lines
that came twice, friends listed twice, a celebrity's list) have the members of
their lists as rows keyed by the line (an exact BIGINT key): the forms probe
from the smallest (or scan all but the largest) list a pair received, looking
members up by (line, member).
Internally a result carries ``mutual_ids ARRAY<BIGINT>`` (ascending, repeats
kept); :func:`as_text` gives the published ``mutual_friends`` text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graph_overlap.functions.columns import id_list_text
from graph_overlap.operators.overlap import LONG_LIST, intersected, shared_counts, shared_lists, stored_pairs
from graph_overlap.sources.storage import checkpointed

PAIR = ["user_a", "user_b"]
MUTUAL_COLUMNS = ["user_a", "user_b", "mutual_friends", "mutual_count"]


def _empty_ids():
    return F.array().cast("array<bigint>")


def as_text(mutuals: DataFrame) -> DataFrame:
    """``user_a, user_b, mutual_friends, mutual_count`` with the list as text."""
    return mutuals.select(
        "user_a",
        "user_b",
        id_list_text("mutual_ids").alias("mutual_friends"),
        "mutual_count",
    )


def _with_counts(lists: DataFrame) -> DataFrame:
    return lists.select(*PAIR, "mutual_ids", F.size("mutual_ids").cast("bigint").alias("mutual_count"))


def _sharing_nobody(pairs: DataFrame) -> DataFrame:
    return pairs.select(*PAIR, _empty_ids().alias("mutual_ids"))


def mutual_friends(nbr: DataFrame, only: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Set form over a set of directed arcs ``user_id, friend_id``.

    Pairs: every {u, v} (u may equal v) that one side lists, ``user_a <= user_b``.
    Two different users who list each other share N(u) ∩ N(v); one-sided and
    self pairs share nobody. A self-listed user can be a mutual friend.
    ``only`` may narrow the pairs before anything is looked up for them.
    """
    nbr, pairs = stored_pairs(nbr)
    pairs = only(pairs) if only else pairs
    shared = shared_lists(pairs.where("reciprocated"), nbr)
    return _with_counts(shared.unionByName(_sharing_nobody(pairs.where("not reciprocated"))))


def mutual_counts(nbr: DataFrame) -> DataFrame:
    """``user_a, user_b, mutual_count`` of every listed pair, as in :func:`mutual_friends`, without its lists."""
    nbr, pairs = stored_pairs(nbr)
    counts = shared_counts(pairs.where("reciprocated"), nbr)
    none = pairs.where("not reciprocated").select(*PAIR, F.lit(0).cast("bigint").alias("mutual_count"))
    return counts.unionByName(none)


def _keyed_lines(parsed: DataFrame) -> DataFrame:
    """``line_key, user_id, friend_ids, special`` per line, written before anything reads the keys.

    A repeated task thus sees the same keys. Their upper bits hold the number
    of binary digits of the list's size, so a longer list has a larger key. A
    line is special if it lists somebody twice or too many friends for an array.
    """
    size = F.size("friend_ids")
    key = F.shiftleft(F.length(F.bin(size)).cast("bigint"), 57) + F.monotonically_increasing_id()
    special = (size > LONG_LIST) | (F.size(F.array_distinct("friend_ids")) < size)
    return checkpointed(parsed.select(key.alias("line_key"), "user_id", "friend_ids", special.alias("special")), "keyed_lines")


def _from_lists(parsed: DataFrame, form: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """Mutual friends of every pair that receives lists; ``form`` gives those of the pairs that are not plain.

    It takes the lists received (``user_a, user_b, line_key, copies, lists,
    smallest, largest``, the last two being line keys) and the members of those lines
    (``line_key, member, times``), and returns ``user_a, user_b, mutual_ids``.
    """
    lines = _keyed_lines(parsed)
    sent = lines.select("line_key", "special", "user_id", F.explode("friend_ids").alias("member")).select(
        F.least("user_id", "member").alias("user_a"), F.greatest("user_id", "member").alias("user_b"), "line_key", "special"
    )
    pairs = checkpointed(
        sent.groupBy(*PAIR).agg(
            F.count("*").alias("lists"),
            F.min("line_key").alias("smallest"),
            F.max("line_key").alias("largest"),
            F.max("special").alias("special"),
        ),
        "pair_lines",
    )
    plain = ~F.col("special") & (F.col("lists") == 2)
    alone = ~F.col("special") & (F.col("lists") == 1)
    common = intersected(
        pairs.where(plain).select(*PAIR, F.col("smallest").alias("smaller"), F.col("largest").alias("larger")),
        lines.where("not special").select(F.col("line_key").alias("key"), F.col("friend_ids").alias("ids")),
    )
    others = pairs.where(~plain & ~alone).select(*PAIR, "lists", "smallest", "largest")
    received = checkpointed(
        sent.select(*PAIR, "line_key").join(others, PAIR)
        .groupBy(*PAIR, "line_key", "lists", "smallest", "largest").agg(F.count("*").alias("copies")),
        "received_lines",
    )
    members = checkpointed(
        lines.join(received.select("line_key").distinct(), "line_key", "left_semi")
        .select("line_key", F.explode("friend_ids").alias("member"))
        .groupBy("line_key", "member").agg(F.count("*").alias("times")),
        "line_members",
    )
    rest = others.select(*PAIR).join(form(received, members), PAIR, "left")
    rest = rest.select(*PAIR, F.coalesce("mutual_ids", _empty_ids()).alias("mutual_ids"))
    return _with_counts(common.unionByName(_sharing_nobody(pairs.where(alone))).unionByName(rest))


def _lists_from_multiplicity(rows: DataFrame, mult: str) -> DataFrame:
    ids = F.flatten(F.collect_list(F.array_repeat("member", F.col(mult).cast("int"))))
    return rows.groupBy(*PAIR).agg(F.sort_array(ids).alias("mutual_ids"))


def _multiset_rest(received: DataFrame, members: DataFrame) -> DataFrame:
    """Members of a pair's smallest list, each as often as the list that holds it least does."""
    several = received.where(F.col("lists") >= 2)
    smallest = several.where(F.col("line_key") == F.col("smallest")).select(*PAIR, "line_key")
    others = several.where(F.col("line_key") != F.col("smallest")).select(*PAIR, F.col("line_key").alias("o_line"))
    lookup = members.select(F.col("line_key").alias("o_line"), "member", F.col("times").alias("o_times"))
    # A pair that received one line several times has no other line.
    found = F.when(F.col("o_line").isNotNull(), F.coalesce("o_times", F.lit(0)))
    kept = (
        smallest.join(members, "line_key").select(*PAIR, "member", "times")
        .join(others, PAIR, "left")
        .join(lookup, ["o_line", "member"], "left")
        .groupBy(*PAIR, "member")
        .agg(F.least(F.max("times"), F.min(found)).alias("mult"))
        .where(F.col("mult") > 0)
    )
    return _lists_from_multiplicity(kept, "mult")


def mutual_friends_multiset(parsed: DataFrame) -> DataFrame:
    """Bag intersection of every list a pair received; empty with one list.

    Members of the pair's smallest list are the only candidates. Each one is
    looked up, by (line, member), in every other list the pair received; its
    multiplicity is the smallest count found, 0 if a list lacks it.
    """
    return _from_lists(parsed, _multiset_rest)


def _repeats_rest(received: DataFrame, members: DataFrame) -> DataFrame:
    """Every ID that a pair's lists hold k > 1 times in all, k - 1 times."""
    in_max = members.select(F.col("line_key").alias("m_line"), "member", "times")
    largest = received.where(F.col("line_key") == F.col("largest")).select(
        *PAIR, F.col("line_key").alias("m_line"), F.col("copies").alias("m_copies")
    )
    rest = received.where(F.col("line_key") != F.col("largest")).select(*PAIR, "line_key", "copies")
    scanned = (
        rest.join(members.select("line_key", "member", "times"), "line_key")
        .groupBy(*PAIR, "member")
        .agg(F.sum(F.col("copies") * F.col("times")).alias("w"))
    )
    max_repeated = largest.join(in_max.where(F.col("times") >= 2), "m_line").select(
        *PAIR, "member", (F.col("m_copies") * F.col("times")).alias("w")
    )
    max_twice = (
        largest.where(F.col("m_copies") >= 2)
        .join(in_max.where(F.col("times") == 1), "m_line")
        .select(*PAIR, "member", F.col("m_copies").alias("w"))
    )
    max_looked_up = (
        scanned.select(*PAIR, "member")
        .join(largest.where(F.col("m_copies") == 1), PAIR)
        .join(in_max.where(F.col("times") == 1), ["m_line", "member"])
        .select(*PAIR, "member", F.lit(1).cast("bigint").alias("w"))
    )
    totals = (
        scanned.unionByName(max_repeated)
        .unionByName(max_twice)
        .unionByName(max_looked_up)
        .groupBy(*PAIR, "member")
        .agg(F.sum("w").alias("total"))
        .where(F.col("total") >= 2)
        .withColumn("emitted", F.col("total") - 1)
    )
    return _lists_from_multiplicity(totals, "emitted")


def mutual_friends_repeats(parsed: DataFrame) -> DataFrame:
    """An ID seen k times among the lists a pair received is emitted k − 1 times.

    The total count of an ID is the sum over received lists of (copies of the
    list) × (times it holds the ID). Apart from the pair's largest list, every
    list is scanned. From the largest list only the members that reach a total
    of two on their own (repeated in it, or the whole list when it arrives
    twice) are scanned; its other members are looked up for the IDs already
    found elsewhere.
    """
    return _from_lists(parsed, _repeats_rest)
