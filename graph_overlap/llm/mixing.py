"""Mixing sources to target weights along a curriculum.

Every source has a weight that changes over the training run, given at evenly
spaced moments and linear between them. Its integral is the source's weight as a
whole and gives the words the mix should take from it, its target. A source's
documents stand in a fixed random order, over and over, as one stream of words;
its target is the part of the stream that is used. The weight so far tells how
many of these words are due at each moment, and turned round, at which moment
each document is due: its position in the run. Sorting all documents by position
gives the training order.

Sources are cut into buckets by the random order, so running totals of a source
of any size are spread over all tasks. DataFrame functions do all the work.

Defined results for odd input: a null source is a source of its own, after all
others; documents without words are never taken; repeated rows are documents of
their own; an empty table has no rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graph_overlap.operators.stats import rank_by
from graph_overlap.sources.storage import checkpointed

#: Weights over the run for the first source, the second and so on, repeating: steady at 1, fading at 2 and growing at 3 on average.
SCHEDULES = ((1, 1), (3, 1), (2, 4))
#: Documents in one bucket of a source, about.
BUCKET_ROWS = 50_000


def _pieces(schedule: Sequence[float]) -> tuple[float, Column]:
    """The integral of a schedule, and its linear pieces: start, length, both weights, share of the integral before and in each."""
    length = 1 / (len(schedule) - 1)
    areas = [(a + b) / 2 * length for a, b in zip(schedule, schedule[1:])]
    total, before, pieces = sum(areas), 0.0, []
    for i, area in enumerate(areas):
        numbers = (i * length, length, schedule[i], schedule[i + 1], before / total, area / total)
        names = ("start", "length", "from", "to", "before", "share")
        pieces.append(F.struct(*[F.lit(float(x)).alias(name) for x, name in zip(numbers, names)]))
        before += area
    return total, F.array(*pieces)


def _moment(pieces: Column, due: Column) -> Column:
    """When the share ``due`` of a source's words is reached, from 0 to 1: the schedule's integral turned round."""

    def inside(p: Column) -> Column:
        part = F.least((due - p["before"]) / p["share"], F.lit(1.0))
        root = F.sqrt(p["from"] * p["from"] + (p["to"] * p["to"] - p["from"] * p["from"]) * part)
        return p["start"] + p["length"] * F.when(part > 0, part * (p["from"] + p["to"]) / (p["from"] + root)).otherwise(0.0)

    reached = F.filter(pieces, lambda p: (p["share"] > 0) & (p["before"] <= due))
    return inside(F.try_element_at(reached, F.lit(-1)))


def source_targets(sizes: DataFrame, schedules: Sequence[Sequence[float]] = SCHEDULES, most: int = 3) -> DataFrame:
    """``sizes(key, source_size)`` with ``pieces`` of the schedule and ``target``.

    The targets share the sum of all sizes by weight. None is above ``most``
    times its source's size; what that frees goes to the others by weight.
    """
    parts = [_pieces(s) for s in schedules]
    turn = (F.col("position") - 1) % len(parts)
    pick = lambda values: F.element_at(F.array(*values), (turn + 1).cast("int"))
    ranked = rank_by(sizes, "key").select(
        "key", "source_size", pick([F.lit(float(total)) for total, _ in parts]).alias("weight"), pick([p for _, p in parts]).alias("pieces")
    )
    ranked = checkpointed(ranked, "weighted_sources")
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    limit, level = most * F.col("source_size"), 0.0
    while True:
        # Words for one unit of weight, once the sources at their limit have theirs.
        full = F.col("weight") * level > limit
        held, weights = ranked.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        higher = (total - (held or 0)) / weights if weights else level
        if higher <= level:
            return ranked.withColumn("target", F.least(F.col("weight") * level, limit.cast("double")))
        level = higher


def mix_sources(docs: DataFrame, columns: Sequence[str] = ("doc_id",), schedules: Sequence[Sequence[float]] = SCHEDULES, most: int = 3) -> DataFrame:
    """The training order of ``docs(doc_id, source, text)``: one row for each time that a document is used, sorted by ``position``.

    ``use`` numbers a document's uses from 1; a document never used has one
    row with a null ``position``, at the end. ``words`` are those taken in this use: all,
    but for the document at which the source reaches its target. ``size, source_size,
    target, taken`` are the words of the document, those of its source, the
    source's target and what the mix takes of the document in total. ``columns``
    names the columns of ``docs`` to keep.
    """
    key = F.when(F.col("source").isNull(), "1").otherwise(F.concat(F.lit("0"), "source"))
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")
    sized = docs.select(
        key.alias("key"), size.alias("size"), F.xxhash64("doc_id", "text").alias("order"), F.col("doc_id").alias("id"),
        F.struct(*columns).alias("row"),
    )
    sized = checkpointed(sized, "sizes")
    buckets = sized.count() // BUCKET_ROWS + 1
    sized = sized.withColumn("bucket", F.pmod("order", F.lit(buckets)))

    totals = sized.groupBy("key", "bucket").agg(F.sum("size").alias("held"))
    earlier = F.sum("held").over(Window.partitionBy("key").orderBy("bucket")) - F.col("held")
    totals = checkpointed(totals.select("key", "bucket", "held", earlier.alias("earlier")), "bucket_sizes")
    targets = source_targets(totals.groupBy("key").agg(F.sum("held").alias("source_size")), schedules, most)

    in_bucket = Window.partitionBy("key", "bucket").orderBy("order", "id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = sized.withColumn("begin", F.sum("size").over(in_bucket) - F.col("size"))
    placed = placed.join(totals.drop("held"), ["key", "bucket"]).join(targets, "key")

    def use(round_: Column) -> Column:
        begin = round_ * F.col("source_size") + F.col("begin") + F.col("earlier")
        words = F.least(F.col("size"), F.round("target").cast("long") - begin)
        return F.struct((round_ + 1).alias("use"), words.alias("words"), F.try_divide(begin, F.col("target")).alias("due"))

    uses = F.filter(F.transform(F.sequence(F.lit(0), F.lit(most - 1)), use), lambda u: u["words"] > 0)
    taken = F.aggregate("uses", F.lit(0).cast("long"), lambda sum_, u: sum_ + u["words"])
    mixed = placed.withColumn("uses", uses).select(
        "row", "id", "order", "size", "source_size", "target", taken.alias("taken"), "pieces", F.explode_outer("uses").alias("used")
    )
    mixed = mixed.select(
        "row.*", "id", "order", F.coalesce("used.use", F.lit(1)).alias("use"), F.coalesce("used.words", F.lit(0)).cast("long").alias("words"),
        "size", "source_size", "target", "taken", _moment(F.col("pieces"), F.col("used.due")).alias("position"),
    )
    # Written before the sort, which reads its input twice.
    mixed = checkpointed(mixed.withColumnsRenamed({"id": "_id", "order": "_order"}), "mixed")
    return mixed.orderBy(F.asc_nulls_last("position"), "_order", "_id", "use").drop("_id", "_order")
