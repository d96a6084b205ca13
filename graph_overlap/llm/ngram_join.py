"""Near-duplicate documents by an exact Jaccard join over word n-grams.

Two texts link when their sets of distinct n-grams overlap enough. The join
finds all such links between different texts without comparing all pairs:

* texts with the same set are one class, so copies are never paired;
* every set is put in one global order, rare n-grams first, and two sets that
  link must share one of their first few (the prefix filter);
* sizes, positions of the shared n-gram and a sketch of the whole set that
  bounds the difference from below (as suffix filter) rule out most of the
  rest inside the join itself;
* every pair left is verified once, on the whole sets.

A big group of near copies shares its prefix n-grams among all members.
Its members are first verified against the group's most typical text; only
texts that this leaves in different groups are paired with each other.

Defined results for odd input: a null or wordless text has an empty set and
links with nothing; a text with fewer words than ``n`` has its whole word
sequence as its one n-gram; repeated rows link like copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graph_overlap.llm.words import NOT_SPACE, hashed_words, mix, text_slices
from graph_overlap.operators.components import components
from graph_overlap.sources.storage import checkpointed, stored_by

#: N-grams are counted by so many hash buckets for the rare-first order.
ORDER_BUCKETS = 1 << 16
#: Bits of the sketch that goes into the join; a pair's second sketch has at least four bits for each n-gram.
SKETCH_BITS = 512
#: Size of the table that thins the scan for whole sets.
FILTER_SLOTS = 1 << 23


def _ngram_sets(batch: pa.RecordBatch, n: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Runs of rows with the sorted distinct n-gram hashes of each row's text."""
    for rows, data, ends in text_slices(batch, "text"):
        words, upto = hashed_words(data, ends, NOT_SPACE)
        grams = np.zeros(max(0, len(words) - n + 1), np.uint64)
        for k in range(n):
            grams = mix(grams + words[k : len(words) - n + 1 + k] + np.uint64(k))
        sets, first = [], 0
        for last in upto.tolist():
            if last - first >= n:
                sets.append(np.unique(grams[first : last - n + 1]))
            else:
                short = np.zeros(min(1, last - first), np.uint64)
                for word in words[first:last]:
                    short = mix(short + word + np.uint64(n + last - first))
                sets.append(short)
            first = last
        yield rows, sets


def _mark(s: np.ndarray) -> int:
    """One hash of a whole set."""
    return int(mix(np.add.reduce(mix(s), keepdims=True) + np.uint64(len(s)))[0])


def _parity(s: np.ndarray, bits: int) -> np.ndarray:
    """One bit per hash part of a set, telling whether the part holds an odd number of n-grams."""
    parts = np.bincount((s & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((parts & 1).astype(bool)).view(np.int64)


def _order_counts(docs: DataFrame, n: int) -> np.ndarray:
    """How often n-grams fall into each of :data:`ORDER_BUCKETS` buckets, over all texts."""

    def count(batches):
        total = np.zeros(ORDER_BUCKETS, np.int64)
        for batch in batches:
            for _, sets in _ngram_sets(batch, n):
                total += np.bincount((np.concatenate(sets) >> np.uint64(48)).astype(np.int64), minlength=ORDER_BUCKETS)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    counted = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    order = np.zeros(ORDER_BUCKETS, np.int64)
    rows = counted.toArrow()  # one row per bucket at most
    order[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return order


def _signatures(docs: DataFrame, n: int, percent: int, order: np.ndarray) -> DataFrame:
    """Per document: set size, set hash, the prefix in global order, and both sketches."""
    shared = docs.sparkSession.sparkContext.broadcast(order)  # fixed size

    def sign(batches):
        for batch in batches:
            for rows, sets in _ngram_sets(batch, n):
                counts = shared.value
                sizes, prefixes, sketches, wide, marks = [], [], [], [], []
                for s in sets:
                    length = len(s) - -(-percent * len(s) // 100) + 1 if len(s) else 0
                    rank = counts[(s >> np.uint64(48)).astype(np.int64)]
                    if length < len(s):
                        # Everything up to the last rank that the prefix needs, then in full order.
                        near = np.flatnonzero(rank <= np.partition(rank, length - 1)[length - 1])
                        s_near = s[near]
                        prefix = s_near[np.lexsort((s_near, rank[near]))][:length]
                    else:
                        prefix = s[np.lexsort((s, rank))]
                    sizes.append(len(s))
                    prefixes.append(prefix.view(np.int64))
                    sketches.append(_parity(s, SKETCH_BITS))
                    wide.append(_parity(s, max(SKETCH_BITS, 1 << (4 * len(s)).bit_length())))
                    marks.append(_mark(s))
                ends = np.concatenate([[0], np.cumsum([len(p) for p in prefixes])]).astype(np.int32)
                flat = pa.array(np.concatenate(sketches))
                wide_ends = np.cumsum([0, *map(len, wide)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        rows["doc_id"],
                        pa.array(sizes, pa.int64()),
                        pa.array(np.array(marks, np.uint64).view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(prefixes))),
                        pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * (SKETCH_BITS // 64)), flat),
                        pa.ListArray.from_arrays(pa.array(wide_ends), pa.array(np.concatenate(wide))),
                    ],
                    ["doc_id", "size", "mark", "prefix", "sketch", "wide"],
                )

    schema = "doc_id long, size long, mark long, prefix array<long>, sketch array<long>, wide array<long>"
    return docs.select("doc_id", "text").mapInArrow(sign, schema)


def _whole_sets(docs: DataFrame, wanted: DataFrame, n: int) -> DataFrame:
    """``id, grams``: one row for each set of the wanted documents (and a few more), without shuffling any text.

    The scan is thinned by a table of fixed size that holds the wanted
    ``doc_id`` values modulo :data:`FILTER_SLOTS`. Copies that come along are
    dropped in the tasks first, so a text with very many copies stays one row
    for each task. The sets are stored by ``id`` and shuffled only once.
    """
    slots = wanted.select(F.pmod("doc", F.lit(FILTER_SLOTS)).alias("slot")).distinct().toArrow()
    held = np.zeros(FILTER_SLOTS, bool)
    held[slots["slot"].to_numpy()] = True
    held = docs.sparkSession.sparkContext.broadcast(np.packbits(held))

    def build(batches):
        seen = set()
        for batch in batches:
            slot = batch["doc_id"].to_numpy(zero_copy_only=False) % FILTER_SLOTS
            chosen = batch.filter(pa.array((held.value[slot >> 3] >> (7 - (slot & 7))) & 1 == 1))
            for _, sets in _ngram_sets(chosen, n):
                new = {mark: s for s in sets if (mark := _mark(s)) not in seen}
                if not new:
                    continue
                if len(seen) > 500_000:
                    seen.clear()
                seen.update(new)
                ends = np.concatenate([[0], np.cumsum([len(s) for s in new.values()])]).astype(np.int32)
                grams = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(list(new.values())).view(np.int64)))
                ids = np.array(list(new), np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(ids), grams], ["id", "grams"])

    sets = docs.where("doc_id IS NOT NULL").mapInArrow(build, "id long, grams array<long>")
    return stored_by(sets, "id", "sets").groupBy("id").agg(F.first("grams").alias("grams"))


def _could_link(percent: int):
    """Length and positional filters on two entries of the same prefix n-gram."""
    a, b = F.col("size"), F.col("other_size")
    # Everything after the shared entry, and at most the entries before it, can still be shared.
    most = F.least(a - F.col("at"), b - F.col("other_at")) + F.least("at", "other_at")
    return (100 * F.least(a, b) >= percent * F.greatest(a, b)) & ((100 + percent) * most >= percent * (a + b))


def _sketches_agree(percent: int):
    """Sketch filter on two sets: an odd part against an even one holds an n-gram that they don't share."""
    bits = [F.bit_count(F.get("sketch", F.lit(i)).bitwiseXOR(F.get("other_sketch", F.lit(i)))) for i in range(SKETCH_BITS // 64)]
    return (100 + percent) * sum(bits[1:], bits[0]) <= (100 - percent) * (F.col("size") + F.col("other_size"))


def _difference(a: str, b: str):
    """How many n-grams two sets differ in at least, by their wide sketches."""
    words = F.least(F.size(a), F.size(b))

    def narrowed(sketch: str):
        halves = F.slice(sketch, F.lit(1), words), F.slice(sketch, words + 1, words)
        return F.when(F.size(sketch) > words, F.zip_with(*halves, lambda x, y: x.bitwiseXOR(y))).otherwise(F.col(sketch))

    bits = F.zip_with(narrowed(a), narrowed(b), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.aggregate(bits, F.lit(0), lambda total, n: total + n)


def _verified(pairs: DataFrame, classes: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """The ``a, b`` pairs that link: first by their wide sketches, then once each on the whole sets."""
    info = classes.select("id", "doc", "size", "wide")
    sized = pairs.join(info.toDF("a", "doc_a", "size_a", "wide_a"), "a").join(info.toDF("b", "doc_b", "size_b", "wide_b"), "b")
    close = (100 + percent) * _difference("wide_a", "wide_b") <= (100 - percent) * (F.col("size_a") + F.col("size_b"))
    sized = checkpointed(sized.where(close).select("a", "b", "doc_a", "doc_b"), "close")
    pairs = sized.select("a", "b")
    wanted = sized.select(F.explode(F.array("doc_a", "doc_b")).alias("doc"))
    sets = _whole_sets(docs, wanted, n)
    both = pairs.join(sets.toDF("a", "grams_a"), "a").join(sets.toDF("b", "grams_b"), "b")
    common = F.size(F.array_intersect("grams_a", "grams_b"))
    linked = both.where((100 + percent) * common >= percent * (F.size("grams_a") + F.size("grams_b")))
    return checkpointed(linked.select("a", "b"), "links")


def near_duplicates(docs: DataFrame, n: int = 3, percent: int = 90) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs(doc_id, text)``.

    Documents link when ``100 * |intersection| >= percent * |union|`` of their
    n-gram sets; a component is named by its smallest ``doc_id``. Other
    columns of ``docs`` are ignored; rows without ``doc_id`` link with nothing.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    signed = checkpointed(_signatures(docs, n, percent, _order_counts(docs, n)), "signatures")
    # One class per distinct set, known by its first hash.
    classes = signed.where("size > 0 AND doc_id IS NOT NULL").groupBy(F.col("mark").alias("id")).agg(
        F.min("doc_id").alias("doc"), *[F.first(c).alias(c) for c in ("size", "prefix", "sketch", "wide")]
    )
    classes = checkpointed(classes, "classes")

    entries = classes.select("id", "size", F.posexplode("prefix").alias("at", "gram"))
    held = entries.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1")
    entries = checkpointed(entries.join(held, "gram"), "shared_entries")
    sketches = classes.select("id", "size", "sketch")

    # Each n-gram's most typical text: the one whose prefix is shared most widely.
    typical = entries.groupBy("id").agg(F.sum("n").alias("reach"))
    hubs = entries.join(typical, "id").groupBy("gram").agg(F.max(F.struct("reach", "id", "size", "at")).alias("hub"))
    hubs = hubs.select("gram", *[F.col(f"hub.{c}").alias(f"other_{c}") for c in ("id", "size", "at")])
    pair = [F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b")]
    to_hubs = entries.join(hubs, "gram").where((F.col("id") != F.col("other_id")) & _could_link(percent))
    to_hubs = to_hubs.select(*pair).distinct().join(sketches.withColumnRenamed("id", "a"), "a")
    to_hubs = to_hubs.join(sketches.toDF("b", "other_size", "other_sketch"), "b").where(_sketches_agree(percent))
    to_hubs = checkpointed(to_hubs.select("a", "b"), "pairs")
    links = _verified(to_hubs, classes, docs, n, percent)

    grouped = components(links).toDF("id", "component")
    placed = entries.join(grouped, "id", "left").withColumn("component", F.coalesce("component", "id"))
    # Grams whose texts are all together already have nothing left to pair.
    open_grams = placed.groupBy("gram").agg((F.min("component") != F.max("component")).alias("open")).where("open")
    placed = placed.join(open_grams, "gram", "left_semi").join(sketches.select("id", "sketch"), "id")
    placed = checkpointed(placed.select("gram", "id", "size", "at", "sketch", "component"), "placed")
    others = placed.select("gram", *[F.col(c).alias(f"other_{c}") for c in ("id", "size", "at", "sketch", "component")])
    apart = (F.col("id") < F.col("other_id")) & (F.col("component") != F.col("other_component"))
    rest = placed.join(others, "gram").where(apart & _could_link(percent) & _sketches_agree(percent)).select(*pair).distinct()
    rest = checkpointed(rest.join(to_hubs, ["a", "b"], "left_anti"), "rest")
    links = links.unionByName(_verified(rest, classes, docs, n, percent))

    found = classes.select("id", "doc").join(components(links).toDF("id", "component"), "id")
    smallest = found.groupBy("component").agg(F.min("doc").alias("component_id"))
    named = found.join(smallest, "component").select(F.col("id").alias("mark"), "component_id")
    # Copies outside any link still share their class's smallest doc_id.
    named = classes.select(F.col("id").alias("mark"), "doc").join(named, "mark", "left")
    named = named.select("mark", F.coalesce("component_id", "doc").alias("component_id"))
    linked = signed.join(named, (signed["mark"] == named["mark"]) & (F.col("size") > 0) & F.col("doc_id").isNotNull(), "left")
    return linked.select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )
