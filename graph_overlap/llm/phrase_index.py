"""Benchmark decontamination with a distributed positional inverted index.

:func:`build_index` stores the postings of every word of every document, one
row per segment of documents, so a lost task only repeats its segments.
:func:`find_items` answers phrase queries against all segments: in each one a
query starts from its locally rarest word and keeps the places where the
offset-adjusted postings of all its other words agree. Queries are sent out in
blocks of bounded size; documents are never shuffled.

Defined results for odd input: a null or wordless text has no words and no
hits; an item without words is never found; repeated rows each get their own
result; items repeated under one ``item_id`` count once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graph_overlap.llm.words import LETTERS_DIGITS, hashed_words, text_slices
from graph_overlap.sources.storage import checkpointed

#: Words in one segment of the index; a document is never split.
SEGMENT_WORDS = 50_000
#: Bytes of item texts sent out as one block of queries.
BLOCK_BYTES = 4_000_000

_SEGMENT = "rows array<long>, doc_ids array<long>, ends array<int>, terms array<long>, first array<int>, places array<int>"


def _segment(rows: list[int], ids: list, ends: list[int], words: np.ndarray) -> pa.RecordBatch:
    """One index row: distinct terms in order, where each one's postings begin, and the word positions."""
    order = np.argsort(words, kind="stable")
    terms, first = np.unique(words[order], return_index=True)
    columns = [
        pa.array([rows], pa.list_(pa.int64())),
        pa.array([ids], pa.list_(pa.int64())),
        pa.array([ends], pa.list_(pa.int32())),
        *(
            pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), pa.array(x))
            for x in (terms.view(np.int64), first.astype(np.int32), order.astype(np.int32))
        ),
    ]
    return pa.RecordBatch.from_arrays(columns, ["rows", "doc_ids", "ends", "terms", "first", "places"])


def build_index(docs: DataFrame) -> DataFrame:
    """The written index of ``docs(doc_id, text)``: one row per segment."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        rows, ids, ends, words, n = [], [], [], [], 0
        for batch in batches:
            for part, data, stops in text_slices(batch, "text"):
                hashes, upto = hashed_words(data, stops, LETTERS_DIGITS)
                rows += range(row, row + len(part))
                ids += part["doc_id"].to_pylist()
                ends += (upto + n).tolist()
                words.append(hashes)
                row, n = row + len(part), n + len(hashes)
                if n >= SEGMENT_WORDS:
                    yield _segment(rows, ids, ends, np.concatenate(words))
                    rows, ids, ends, words, n = [], [], [], [], 0
        if rows:
            yield _segment(rows, ids, ends, np.concatenate(words))

    return checkpointed(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(index, _SEGMENT), "postings")


def _queries(items: pa.Table, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct windows of all items: word hashes (short items padded), lengths, and the item of each."""
    found: dict[tuple, None] = {}
    for batch in items.to_batches():
        for part, data, stops in text_slices(batch, "text"):
            hashes, upto = hashed_words(data, stops, LETTERS_DIGITS)
            begin = 0
            for item, end in zip(part["item"].to_pylist(), upto.tolist()):
                size = min(window, end - begin)
                for at in range(begin, end - size + 1) if size else ():
                    found[(item, size, *hashes[at : at + size].tolist(), *[0] * (window - size))] = None
                begin = end
    table = list(found)
    words = np.array([q[2:] for q in table], dtype=np.uint64).reshape(-1, window)
    return words.view(np.int64), np.array([q[1] for q in table], np.int64), np.array([q[0] for q in table], np.int64)


def _search(segment: dict, words: np.ndarray, sizes: np.ndarray, gap: int) -> tuple[np.ndarray, np.ndarray]:
    """``(query, start)`` of every match: words in place, or each at most ``gap`` places off."""
    terms, first = segment["terms"].view(np.uint64), segment["first"].astype(np.int64)
    places = segment["places"].astype(np.int64)
    counts = np.diff(np.append(first, len(places)))
    if not len(terms):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    slot = np.minimum(np.searchsorted(terms, words.view(np.uint64)), len(terms) - 1)
    used = np.arange(words.shape[1]) < sizes[:, None]
    there = np.flatnonzero(np.all((terms[slot] == words.view(np.uint64)) | ~used, axis=1))
    frequency = np.where(used[there], counts[slot[there]], np.iinfo(np.int64).max)
    rare_first = np.argsort(frequency, axis=1, kind="stable")

    # Postings of all terms as one ordered list of (term, place).
    postings = (np.repeat(np.arange(len(terms)), counts) << 32) + places
    offset = rare_first[:, 0]
    anchor = slot[there, offset]
    take = counts[anchor]
    query = np.repeat(np.arange(len(there)), take)
    within = np.arange(len(query)) - np.repeat(np.cumsum(take) - take, take)
    start = places[first[anchor][query] + within] - offset[query]
    for k in range(1, words.shape[1]):
        offset = rare_first[query, k]
        needed = offset < sizes[there[query]]
        wanted = (slot[there[query], offset] << 32) + np.maximum(start + offset, 0)
        low = np.searchsorted(postings, np.maximum(wanted - gap, slot[there[query], offset] << 32))
        hit = postings[np.minimum(low, len(postings) - 1)]
        agrees = (low < len(postings)) & (hit <= wanted + gap) & (start + offset >= 0)
        query, start = query[agrees | ~needed], start[agrees | ~needed]
    return there[query], start


def _matches(index: DataFrame, items: pa.Table, window: int, gap: int) -> DataFrame:
    """``row, item, spans``: word ranges ``[from, to)`` of each item's matches in each document."""
    sent = index.sparkSession.sparkContext.broadcast(_queries(items, window))  # at most one block

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, sizes, owner = sent.value
        for batch in batches:
            for i in range(len(batch)):
                segment = {c: batch[c][i].values.to_numpy(zero_copy_only=False) for c in ("rows", "ends", "terms", "first", "places")}
                query, start = _search(segment, words, sizes, gap)
                ends = segment["ends"].astype(np.int64)
                doc = np.searchsorted(ends, start, side="right")
                inside = (start >= 0) & (doc == np.searchsorted(ends, start + sizes[query] - 1, side="right"))
                query, start, doc = query[inside], start[inside], doc[inside]
                begin = np.where(doc > 0, ends[doc - 1], 0)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(segment["rows"][doc], pa.int64()),
                        pa.array(owner[query]),
                        pa.array(start - begin),
                        pa.array(np.minimum(start + sizes[query] + gap, ends[doc]) - begin),
                    ],
                    ["row", "item", "start", "stop"],
                )

    columns = index.select("rows", "ends", "terms", "first", "places")
    return columns.mapInArrow(search, "row long, item long, start long, stop long")


def find_items(docs: DataFrame, items: DataFrame, window: int = 10, gap: int = 0) -> DataFrame:
    """What each document repeats from the items.

    Takes ``docs(doc_id, text)`` and ``items(item_id, text)``; other columns
    are ignored. A match is ``window`` consecutive item words, or a whole
    shorter item. With ``gap`` above 0 each word may stand that many places
    away from where the phrase has it. Returns ``doc_id, n_words``, ``n_hit``
    (words inside any match) and ``item_ids`` (sorted as strings).
    """
    index = build_index(docs)
    numbered = items.select(F.col("item_id").cast("string"), "text").where("text IS NOT NULL").distinct()
    numbered = checkpointed(numbered.withColumn("item", F.monotonically_increasing_id()), "items")
    blocks = math.ceil((numbered.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / BLOCK_BYTES)
    matches = None
    for block in range(max(1, blocks)):
        texts = numbered.where(F.pmod(F.xxhash64("item"), F.lit(max(1, blocks))) == block).select("item", "text")
        found = _matches(index, texts.toArrow(), window, gap)
        matches = found if matches is None else matches.unionByName(found)

    per_doc = (
        matches.join(numbered.select("item", "item_id"), "item")
        .groupBy("row")
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("spans"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    # Spans come in order of their start: each adds what lies beyond the furthest end so far.
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    grow = lambda acc, s: F.struct(
        (acc["n"] + F.greatest(F.lit(0), s["stop"] - F.greatest(s["start"], acc["end"]))).alias("n"),
        F.greatest(acc["end"], s["stop"]).alias("end"),
    )
    hits = per_doc.select("row", F.aggregate("spans", zero, grow)["n"].alias("n_hit"), "item_ids")

    every = index.select(F.posexplode(F.arrays_zip("rows", "doc_ids", "ends")).alias("i", "d"), "ends")
    words = F.col("d.ends") - F.when(F.col("i") > 0, F.get("ends", F.col("i") - 1)).otherwise(0)
    every = every.select(F.col("d.rows").alias("row"), F.col("d.doc_ids").alias("doc_id"), words.cast("long").alias("n_words"))
    return every.join(hits, "row", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )
