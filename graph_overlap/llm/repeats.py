"""Removes long byte strings that a corpus holds more than once.

Every string of ``length`` bytes is known by its minimizer, the smallest-hashed
short string inside it, so equal strings meet under the same key. Neighbouring
strings with one minimizer form a fragment. A fragment that occurs again as a
whole is all repeated. Fragments that share a key but differ, as at the edges
of copied passages, are indexed together: a run-length compressed
Burrows-Wheeler transform with the match lengths sampled at its run ends, from
which the match length of every position streams in text order.

Keys with more text than one index should hold are compared string by string
instead, spread over all tasks; both ways are exact.

Defined results for odd input: a null text is empty; texts shorter than
``length`` keep everything; repeated rows are copies of each other, so all of
them lose what is long enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graph_overlap.llm.words import mix, rolling_sums, text_slices
from graph_overlap.sources.storage import checkpointed

#: Bytes of a minimizer.
SEED = 40
#: Text bytes in one index.
INDEX_BYTES = 2_000_000
#: Size of the table that thins the scan for fragment texts.
FILTER_SLOTS = 1 << 26
#: Never part of UTF-8: stands between the fragments of an index.
_BETWEEN = 255

_POSITION = np.uint64(31)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, ~np.uint64(0))
    padded[: len(values)] = values
    padded = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(padded, axis=1).ravel()
    n = len(values) - width + 1
    return np.minimum(ahead[:n], behind[width - 1 : width - 1 + n])


def fragments(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """``text, start, size, key, mark`` of every fragment of some texts that lie end to end."""
    if len(data) < length:
        return tuple(np.empty(0, np.int64) for _ in range(5))
    sums, inverse = rolling_sums(data)
    grams = mix((sums[SEED:] - sums[:-SEED]) * inverse[: len(data) - SEED + 1])
    # Leftmost on equal hashes, so equal strings agree on the place.
    placed = (grams >> _POSITION << _POSITION) | np.arange(len(grams), dtype=np.uint64)
    place = (_sliding_minimum(placed, length - SEED + 1) & np.uint64(2**31 - 1)).astype(np.int64)
    starts = np.arange(len(place))
    text = np.searchsorted(ends, starts, side="right")
    whole = np.flatnonzero(starts + length <= ends[text])
    if not len(whole):
        return tuple(np.empty(0, np.int64) for _ in range(5))
    place, text = place[whole], text[whole]
    first = np.flatnonzero(np.concatenate([[True], (np.diff(place) != 0) | (np.diff(text) != 0)]))
    start = whole[first]
    stop = whole[np.append(first[1:], len(whole)) - 1] + length
    mark = mix((sums[stop] - sums[start]) * inverse[start] + (stop - start).astype(np.uint64))
    return text[first], start, stop - start, grams[place[first]].view(np.int64), mark.view(np.int64)


def match_lengths(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For every position the length of the longest match that begins elsewhere too (exact up to 512).

    ``starts`` are the positions where fragments begin.
    """
    n = len(text)
    padded = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
    first = sum(padded[i : i + n] << np.uint64(56 - 8 * i) for i in range(8))
    ranks = [np.unique(first, return_inverse=True)[1]]
    span = 8
    while span < 512:  # ranks by 16, 32, ... bytes from those by half as many
        later = np.zeros(n, np.int64)
        later[: max(0, n - span)] = ranks[-1][span:] + 1
        ranks.append(np.unique(ranks[-1] * (n + 1) + later, return_inverse=True)[1])
        span *= 2
    order = np.argsort(ranks[-1], kind="stable")
    before = text[order - 1]
    run_ends = np.flatnonzero(np.concatenate([[True], before[1:] != before[:-1]]))

    sampled = np.zeros(n, bool)
    sampled[order[run_ends]] = sampled[starts] = sampled[0] = True
    at = np.flatnonzero(sampled)
    row = np.empty(n, np.int64)
    row[order] = np.arange(n)
    previous = order[np.maximum(row[at] - 1, 0)]
    common = np.zeros(len(at), np.int64)
    a, b = at.copy(), previous.copy()
    for rank in reversed(ranks):
        inside = (a < n) & (b < n)
        same = inside & (rank[np.minimum(a, n - 1)] == rank[np.minimum(b, n - 1)])
        common[same] += span
        a[same] += span
        b[same] += span
        span //= 2
    for _ in range(7):  # what is left is shorter than the first ranks' 8 bytes
        same = (a < n) & (b < n)
        same &= text[np.minimum(a, n - 1)] == text[np.minimum(b, n - 1)]
        common[same], a, b = common[same] + 1, np.where(same, a + 1, n), np.where(same, b + 1, n)
    common[row[at] == 0] = 0

    # Inside a run the match with the previous suffix shrinks by one with each byte of text.
    last = np.cumsum(sampled) - 1
    length = np.maximum(common[last] - (np.arange(n) - at[last]), 0)
    by_row = np.append(length[order], 0)
    return np.maximum(by_row[row], by_row[row + 1])


def _repeated_strings(parts: list[np.ndarray], length: int) -> list[tuple[int, int, int]]:
    """``(fragment, from, to)``: runs of bytes covered by strings that occur elsewhere in the fragments."""
    sizes = np.array([len(p) + 1 for p in parts])
    starts = np.cumsum(sizes) - sizes
    text = np.full(sizes.sum(), _BETWEEN, np.uint8)
    for start, part in zip(starts, parts):
        text[start : start + len(part)] = part
    owner = np.repeat(np.arange(len(parts)), sizes)
    place = np.arange(len(text)) - starts[owner]
    found = np.flatnonzero((match_lengths(text, starts) >= length) & (place + length < sizes[owner]))
    if not len(found):
        return []
    cut = np.flatnonzero(np.diff(found) != 1)
    first, last = found[np.append(0, cut + 1)], found[np.append(cut, len(found) - 1)]
    return list(zip(owner[first].tolist(), place[first].tolist(), (place[last] + length).tolist()))


def _fragment_texts(docs: DataFrame, keys: DataFrame, length: int) -> DataFrame:
    """``key, mark, bytes`` of all fragments under the keys (and a few more), each once per task at least."""
    slots = keys.select(F.pmod("key", F.lit(FILTER_SLOTS)).alias("slot")).distinct().toArrow()
    wanted = np.zeros(FILTER_SLOTS, bool)
    wanted[slots["slot"].to_numpy()] = True
    sent = docs.sparkSession.sparkContext.broadcast(np.packbits(wanted))  # fixed size

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, seen = sent.value, set()
        for batch in batches:
            for _, data, ends in text_slices(batch, "text"):
                _, start, size, key, mark = fragments(data, ends, length)
                slot = key % FILTER_SLOTS
                chosen = []
                for i in np.flatnonzero((table[slot >> 3] >> (7 - (slot & 7))) & 1).tolist():
                    if mark[i] not in seen:
                        seen.add(mark[i])
                        chosen.append(i)
                if len(seen) > 500_000:
                    seen.clear()
                texts = [data[start[i] : start[i] + size[i]].tobytes() for i in chosen]
                yield pa.RecordBatch.from_arrays([pa.array(key[chosen]), pa.array(mark[chosen]), pa.array(texts, pa.binary())], ["key", "mark", "bytes"])

    return docs.select("text").mapInArrow(cut, "key long, mark long, bytes binary")


def _indexed(length: int):
    """Searches fragments that arrive in order of their keys, a few keys at a time."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, marks, parts, held = [], [], [], 0

        def found() -> pa.RecordBatch:
            rows = [(keys[i], marks[i], a, b) for i, a, b in _repeated_strings(parts, length)] if parts else []
            return pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in (zip(*rows) if rows else ((), (), (), ()))], ["key", "mark", "begin", "end"]
            )

        for batch in batches:
            for key, mark, text in zip(batch["key"].to_pylist(), batch["mark"].to_pylist(), batch["bytes"].to_pylist()):
                if keys and key != keys[-1] and held >= INDEX_BYTES:
                    yield found()
                    keys, marks, parts, held = [], [], [], 0
                if not keys or (key, mark) != (keys[-1], marks[-1]):
                    keys.append(key)
                    marks.append(mark)
                    parts.append(np.frombuffer(text, np.uint8))
                    held += len(text)
        yield found()

    return search


def _strings(length: int):
    """Every string of some fragments by hash."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, mark, text in zip(batch["key"].to_pylist(), batch["mark"].to_pylist(), batch["bytes"].to_pylist()):
                sums, inverse = rolling_sums(np.frombuffer(text, np.uint8))
                hashes = mix((sums[length:] - sums[:-length]) * inverse[: len(text) - length + 1]).view(np.int64)
                n = len(hashes)
                columns = [np.full(n, key), np.full(n, mark), np.arange(n), hashes]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["key", "mark", "begin", "string"])

    return split


def _covered(docs: DataFrame, length: int) -> DataFrame:
    """``id, begin, end``: byte ranges of texts made of repeated strings."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, ends in text_slices(batch, "text"):
                text, start, size, key, mark = fragments(data, ends, length)
                ids = rows["id"].to_numpy()[text] if len(text) else text
                begin = start - np.concatenate([[0], ends])[text] if len(text) else start
                yield pa.RecordBatch.from_arrays(list(map(pa.array, (ids, begin, size, key, mark))), ["id", "begin", "size", "key", "mark"])

    every = docs.select("id", "text").mapInArrow(cut, "id long, begin long, size long, key long, mark long")
    every = checkpointed(every, "fragments")
    keys = every.groupBy("key").agg(F.count("*").alias("n"), (F.min("mark") != F.max("mark")).alias("mixed"))
    shared = checkpointed(every.join(keys.where("n > 1").select("key", "mixed"), "key"), "shared")

    distinct = shared.groupBy("key", "mark", "mixed").agg(F.count("*").alias("n"), F.first("size").alias("size"))
    distinct = checkpointed(distinct, "distinct")
    mixed = distinct.where("mixed").groupBy("key").agg((F.sum("size") > INDEX_BYTES).alias("large"))
    mixed = checkpointed(mixed, "mixed")
    texts = _fragment_texts(docs, mixed, length).join(mixed, "key")
    texts = checkpointed(texts, "texts")
    parts = texts.where("NOT large").select("key", "mark", "bytes").repartition("key").sortWithinPartitions("key", "mark")
    ranges = parts.mapInArrow(_indexed(length), "key long, mark long, begin long, end long")

    single = texts.where("large").groupBy("key", "mark").agg(F.first("bytes").alias("bytes"))
    strings = checkpointed(single.mapInArrow(_strings(length), "key long, mark long, begin long, string long"), "strings")
    again = strings.groupBy("string").count().where("count > 1").select("string")
    by_string = strings.join(again, "string").select("key", "mark", "begin", (F.col("begin") + length).alias("end"))

    whole = distinct.where("n > 1").select("key", "mark", F.lit(0).cast("long").alias("begin"), F.col("size").alias("end"))
    found = whole.unionByName(ranges).unionByName(by_string).toDF("key", "mark", "first", "last")
    placed = shared.join(found, ["key", "mark"])
    return placed.select("id", (F.col("begin") + F.col("first")).alias("begin"), (F.col("begin") + F.col("last")).alias("end"))


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed, runs = [], [], []
        for text, ranges in zip(batch["text"], batch["ranges"]):
            data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
            change = np.zeros(len(data) + 1, np.int32)
            if ranges.is_valid and len(ranges):
                flat = ranges.values.flatten()
                np.add.at(change, flat[0].to_numpy(), 1)
                np.add.at(change, flat[1].to_numpy(), -1)
            covered = np.cumsum(change[:-1]) > 0
            kept.append(data[~covered].tobytes())
            removed.append(int(covered.sum()))
            runs.append(int((np.diff(covered.astype(np.int8), prepend=0) == 1).sum()))
        columns = [batch["doc_id"], pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "kept", "n_removed", "n_spans"])


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """``doc_id, kept, n_removed, n_spans`` for every row of ``docs(doc_id, text)``.

    ``kept`` is the text's UTF-8 bytes without those inside any string of
    ``length`` bytes that also starts anywhere else in the table. Matches never
    cross texts. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("id"), "text")
    ranges = _covered(docs, length).groupBy("id").agg(F.collect_set(F.struct("begin", "end")).alias("ranges"))
    held = docs.join(ranges, "id", "left").select("doc_id", "text", "ranges")
    return held.mapInArrow(_without, "doc_id long, kept binary, n_removed long, n_spans long")
