"""Language-model scores by prediction by partial matching over bytes.

The model is a trie of byte contexts with the counts of the bytes that follow
them, gathered from all training texts. A byte is predicted from its longest
known context; where it never followed that one, an escape leads to the next
shorter context, from which the bytes already ruled out are excluded. A text's
score is the log10 probability of its bytes (A-Z as a-z) and of its end.

Beside it stands a plain word model: the same texts' word counts with half a
count for everything unseen.

All counts stay in a table. Every task gets the scores of frequent contexts and
words; those of the others are joined to the texts that need them.

Defined results for odd input: a null or empty text is only its end; without
training texts every byte is equally likely; repeated rows are each scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graph_overlap.llm.words import LOWER, NOT_SPACE, hashed_words, mix, text_slices
from graph_overlap.sources.storage import checkpointed

#: Bytes in the longest context.
ORDER = 4
#: Least share of the training bytes for a byte after its context, and of the words for a word, that is sent to all tasks.
CODE_SHARE, WORD_SHARE = 5e-7, 1e-5
#: Context codes scored at once.
SCORED_KEYS = 100_000
#: Bytes whose contexts are counted before they are merged, and distinct keys that a task holds at most between merges.
COUNTED_BYTES, HELD_KEYS = 4_000_000, 2_000_000
#: The end of a text, as a byte and as a word.
END_BYTE, END_WORD = 0, int(mix(np.array([1], np.uint64))[0] >> np.uint64(1))


def context_codes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A code for every byte of every text and for each text's end: the byte last, its context before it.

    Also returns where each text's codes end. Before a text's start stand zeros.
    """
    starts = np.concatenate([[0], ends[:-1]])
    data = np.insert(LOWER[data], ends, END_BYTE).astype(np.uint64)
    ends = ends + np.arange(1, len(ends) + 1)
    starts, sizes = starts + np.arange(len(ends)), np.diff(ends, prepend=0)
    codes = data.copy()
    for back in range(1, ORDER + 1):
        before = np.zeros_like(data)
        before[back:] = data[:-back]
        for i in range(back):
            before[starts[sizes > i] + i] = 0
        codes |= before << np.uint64(8 * back)
    return codes, ends


class Lookup:
    """Values by 64-bit key in a few hash tables; each takes what collided in the one before."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.missing = np.full(values.shape[1:], np.nan)
        self._levels = []
        keys = keys.astype(np.uint64)
        while len(keys):
            bits = max(4, int(2 * len(keys)).bit_length())
            place = self._place(keys, bits, len(self._levels))
            held = np.full(1 << bits, ~np.uint64(0))
            held[place] = keys
            index = np.zeros(1 << bits, np.int64)
            index[place] = np.arange(len(keys))
            self._levels.append((bits, held, values[index]))
            lost = held[place] != keys
            keys, values = keys[lost], values[lost]

    @staticmethod
    def _place(keys: np.ndarray, bits: int, level: int) -> np.ndarray:
        salted = (keys + np.uint64(level + 1)) * np.uint64(0x9E3779B97F4A7C15)
        return ((salted ^ (salted >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - bits)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The keys' values; NaN for unknown keys."""
        found = np.full((len(keys), *self.missing.shape), np.nan)
        left = np.arange(len(keys))
        for level, (bits, held, values) in enumerate(self._levels):
            place = self._place(keys[left], bits, level)
            hit = held[place] == keys[left]
            found[left[hit]] = values[place[hit]]
            left = left[~hit]
        return found


class ByteModel:
    """Predicts bytes from ``counts[k]``: codes of ``k`` context bytes and a byte, with their counts."""

    def __init__(self, counts: list[tuple[np.ndarray, np.ndarray]]):
        self._bytes, self._contexts = [], []
        for k, (codes, n) in enumerate(counts):
            order = np.argsort(codes)
            codes, n = codes[order], n[order].astype(float)
            contexts, first, kinds = np.unique(codes >> np.uint64(8), return_index=True, return_counts=True)
            total = np.add.reduceat(n, first) if len(n) else n
            if k:
                at = np.searchsorted(below[0], codes & np.uint64(256**k - 1))
                ruled_out = np.add.reduceat(below[1][at], first) if len(n) else n
                parent = np.searchsorted(below[2], contexts & np.uint64(256 ** (k - 1) - 1))
                left = self._weights(below[3][parent] - ruled_out, below[4][parent] - kinds)
            else:
                left = np.log10(np.maximum(256.0 - kinds, 1))[:, None].repeat(2, 1)
            own = self._weights(total, kinds)
            self._contexts.append(Lookup(contexts, np.column_stack([own, left])))
            self._bytes.append(Lookup(codes, np.log10(n)))
            below = (codes, n, contexts, total, kinds.astype(float))
        # Most bytes follow a longest context as they did before.
        self._seen = Lookup(codes, np.log10(n) - np.repeat(own[:, 0], kinds))

    @staticmethod
    def _weights(total: np.ndarray, kinds: np.ndarray) -> np.ndarray:
        """log10 of all weight in a context, and of the escape's share of it (certain where nothing is left)."""
        whole = np.log10(np.maximum(total + kinds, 1))
        return np.column_stack([whole, np.where(kinds > 0, np.log10(np.maximum(kinds, 1)) - whole, 0.0)])

    def score(self, codes: np.ndarray) -> np.ndarray:
        """log10 probability of each code's byte after its context."""
        result = self._seen(codes)
        open_ = np.flatnonzero(np.isnan(result))
        result[open_] = 0
        left = np.full((len(open_), 2), np.nan)
        for k in range(len(self._bytes) - 1, -1, -1):
            part = codes[open_] & np.uint64(256 ** (k + 1) - 1)
            context = self._contexts[k](part >> np.uint64(8))
            weight = np.where(np.isnan(left), context[:, :2], left)
            n = self._bytes[k](part) if k < len(self._bytes) - 1 else np.full(len(part), np.nan)
            hit = ~np.isnan(n)
            result[open_[hit]] += n[hit] - weight[hit, 0]
            escaped = ~hit & ~np.isnan(context[:, 0])
            result[open_[escaped]] += weight[escaped, 1]
            left = context[~hit, 2:]
            open_ = open_[~hit]
        result[open_] -= np.where(np.isnan(left[:, 0]), np.log10(256), left[:, 0])
        return result


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts of context codes (``word`` false) and of word hashes (true)."""
    fresh: dict[bool, list[np.ndarray]] = {False: [], True: []}
    counts = {word: (np.empty(0, np.uint64), np.empty(0, np.int64)) for word in fresh}

    def merge() -> None:
        for word, parts in fresh.items():
            new, n = np.unique(np.concatenate([*parts, np.empty(0, np.uint64)]), return_counts=True)
            keys, place = np.unique(np.concatenate([counts[word][0], new]), return_inverse=True)
            total = np.bincount(place, np.concatenate([counts[word][1], n]), len(keys))
            counts[word] = keys, total.astype(np.int64)
            parts.clear()

    def flush() -> Iterator[pa.RecordBatch]:
        for word, (keys, n) in counts.items():
            columns = [pa.array(np.full(len(keys), word)), pa.array(keys.view(np.int64)), pa.array(n)]
            yield pa.RecordBatch.from_arrays(columns, ["word", "key", "n"])
            counts[word] = keys[:0], n[:0]

    size = 0
    for batch in batches:
        for _, data, ends in text_slices(batch, "text"):
            fresh[False].append(context_codes(data, ends)[0])
            fresh[True] += [hashed_words(data, ends, NOT_SPACE)[0], np.full(len(ends), END_WORD, np.uint64)]
            size += len(data)
            if size > COUNTED_BYTES:
                merge()
                size = 0
                if sum(len(keys) for keys, _ in counts.values()) > HELD_KEYS:
                    yield from flush()
    merge()
    yield from flush()


def _with_chances(codes: DataFrame) -> DataFrame:
    """``key, n, chance`` for context codes with their counts ``n``, 0 for those only to be scored.

    All that predicts a byte shares the last two bytes of its context, except
    the counts of single bytes and pairs, at most 65,536, which every task gets.
    """
    pairs = codes.where("n > 0").groupBy(F.col("key").bitwiseAND(F.lit(65535)).alias("key")).agg(F.sum("n").alias("n")).toArrow()
    low = pairs["key"].to_numpy().astype(np.uint64), pairs["n"].to_numpy()

    def shortened(keys: np.ndarray, n: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        short, place = np.unique(keys & np.uint64(256 ** (k + 1) - 1), return_inverse=True)
        return short, np.bincount(place, n, len(short))

    def chances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b["key"].to_numpy().astype(np.uint64), b["n"].to_numpy()) for b in batches]
        if not parts:
            return
        keys, n = map(np.concatenate, zip(*parts))
        seen = n > 0
        model = ByteModel([shortened(*(low if k < 2 else (keys[seen], n[seen])), k) for k in range(ORDER + 1)])
        for i in range(0, len(keys), SCORED_KEYS):
            some = keys[i : i + SCORED_KEYS]
            columns = [pa.array(some.view(np.int64)), pa.array(n[i : i + SCORED_KEYS]), pa.array(model.score(some))]
            yield pa.RecordBatch.from_arrays(columns, ["key", "n", "chance"])

    dealt = codes.select("key", "n").repartition(F.shiftright("key", 8).bitwiseAND(F.lit(65535)))
    return dealt.mapInArrow(chances, "key long, n long, chance double")


def _sums(table: Lookup, keys: np.ndarray, ends: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """For each text, the sum of its keys' values in the table and a list of the keys not in it."""
    starts = np.concatenate([[0], ends[:-1]])
    values = table(keys)
    rare = np.isnan(values)
    rare_ends = np.concatenate([[0], np.cumsum(np.add.reduceat(rare, starts, dtype=np.int64))]).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(rare_ends), pa.array(keys[rare].view(np.int64)))
    return pa.array(np.add.reduceat(np.where(rare, 0, values), starts)), lists


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for every row.

    Takes ``docs(doc_id, text)``; learns from the rows where ``held_out`` is
    false. Tokens are words between white space, A-Z as a-z, and one end for
    each text. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), held_out.alias("held_out"), "text")
    counted = lambda part: docs.where(part).select("text").mapInArrow(_counted, "word boolean, key long, n long")
    only_scored = counted("coalesce(held_out, true)").where("NOT word").withColumn("n", F.lit(0).cast("long"))
    counts = counted("NOT held_out").unionByName(only_scored)
    counts = checkpointed(counts.groupBy("word", "key").agg(F.sum("n").alias("n")), "counts")
    codes = checkpointed(_with_chances(counts.where("NOT word")), "chances")
    n_bytes = codes.agg(F.sum("n")).first()[0] or 0
    likely = codes.where((F.col("n") > 0) & (F.col("n") >= CODE_SHARE * n_bytes)).toArrow()  # at most 1 / CODE_SHARE rows
    likely = likely["key"].to_numpy(), likely["chance"].to_numpy()
    words = counts.where("word").select("key", "n")
    tokens, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = words.where(F.col("n") >= WORD_SHARE * tokens).toArrow()  # at most 1 / WORD_SHARE rows
    common = common["key"].to_numpy(), common["n"].to_numpy()
    sent = docs.sparkSession.sparkContext.broadcast((likely, common))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (codes, chances), (keys, n) = sent.value
        likely, frequent = Lookup(codes, chances), Lookup(keys.view(np.uint64), np.log10(n + 0.5))
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for part, data, ends in text_slices(batch, "text"):
                scores, rare_codes = _sums(likely, *context_codes(data, ends))
                hashes, upto = hashed_words(data, ends, NOT_SPACE)
                hashes, upto = np.insert(hashes, upto, END_WORD), upto + np.arange(1, len(upto) + 1)
                common_scores, rare = _sums(frequent, hashes, upto)
                columns = [
                    pa.array(np.arange(row, row + len(part))),
                    part["doc_id"],
                    part["held_out"],
                    pa.array(np.diff(upto, prepend=0)),
                    common_scores,
                    scores,
                    rare,
                    rare_codes,
                ]
                row += len(part)
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = "row long, doc_id long, held_out boolean, n_tokens long, common_score double, likely_score double, rare array<long>, rare_codes array<long>"
    names = [column.split()[0] for column in schema.split(", ")]
    scored = checkpointed(docs.mapInArrow(score, schema), "scored")
    rare = scored.select("row", F.explode("rare").alias("key")).join(words, "key", "left")
    rare = rare.groupBy("row").agg(
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_score"), F.count(F.when(F.col("n").isNull(), 1)).alias("unknown")
    )
    unlikely = scored.select("row", F.explode("rare_codes").alias("key")).join(codes.select("key", "chance"), "key")
    unlikely = unlikely.groupBy("row").agg(F.sum("chance").alias("unlikely_score"))
    each = F.log10(F.lit(tokens + 0.5 * (kinds + 1)))
    return scored.join(rare, "row", "left").join(unlikely, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_tokens") - F.coalesce("unknown", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("common_score") + F.coalesce("rare_score", F.lit(0.0)) - F.col("n_tokens") * each).alias("base_score"),
        (F.col("likely_score") + F.coalesce("unlikely_score", F.lit(0.0))).alias("score"),
    )
