"""Language identification by words, with characters as the way back for unseen words.

Learning counts every word of every labelled text per language. A text's words
that the model knows score by their log frequency in each language; an unseen
word scores by its character 4-grams, or by ever shorter ones until the model
knows some. The language with the highest sum wins.

The model grows with the texts, so it stays in tables. Only the scores of its
most frequent words, a fixed number, are sent to all tasks; what a text holds
besides is joined, each word once for every text.

Defined results for odd input: a null text, or one without any letter, is
``und`` with score 0, and so is every text when nothing could be learned; rows
without text or label teach nothing; equal sums go to the language first in
alphabetical order.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graph_overlap.sources.storage import checkpointed

#: Words whose scores every task gets.
SENT_WORDS = 100_000
#: Longest character n-grams for unseen words.
LONGEST = 4
#: Distinct words held by a task at once while counting.
HELD_WORDS = 200_000

_WORD = re.compile(r"[^\W\d_]+")


@dataclass
class Model:
    """``langs`` in alphabetical order; ``words`` (``word, n, scores``) and ``grams`` (by length: ``gram, scores``) with one score for each."""

    langs: list[str]
    words: DataFrame | None = None
    grams: dict[int, DataFrame] | None = None


def words_of(text: str) -> list[str]:
    """The words of a text in lower case."""
    return _WORD.findall(text.lower())


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, Counter] = defaultdict(Counter)

    def flush() -> Iterator[pa.RecordBatch]:
        for lang, words in counts.items():
            columns = [pa.array([lang] * len(words)), pa.array(list(words)), pa.array(list(words.values()), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "word", "n"])
        counts.clear()

    for batch in batches:
        for text, lang in zip(batch["text"], batch["lang"]):
            counts[lang.as_py()].update(words_of(text.as_py()))
            if sum(map(len, counts.values())) > HELD_WORDS:
                yield from flush()
    yield from flush()


def _scored(counts: DataFrame, key: str, langs: int) -> DataFrame:
    """``counts(key, n0, n1, ...)`` with ``n``, the sum, and ``scores``: log frequencies, each count raised by a half."""
    columns = [F.col(f"n{i}") for i in range(langs)]
    size, *totals = counts.agg(F.count("*"), *[F.sum(c) for c in columns]).first()
    scores = [F.log((c + 0.5) / F.lit((total or 0) + 0.5 * size)) for c, total in zip(columns, totals)]
    return counts.select(key, sum(columns[1:], columns[0]).alias("n"), F.array(*scores).alias("scores"))


def _pieces(word: Column, size: int) -> Column:
    """All character n-grams of a word between two spaces."""
    padded = F.concat(F.lit(" "), word, F.lit(" "))
    starts = F.sequence(F.lit(1), F.length(padded) - size + 1)
    return F.when(F.length(padded) >= size, F.transform(starts, lambda i: F.substr(padded, i, F.lit(size))))


def learn(labelled: DataFrame) -> Model:
    """A model of all words in ``labelled(text, lang)``."""
    known = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    counted = known.mapInArrow(_count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    counted = checkpointed(counted, "language_words")
    langs = sorted(row.lang for row in counted.select("lang").distinct().collect())  # one row for each language
    if not langs:
        return Model([])
    by_lang = [F.coalesce(F.sum(F.when(F.col("lang") == lang, F.col("n"))), F.lit(0)).alias(f"n{i}") for i, lang in enumerate(langs)]
    words = checkpointed(counted.groupBy("word").agg(*by_lang), "word_counts")
    grams = {}
    for size in range(1, LONGEST + 1):
        sums = [F.sum(f"n{i}").alias(f"n{i}") for i in range(len(langs))]
        pieces = words.select(F.explode(_pieces(F.col("word"), size)).alias("gram"), *[f"n{i}" for i in range(len(langs))])
        grams[size] = _scored(checkpointed(pieces.groupBy("gram").agg(*sums), f"grams_{size}"), "gram", len(langs)).drop("n")
    return Model(langs, _scored(words, "word", len(langs)), grams)


def _unseen_words(words: DataFrame, model: Model) -> DataFrame:
    """``word, scores`` of words that the model lacks: the mean of the longest n-grams that it knows."""
    left = checkpointed(words, "unseen_words")
    found = left.withColumn("scores", F.lit(None).cast("array<double>")).limit(0)
    means = F.array(*[F.avg(F.col("scores")[i]) for i in range(len(model.langs))]).alias("scores")
    for size in range(LONGEST, 0, -1):
        pieces = left.select("word", F.explode(_pieces(F.col("word"), size)).alias("gram"))
        scored = checkpointed(pieces.join(model.grams[size], "gram").groupBy("word").agg(means), "scored_words")
        found = found.unionByName(scored)
        left = left.join(scored, "word", "left_anti")
    return found


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs(doc_id, text)``; other columns are ignored."""
    docs = docs.selectExpr("CAST(doc_id AS long) AS doc_id", "text")
    if not model.langs:
        return docs.selectExpr("doc_id", "'und' AS lang_pred", "0D AS score")
    frequent = model.words.orderBy(F.desc("n"), "word").limit(SENT_WORDS).select("word", "scores").toArrow()
    scores = np.array(frequent["scores"].to_pylist()).reshape(-1, len(model.langs))
    sent = docs.sparkSession.sparkContext.broadcast((frequent["word"].to_pylist(), np.vstack([scores, np.zeros(len(model.langs))])))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, table = sent.value
        rows = {name: i for i, name in enumerate(names)}
        unknown = len(names)  # the last row, all zero
        for batch in batches:
            lettered, sums, others, times = [], [], [], []
            for text in batch["text"]:
                words = words_of(text.as_py() or "")
                at = [rows.get(word, unknown) for word in words]
                rest = Counter(word for word, i in zip(words, at) if i == unknown)
                lettered.append(any(w.isalpha() or any(map(str.isalpha, w)) for w in words))
                sums.append(table[at].sum(axis=0).tolist() if at else [0.0] * table.shape[1])
                others.append(list(rest))
                times.append(list(rest.values()))
            columns = [pa.array(lettered, pa.bool_()), pa.array(sums, pa.list_(pa.float64())), pa.array(others, pa.list_(pa.string())), pa.array(times, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "lettered", "sums", "word", "n"])

    schema = "doc_id long, lettered boolean, sums array<double>, word array<string>, n array<long>"
    # Rows are numbered before anything reads them, as IDs may repeat.
    added = checkpointed(docs.mapInArrow(add, schema).withColumn("row", F.monotonically_increasing_id()), "frequent_words")
    others = added.select("row", F.explode(F.arrays_zip("word", "n")).alias("o")).select("row", "o.word", "o.n")
    unseen = others.select("word").distinct().join(model.words, "word", "left_anti")
    known = model.words.select("word", "scores").unionByName(_unseen_words(unseen, model))
    more = [F.sum(F.col("n") * F.col("scores")[i]).alias(f"more{i}") for i in range(len(model.langs))]
    more = others.join(known, "word").groupBy("row").agg(*more)

    totals = F.array(*[F.col("sums")[i] + F.coalesce(f"more{i}", F.lit(0.0)) for i in range(len(model.langs))])
    judged = added.select("row", "doc_id", "lettered", "sums").join(more, "row", "left").select("doc_id", "lettered", totals.alias("totals"))
    best = F.array_max("totals")
    odds = F.aggregate("totals", F.lit(0.0), lambda total, x: total + F.exp(x - best))
    lang = F.element_at(F.array(*map(F.lit, model.langs)), F.array_position("totals", best).cast("int"))
    return judged.select(
        "doc_id", F.when(F.col("lettered"), lang).otherwise("und").alias("lang_pred"), F.when(F.col("lettered"), 1 / odds).otherwise(0.0).alias("score")
    )
