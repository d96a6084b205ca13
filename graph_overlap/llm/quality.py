"""Quality rules: text measures and the cross-document line filter.

A line that many different documents of one host carry (menus, notices,
licence lines) is boilerplate. Lines are normalised and hashed, the distinct
documents of each (host, line) are counted, lines above the limit are cut, and
a document of which too little is left is rejected. Everything is built from
DataFrame functions; the text is never shuffled to find the lines.

Defined results for odd input: a null text counts as empty; a null host is a
host of its own; rows repeated under one ``doc_id`` are each judged by their
own text; copies and near copies count as one document, so they never turn each
other's lines into boilerplate.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graph_overlap.sources.storage import checkpointed

#: Characters that separate words.
SPACE = " \t\n\x0b\x0c\r"
#: Words in one window of the repetition measure.
WINDOW = 8
#: Near copies are told by keys, each the hash of a few word pairs out of a sample of the text's pairs. Texts that
#: differ in a tenth of their pairs nearly always share a key; texts that share half of them hardly ever do.
KEYS, PAIRS, SAMPLED = 8, 8, 32
#: Share of a large host's documents that may hold a line; the same texts are judged alike however many there are.
MAX_PERCENT = 5


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), body)[0]


def _words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t-\r]+"))


def _repeated_words(words: Column) -> Column:
    """Words inside any window of :data:`WINDOW` words that the text holds twice or more.

    Windows are compared by hash. Only texts with a repeated window sort
    theirs; the union of the repeated windows is then summed in text order.
    """

    def covered(windows: Column) -> Column:
        in_order = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(s: Column) -> Column:
            same = lambda x, j: (x["h"] == F.get(s, j - 1)["h"]) | (x["h"] == F.get(s, j + 1)["h"])
            return F.sort_array(F.transform(F.filter(s, same), lambda x: x["i"]))

        start = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
        step = lambda acc, i: F.struct(
            (acc["n"] + F.least(F.lit(WINDOW), i - acc["last"])).alias("n"), i.alias("last")
        )
        return F.aggregate(_let(in_order, repeated), start, step)["n"]

    def windows_of(hashes: Column) -> Column:
        window = lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)])
        return F.transform(F.sequence(F.lit(0), F.size(hashes) - WINDOW), window)

    windows = _let(F.transform(words, lambda w: F.xxhash64(w)), windows_of)
    count = _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)))
    return F.when(F.size(words) > WINDOW, count).otherwise(0)


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` plus one struct column ``measures`` of counts over the whole text.

    ``n_words``; ``word_chars``, the code points inside words; ``n_symbols``,
    how often one of ``#*$%&|<>`` occurs; ``n_dup_lines``, the non-blank lines
    equal to an earlier one; ``n_repeat_words``, the words in repeated windows.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    held = docs.select(F.struct("*").alias("row"), body.alias("body"), _words(body).alias("words"))
    lines = F.filter(F.split("body", "\n"), lambda x: F.btrim(x, F.lit(SPACE)) != "")
    measures = F.struct(
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("body", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
    )
    return held.select("row.*", measures.alias("measures"))


def fails_measures(measures: Column, min_words: int = 20, max_repeat_percent: int = 30) -> Column:
    """True for texts that are too short or mostly repeat themselves."""
    return (measures["n_words"] < min_words) | (
        100 * measures["n_repeat_words"] > max_repeat_percent * measures["n_words"]
    )


def _line_hashes(text: Column) -> Column:
    """One hash per line of letters and digits in lower case; null for a line without any."""
    plain = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n]+", " ")
    return F.transform(F.split(plain, "\n"), lambda x: _let(F.trim(x), lambda t: F.when(t != "", F.xxhash64(t))))


def _sketch(text: Column) -> Column:
    """Hashes of :data:`KEYS` samples of the pairs of neighbouring words: near copies share one or more."""
    words = F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")
    pair = lambda w: F.transform(w, lambda x, i: F.xxhash64(x, F.get(w, i + 1)))
    some = F.slice(F.sort_array(F.array_distinct(_let(words, pair))), 1, SAMPLED)
    sample = lambda x, k: F.xxhash64(F.lit(k), F.slice(F.sort_array(F.transform(x, lambda h: F.xxhash64(h, F.lit(k)))), 1, PAIRS))
    return _let(some, lambda x: F.array(*[sample(x, k) for k in range(KEYS)]))


def _grouped_lines(docs: DataFrame, text: str, host: str) -> DataFrame:
    """``host, member, hashes`` for every different text of a host; near copies have one ``member``."""
    texts = docs.select(F.col(host).alias("host"), _line_hashes(F.col(text)).alias("hashes"), F.col(text).alias("text"))
    texts = texts.select("host", F.array_distinct("hashes").alias("hashes"), F.xxhash64("host", "hashes").alias("doc"), _sketch(F.col("text")).alias("keys"))
    texts = checkpointed(texts.where("exists(hashes, x -> x IS NOT NULL)").dropDuplicates(["doc"]), "texts")
    keys = texts.select("doc", F.explode("keys").alias("key"), "host").select("doc", F.xxhash64("host", "key").alias("key"))
    shared = keys.groupBy("key").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    members = keys.join(shared.select("key", "first"), "key").groupBy("doc").agg(F.min("first").alias("first"))
    return texts.join(members, "doc", "left").select("host", F.coalesce("first", "doc").alias("member"), "hashes")


def frequent_lines(docs: DataFrame, max_docs: int = 100, text: str = "text", host: str = "source") -> DataFrame:
    """``host, line`` for every line hash that too many different documents of the host hold.

    The limit is :data:`MAX_PERCENT` of the host's different documents, and at least ``max_docs``.
    """
    grouped = _grouped_lines(docs, text, host)
    sizes = grouped.select("host", "member").distinct().groupBy("host").agg(F.count("*").alias("size")).toDF("its_host", "size")
    distinct = grouped.select("host", "member", F.explode("hashes").alias("line")).where("line IS NOT NULL").distinct()
    counts = distinct.groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") > max_docs)
    many = F.col("host").eqNullSafe(F.col("its_host")) & (100 * F.col("n") > MAX_PERCENT * F.col("size"))
    return counts.join(sizes, many).select("host", "line")


def cut_frequent_lines(
    docs: DataFrame,
    max_docs: int = 100,
    min_left_percent: int = 30,
    text: str = "text",
    host: str = "source",
    doc_id: str = "doc_id",
    keep_text: bool = True,
) -> DataFrame:
    """``row, cut, depleted`` for every row of ``docs``.

    ``row`` holds the row's own columns, ``cut`` its text without the lines
    above the limit (null when ``keep_text`` is off), and ``depleted`` tells
    that less than ``min_left_percent`` of the characters in lines are left.
    """
    key = [F.col(doc_id).alias("id"), F.xxhash64(text).alias("version"), F.col(host).alias("host")]
    lines = docs.select(*key, F.posexplode(_line_hashes(F.col(text))).alias("at", "line")).where("line IS NOT NULL")
    common = frequent_lines(docs, max_docs, text, host).toDF("common_host", "common_line")
    is_common = (F.col("line") == F.col("common_line")) & F.col("host").eqNullSafe(F.col("common_host"))
    found = lines.join(common, is_common).groupBy("id", "version").agg(F.collect_set("at").alias("frequent"))
    found = found.toDF("found_id", "found_version", "frequent")

    own_lines = F.split(F.col(text), "\n")
    columns = [*key[:2], F.struct("*").alias("row"), F.transform(own_lines, F.length).alias("lengths")]
    if keep_text:
        columns.append(own_lines.alias("lines"))
    same = F.col("id").eqNullSafe(F.col("found_id")) & (F.col("version") == F.col("found_version"))
    judged = docs.select(*columns).join(found, same, "left")

    last = F.size("lengths") - 1
    left = F.array_except(F.sequence(F.lit(0), last), F.col("frequent"))
    judged = judged.withColumn("left", F.when(F.col("frequent").isNotNull(), left))
    total = lambda lengths: F.aggregate(lengths, F.lit(0).cast("long"), lambda a, n: a + n)
    kept_chars = total(F.transform("left", lambda i: F.get(F.col("lengths"), i)))
    depleted = F.coalesce(100 * kept_chars < min_left_percent * total(F.col("lengths")), F.lit(False))
    cut = F.lit(None).cast("string")
    if keep_text:
        kept_text = F.array_join(F.transform("left", lambda i: F.get(F.col("lines"), i)), "\n")
        cut = F.when(F.col("left").isNull(), F.col(f"row.{text}")).otherwise(kept_text)
    return judged.select("row", cut.alias("cut"), depleted.alias("depleted"))


def judge_documents(docs: DataFrame, max_docs: int = 100, min_left_percent: int = 30) -> DataFrame:
    """Measures and verdict per document: ``doc_id``, the measures, ``base_failed``, ``kept``.

    Takes ``doc_id, text, source``; other columns are ignored.
    """
    measured = text_measures(docs.select("doc_id", "text", "source"))
    verdicts = cut_frequent_lines(measured, max_docs, min_left_percent, keep_text=False)
    failed = fails_measures(F.col("row.measures"))
    return verdicts.select(
        "row.doc_id", "row.measures.*", failed.alias("base_failed"), (~failed & ~F.col("depleted")).alias("kept")
    )


def keep_good_documents(docs: DataFrame, max_docs: int = 100, min_left_percent: int = 30) -> DataFrame:
    """The documents that pass, with their own columns and without the lines above the limit.

    ``n_chars``, where ``docs`` has it, is brought in line with the cut text.
    """
    judged = cut_frequent_lines(text_measures(docs), max_docs, min_left_percent)
    passed = judged.where(~fails_measures(F.col("row.measures")) & ~F.col("depleted"))
    changed = {"text": F.col("cut"), "n_chars": F.length("cut").cast("long")}
    return passed.select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])
