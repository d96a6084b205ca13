"""Personal data in texts: fixed formats, and more identifiers learned from their surroundings.

E-mail and IP addresses, card and phone numbers in their usual formats are
found first. They are the seeds of a bootstrap: the words around them become
patterns, and patterns and the identifier-like strings they surround form a
graph. In each round, patterns that surround known identifiers of one kind, and
hardly anything that cannot be of that kind, make the other strings they
surround known, until a round adds none.

Defined results for odd input: a null text has no spans; repeated rows each
get the same spans; offsets count code points and ends are exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graph_overlap.sources.storage import checkpointed

#: Kinds in the order that breaks ties between spans with the same start.
KINDS = ("email", "ip", "card", "phone")

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A run of digits either starts a match at its first digit or not at all.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Strings that may be identifiers: number-like runs and words around an @.
_NUMBER = re.compile(r"(?<![0-9])[0-9][0-9 ().-]*+(?<=[0-9 ().-])")
_NOT_DIGIT = re.compile(r"[^0-9]+")
#: What an unseen identifier of a kind looks like at least: an @, four numbers, 12 digits, 7 digits.
_SHAPES = ("@", r"^[0-9]+([ .-]+[0-9]+){3}$", r"^[^@]*([0-9][^0-9@]*){12}$", r"^[^@]*([0-9][^0-9@]*){7}$")
#: Fewest digits of any of them.
_LEAST_DIGITS = 4

_SPAN = "struct<kind:int,start:int,stop:int>"
_CANDIDATE = "struct<start:int,stop:int,value:string,around:array<string>>"


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, stop)`` of all identifiers in their usual formats, in order."""
    found, last = [], 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            found.append((start, 0, m.end()))
            last = m.end()
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m[0])
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def _around(text: str, start: int, stop: int) -> list[str]:
    """The patterns of a place: the words before it and the word after it."""
    before = text[max(0, start - 60) : start].lower().split()[-2:]
    after = text[stop : stop + 40].lower().split()[:1]
    patterns = [f"{' '.join(before)} _"] if len(before) == 2 else []
    return patterns + [f"{w} _" for w in before[-1:]] + [f"_ {w}" for w in after]


def _other_candidates(text: str, known: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """Identifier-like places outside the known spans."""
    places = []
    for m in _NUMBER.finditer(text):
        stop = m.start() + len(m[0].rstrip(" ().-"))
        if len(_NOT_DIGIT.sub("", m[0])) >= _LEAST_DIGITS:
            places.append((m.start(), stop))
    at = text.find("@")
    while at >= 0:
        start, stop = at, at + 1
        while start > 0 and not text[start - 1].isspace():
            start -= 1
        while stop < len(text) and not text[stop].isspace():
            stop += 1
        places.append((start, stop))
        at = text.find("@", stop)
    i = 0
    for start, stop in sorted(places):
        while i < len(known) and known[i][2] <= start:
            i += 1
        if i == len(known) or known[i][0] >= stop:
            yield start, stop


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans, seeds, others = [], [], []
        for text in batch["text"]:
            text = text.as_py() or ""
            known = base_spans(text)
            spans.append([{"kind": k, "start": a, "stop": b} for a, k, b in known])
            seeds.append([_candidate(text, a, b) for a, _, b in known])
            others.append([_candidate(text, a, b) for a, b in _other_candidates(text, known)])
        candidate = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("value", pa.string()), ("around", pa.list_(pa.string()))]))
        span = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("stop", pa.int32())]))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["version"], pa.array(spans, span), pa.array(seeds, candidate), pa.array(others, candidate)],
            ["doc_id", "version", "spans", "seeds", "others"],
        )


def _candidate(text: str, start: int, stop: int) -> dict:
    return {"start": start, "stop": stop, "value": text[start:stop], "around": _around(text, start, stop)}


def _fits(kind: str):
    """Whether an edge's string can be an identifier of the kind in a column."""
    return F.element_at(F.array(*[f"fits_{k}" for k in range(len(KINDS))]), F.col(kind) + 1)


def _evidence(kind: int):
    """What a pattern surrounds, seen as a pattern of one kind: known ones, possible ones, and others."""
    unknown, fits = F.col("known_as").isNull(), F.col(f"fits_{kind}")
    return F.struct(
        F.lit(kind).alias("kind"),
        F.count_if(F.col("known_as") == kind).alias("seen"),
        F.count_if(unknown & fits).alias("unseen"),
        F.count_if((unknown & ~fits) | (F.col("known_as") != kind)).alias("against"),
    )


def _discover(scanned: DataFrame, least_seeds: int, least_share: float) -> DataFrame:
    """``value, kind`` of the strings that the patterns make known."""
    seeds = scanned.select(F.explode(F.arrays_zip("spans", "seeds")).alias("x"))
    seeds = seeds.select(F.col("x.seeds.value").alias("value"), F.col("x.spans.kind").alias("kind"), F.col("x.seeds.around").alias("around"))
    others = scanned.select(F.explode("others").alias("x")).select("x.value", F.lit(None).cast("int").alias("kind"), "x.around")
    graph = seeds.unionByName(others).select("value", "kind", F.explode("around").alias("pattern")).distinct()
    graph = checkpointed(graph, "graph")
    known = graph.where("kind IS NOT NULL").select("value", "kind").distinct()
    found = None
    shapes = [F.col("value").rlike(shape).alias(f"fits_{kind}") for kind, shape in enumerate(_SHAPES)]
    edges = checkpointed(graph.select("value", "pattern").distinct().select("*", *shapes), "edges")
    while True:
        marked = edges.join(known.groupBy("value").agg(F.min("kind").alias("known_as")), "value", "left")
        strong = marked.groupBy("pattern").agg(F.array(*[_evidence(k) for k in range(len(KINDS))]).alias("kinds"))
        strong = strong.select("pattern", F.inline("kinds")).where(
            (F.col("seen") >= least_seeds)
            & (F.col("seen") >= least_share * (F.col("seen") + F.col("against")))
            & (F.col("seen") >= F.col("unseen"))
        )
        reached = edges.join(strong.select("pattern", "kind"), "pattern").where(_fits("kind"))
        new = reached.groupBy("value").agg(F.min("kind").alias("kind")).join(known, "value", "left_anti")
        new = checkpointed(new, "discovered")
        found = new if found is None else found.unionByName(new)
        if new.isEmpty():
            return found
        known = checkpointed(known.unionByName(new), "known")


def find_personal_data(docs: DataFrame, least_seeds: int = 5, least_share: float = 0.8) -> DataFrame:
    """``doc_id, version, spans, learned`` for every row of ``docs(doc_id, text)``.

    ``spans`` holds the identifiers in usual formats and ``learned`` those found
    by their surroundings, as ``kind`` (index in :data:`KINDS`), ``start`` and
    ``stop``. A pattern counts when at least ``least_seeds`` known identifiers
    of a kind stand in it, no fewer than unknown strings that could be of that
    kind, and they are ``least_share`` of the known and all that cannot be.
    ``version`` is the hash of the text. Other columns are ignored.
    """
    columns = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), "text")
    schema = f"doc_id long, version long, spans array<{_SPAN}>, seeds array<{_CANDIDATE}>, others array<{_CANDIDATE}>"
    scanned = checkpointed(columns.mapInArrow(_scan, schema), "scanned")
    places = scanned.select("doc_id", "version", F.explode("others").alias("x"))
    learned = places.join(_discover(scanned, least_seeds, least_share), F.col("x.value") == F.col("value"))
    span = F.struct("kind", F.col("x.start").alias("start"), F.col("x.stop").alias("stop"))
    learned = learned.groupBy("doc_id", "version").agg(F.collect_set(span).alias("learned"))
    learned = learned.toDF("its_id", "its_version", "learned")
    same = F.col("doc_id").eqNullSafe(F.col("its_id")) & (F.col("version") == F.col("its_version"))
    none = F.array().cast(f"array<{_SPAN}>")
    return scanned.join(learned, same, "left").select("doc_id", "version", "spans", F.coalesce("learned", none).alias("learned"))


def spans_text(spans):
    """``kind:start:stop`` of all spans by start, then kind, joined by commas."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["kind"], s["stop"])))
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["stop"])), ",")


@F.pandas_udf(T.StringType())
def _masked(texts: pd.Series, learned: pd.Series) -> pd.Series:
    def mask(text, more):
        if text is None:
            return None
        spans = base_spans(text) + [(s["start"], s["kind"], s["stop"]) for s in (more if more is not None else ())]
        parts, last = [], 0
        for start, kind, stop in sorted(spans):
            if start >= last:
                parts += [text[last:start], f"<{KINDS[kind].upper()}>"]
            last = max(last, stop)
        return "".join([*parts, text[last:]])

    return pd.Series([mask(t, m) for t, m in zip(texts, learned)], dtype=object)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every identifier in ``text`` replaced by the name of its kind, ``n_chars`` adjusted."""
    found = find_personal_data(docs).where(F.size("learned") > 0)
    found = found.groupBy("doc_id", "version").agg(F.first("learned").alias("learned")).toDF("its_id", "its_version", "learned")
    held = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("version"))
    same = F.col("id").eqNullSafe(F.col("its_id")) & (F.col("version") == F.col("its_version"))
    masked = held.join(found, same, "left").select("row", _masked("row.text", "learned").alias("masked"))
    changed = {"text": F.col("masked"), "n_chars": F.length("masked").cast("long")}
    return masked.select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])
