import re

from llm.corpus import documents, prose
from graph_overlap.llm import phrase_index

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def expected(docs, items, window):
    phrases = {}
    for item_id, text in items:
        w = words(text)
        size = min(window, len(w))
        for i in range(len(w) - size + 1) if size else ():
            phrases.setdefault(tuple(w[i : i + size]), set()).add(item_id)
    rows = []
    for row in docs.collect():
        w, hit, ids = words(row.text), set(), set()
        for i in range(len(w)):
            for size in {len(p) for p in phrases}:
                if i + size <= len(w) and (found := phrases.get(tuple(w[i : i + size]))):
                    hit |= set(range(i, i + size))
                    ids |= found
        rows.append((row.doc_id, len(w), len(hit), sorted(ids)))
    return sorted(rows, key=str)


def test_phrases_equal_a_plain_search(spark, odd_docs, monkeypatch):
    monkeypatch.setattr(phrase_index, "BLOCK_BYTES", 200)  # several blocks of queries
    items = [("q1", prose(1, 25)), ("q2", "ONE two"), ("q3", None), ("q4", "..."), ("q5", prose(5, 12)), ("q5", prose(5, 12))]
    extra = documents(spark, [f"{prose(6, 5)} {prose(5, 12).upper()}, {prose(5, 12)}", "one, TWO; one two"])
    docs = odd_docs.unionByName(extra)
    table = spark.createDataFrame(items, "item_id string, text string")
    found = phrase_index.find_items(docs, table, window=10)
    assert sorted((tuple(r) for r in found.collect()), key=str) == expected(docs, items, 10)


def test_near_phrases_and_empty_tables(spark, no_docs):
    docs = documents(spark, ["a b x c d", "a b x y z c d", "d c b a"])
    items = spark.createDataFrame([("q", "a b c d")], "item_id string, text string")
    hits = lambda gap: [r.n_hit > 0 for r in phrase_index.find_items(docs, items, gap=gap).orderBy("doc_id").collect()]
    assert hits(0) == [False, False, False]
    assert hits(1) == [True, False, False]
    assert phrase_index.find_items(no_docs, items).isEmpty()
    assert phrase_index.find_items(docs, items.limit(0)).where("n_hit > 0").isEmpty()
