import random

import pytest

from llm.corpus import documents, prose
from graph_overlap.llm import ngram_join
from graph_overlap.llm.ngram_join import near_duplicates


def expected(rows, n, percent):
    sets = []
    for row in rows:
        words = (row.text or "").encode().lower().split()
        grams = {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set())
        sets.append((row.doc_id, grams))
    group = {doc: doc for doc, _ in sets}
    for doc, a in sets:
        for other, b in sets:
            if doc is not None and other is not None and a and 100 * len(a & b) >= percent * len(a | b):
                old, new = sorted((group[doc], group[other]), reverse=True)
                group = {d: new if g == old else g for d, g in group.items()}
    return sorted(((doc, len(a), group[doc]) for doc, a in sets), key=str)


def edited(text, edits, seed):
    r, words = random.Random(seed), text.split()
    for _ in range(edits):
        words[r.randrange(len(words))] = f"w{r.random()}"
    return " ".join(words)


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80)])
def test_groups_equal_those_of_all_pairs(spark, odd_docs, n, percent):
    base = prose(7, 150)
    near = [edited(base, i % 6, i) for i in range(40)]
    chain = [" ".join(prose(8, 140).split()[i * 3 : i * 3 + 110]) for i in range(8)]
    docs = odd_docs.unionByName(documents(spark, near + chain + [prose(i, 9) for i in range(9)]).selectExpr("doc_id + 100 AS doc_id", *odd_docs.columns[1:]))
    found = sorted((tuple(r) for r in near_duplicates(docs, n, percent).collect()), key=str)
    assert found == expected(docs.collect(), n, percent)


def test_an_empty_table_has_no_groups(no_docs):
    assert near_duplicates(no_docs).isEmpty()


def test_each_set_is_fetched_once_even_when_the_filter_is_full(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "FILTER_SLOTS", 8)
    docs = documents(spark, [prose(i % 3, 20) for i in range(60)]).repartition(7)
    wanted = spark.createDataFrame([(i,) for i in range(8)], "doc long")
    sets = ngram_join._whole_sets(docs, wanted, 3).collect()
    assert len(sets) == len({r.id for r in sets}) == 3
