import random
from collections import Counter

import numpy as np
import pytest

from llm.corpus import documents, prose
from graph_overlap.llm import repeats


def test_match_lengths_equal_a_plain_search():
    r = random.Random(2)
    for _ in range(100):
        parts = ["".join(r.choice("ab"[: r.choice((1, 2))]) for _ in range(r.randint(1, 50))) for _ in range(r.randint(1, 5))]
        text = "|".join([*parts, parts[0][3:], ""]).encode()
        starts = np.cumsum([0, *(len(p) + 1 for p in [*parts, parts[0][3:]])])[:-1]
        found = repeats.match_lengths(np.frombuffer(text, np.uint8), starts)
        for i in range(len(text)):
            best = max(next((n for n in range(len(text)) if text[i + n : i + n + 1] != text[j + n : j + n + 1] or i + n >= len(text)), 0) for j in range(len(text)) if j != i)
            assert found[i] == best


def expected(rows, length):
    texts = [(r.doc_id, (r.text or "").encode()) for r in rows]
    seen = Counter(t[i : i + length] for _, t in texts for i in range(len(t) - length + 1))
    result = []
    for doc, t in texts:
        inside = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                inside[i : i + length] = True
        kept = bytes(b for b, gone in zip(t, inside) if not gone)
        result.append((doc, kept, int(inside.sum()), int((np.diff(inside.astype(int), prepend=0) == 1).sum())))
    return sorted(result, key=str)


@pytest.mark.parametrize("index_bytes", [2_000_000, 1_000])
def test_removed_bytes_equal_a_plain_search(spark, odd_docs, monkeypatch, index_bytes):
    monkeypatch.setattr(repeats, "INDEX_BYTES", index_bytes)  # the small one sends most keys the other way
    shared = prose(50, 60)
    texts = [f"{prose(i, 20)} {shared[: 150 + 10 * i]} {prose(i + 40, 20)}" for i in range(15)] + ["ab" * 300, "ab" * 150 + "x"]
    docs = odd_docs.where("doc_id IS NULL OR doc_id != 5").unionByName(documents(spark, texts))
    found = [(r.doc_id, bytes(r.kept), r.n_removed, r.n_spans) for r in repeats.remove_repeats(docs).collect()]
    assert sorted(found, key=str) == expected(docs.collect(), 200)


def test_an_empty_table(no_docs):
    assert repeats.remove_repeats(no_docs).isEmpty()
