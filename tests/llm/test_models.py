import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from llm.corpus import documents, prose
from graph_overlap.llm import byte_model, language


def test_byte_probabilities_sum_to_one():
    texts = [prose(i, 30, "abc").encode() for i in range(40)]
    data, ends = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(t) for t in texts])
    codes, _ = byte_model.context_codes(data, ends)
    for least in (1, 3):
        counts = []
        for k in range(byte_model.ORDER + 1):
            keys, n = np.unique(codes & np.uint64(256 ** (k + 1) - 1), return_counts=True)
            counts.append((keys[n >= least], n[n >= least]))
        model = byte_model.ByteModel(counts)
        for context in [*np.unique(codes >> np.uint64(8))[:100], np.uint64(0x7A7A7A7A), np.uint64(0x7A7A6162)]:
            chances = 10 ** model.score((context << np.uint64(8)) + np.arange(256, dtype=np.uint64))
            assert chances.sum() == pytest.approx(1)


def test_word_scores_equal_a_plain_count_and_known_prose_scores_higher(spark, odd_docs):
    docs = odd_docs.unionByName(documents(spark, [prose(i % 20, 50, "abcd") for i in range(60)] + ["zq xv " * 50]))
    held_out = F.coalesce(F.col("doc_id") % 5 == 1, F.lit(False))
    found = byte_model.score_documents(docs, held_out).collect()
    tokens = lambda text: [*(text or "").encode().lower().split(), None]
    rows = docs.withColumn("held_out", held_out).collect()
    counts = Counter(t for r in rows if not r.held_out for t in tokens(r.text))
    total = sum(counts.values())
    each = math.log10(total + 0.5 * (len(counts) + 1))
    expected = sorted(
        (str(r.doc_id), len(t := tokens(r.text)), sum(counts[w] > 0 for w in t), round(sum(math.log10(counts[w] + 0.5) - each for w in t), 4))
        for r in rows
    )
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, round(r.base_score, 4)) for r in found) == expected
    assert {r.train_tokens for r in found} == {total}
    score = {r.doc_id: r.score for r in found}
    # Held out, but made of the letters learned: far likelier than bytes at random.
    assert score[41] > -0.5 * math.log10(256) * len(prose(1, 50, "abcd"))


def test_rare_contexts_count_in_full(spark, monkeypatch):
    monkeypatch.setattr(byte_model, "CODE_SHARE", 1e-3, raising=False)
    texts = [prose(i, 60, "abcdefghij") for i in range(20)] + ["a rare zebra", " "]
    texts += ["the " * 600_000]
    found = byte_model.score_documents(documents(spark, texts), F.col("doc_id") % 5 == 1).collect()
    data, ends = np.frombuffer("".join(t for i, t in enumerate(texts) if i % 5 != 1).encode(), np.uint8), np.cumsum([len(t) for i, t in enumerate(texts) if i % 5 != 1])
    codes, _ = byte_model.context_codes(data, ends)
    model = byte_model.ByteModel([np.unique(codes & np.uint64(256 ** (k + 1) - 1), return_counts=True) for k in range(byte_model.ORDER + 1)])
    for r in found:
        text = texts[r.doc_id].encode()
        own, _ = byte_model.context_codes(np.frombuffer(text, np.uint8), np.array([len(text)]))
        assert r.score == pytest.approx(model.score(own).sum())


def test_scoring_without_training_texts(spark, no_docs):
    found = byte_model.score_documents(documents(spark, ["ab"]), F.lit(True)).first()
    assert found.score == pytest.approx(-3 * math.log10(256)) and found.n_known == 0
    assert byte_model.score_documents(no_docs, F.lit(False)).isEmpty()


def test_a_language_with_one_labelled_text_does_not_win_the_others(spark):
    words = {lang: prose(seed, 400, letters).split() for seed, (lang, letters) in enumerate({"aa": "abcde", "bb": "cdefg", "rare": "aeghi"}.items())}
    text = lambda lang, seed: " ".join(random.Random(seed).choices(words[lang], k=40))
    rows = [(text(lang, i), lang) for i in range(100) for lang in ("aa", "bb")] + [(text("rare", 0), "rare")]
    model = language.learn(spark.createDataFrame(rows, "text string, lang string"))
    asked = [(i, text(lang, i), lang) for lang in words for i in range(200, 240)]
    found = language.identify(spark.createDataFrame(asked, "doc_id long, text string, lang string"), model).collect()
    assert sorted((r.doc_id, r.lang_pred) for r in found) == sorted((i, lang) for i, _, lang in asked)


@pytest.mark.parametrize("sent", [0, 7, 100_000])
def test_scores_equal_a_plain_computation(spark, monkeypatch, sent):
    monkeypatch.setattr(language, "SENT_WORDS", sent)
    known = [(prose(i, 40, letters), lang) for i in range(12) for lang, letters in (("aa", "abcé"), ("bb", "bcd"))]
    counts = {lang: Counter(w for text, own in known if own == lang for w in text.split()) for lang in ("aa", "bb")}

    def frequency(tables, key):
        if any(key in t for t in tables.values()):
            size = len(set().union(*tables.values()))
            return [math.log((t[key] + 0.5) / (sum(t.values()) + 0.5 * size)) for t in tables.values()]

    def pieces(word, size):
        return [f" {word} "[i : i + size] for i in range(len(word) + 3 - size)]

    def score(word):
        found = frequency(counts, word)
        for size in (4, 3, 2, 1):
            tables = {lang: Counter(p for w in t.elements() for p in pieces(w, size)) for lang, t in counts.items()}
            found = found or [sum(x) / len(x) for x in zip(*filter(None, (frequency(tables, p) for p in pieces(word, size))))]
        return found

    asked = [prose(12 + i, 12, "abcdé") + " zz" for i in range(6)] + [known[0][0]]
    found = language.identify(documents(spark, asked), language.learn(spark.createDataFrame(known, "text string, lang string"))).collect()
    for row in found:
        a, b = (sum(x) for x in zip(*map(score, asked[row.doc_id].split())))
        assert row.lang_pred == ("aa" if a >= b else "bb")
        assert row.score == pytest.approx(1 / (1 + math.exp(-abs(a - b))))


def test_languages_of_held_out_texts(spark, odd_docs, no_docs):
    letters = {"aa": "abcde", "bb": "defgh", "cc": "xyzéü"}
    rows = [(i, prose(i, 30, letters[lang]), lang) for i, lang in enumerate(sorted(letters) * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn(docs.where("doc_id < 60"))
    found = language.identify(docs.where("doc_id >= 60"), model).join(docs, "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.95 * len(found)
    assert all(0 <= r.score <= 1 for r in found)
    odd = {(r.doc_id, r.lang_pred == "und") for r in language.identify(odd_docs, model).collect()}
    assert odd == {(0, True), (1, True), (2, True), (3, False), (4, False), (None, False), (5, False), (6, False), (7, False)}
    nothing = language.learn(no_docs)
    assert nothing.langs == [] and {r.lang_pred for r in language.identify(odd_docs, nothing).collect()} == {"und"}
    assert language.identify(no_docs, model).isEmpty()
