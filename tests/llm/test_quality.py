import re
from collections import Counter

from pyspark.sql import functions as F

from llm.corpus import documents, prose
from graph_overlap.llm import quality


def expected_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    inside = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(inside)


def test_measures_equal_a_plain_count(spark, odd_docs):
    base = prose(5, 12)
    texts = [f"{base} x {base}", "a b\na b\n\n a b\r\n# |é| $", "w " * 50, base + "\n" + base]
    docs = odd_docs.unionByName(documents(spark, texts))
    rows = quality.text_measures(docs).select("text", "measures.*").collect()
    assert len(rows) == 14
    for row in rows:
        assert tuple(row)[1:] == expected_measures(row.text)


def test_lines_of_many_documents_are_cut_and_depleted_documents_go(spark):
    notice = "Please accept all of our cookies to go on reading."
    texts = [f"{prose(i, 40)}\n{notice}" for i in range(6)] + [f"{notice}\nfew words only here " + "x y " * 10]
    copies = [prose(99, 40)] * 8
    docs = documents(spark, texts + copies)
    kept = {r.doc_id: r for r in quality.keep_good_documents(docs, max_docs=5, min_left_percent=60).collect()}
    # Copies count as one document, so their lines stay.
    assert set(kept) == set(range(6)) | set(range(7, 15))
    assert all(kept[i].text == texts[i].split("\n")[0] and kept[i].n_chars == len(kept[i].text) for i in range(6))
    other_host = docs.withColumn("source", F.col("doc_id").cast("string"))
    assert quality.frequent_lines(other_host, max_docs=5).isEmpty()


def test_near_copies_do_not_make_each_others_lines_boilerplate(spark):
    lines = [prose(1000 + i, 9) for i in range(35)]
    variants = ["\n".join([*lines[: i % 35], f"{lines[i % 35]} new{i}", *lines[i % 35 + 1 :]]) for i in range(300)]
    notice = "Please accept all of our cookies to go on reading."
    others = [f"{prose(i, 12)}\n{notice}\n{prose(-i - 1, 12)}" for i in range(150)]
    kept = {r.doc_id: r.text for r in quality.keep_good_documents(documents(spark, variants + others)).collect()}
    assert [kept.get(i) for i in range(300)] == variants
    assert all(notice not in kept[i] for i in range(300, 450))


def test_the_limit_grows_with_the_host(spark):
    texts = [f"{prose(i, 20)}\n{'well then' if i % 40 == 0 else ''}\n{'all rights reserved' if i % 10 == 0 else ''}" for i in range(800)]
    found = quality.frequent_lines(documents(spark, texts), max_docs=10).collect()
    reserved = documents(spark, ["all rights reserved"]).select(F.xxhash64("text")).first()[0]
    assert [r.line for r in found] == [reserved]


def test_odd_and_empty_tables(odd_docs, no_docs):
    judged = quality.judge_documents(odd_docs)
    assert judged.count() == 10
    assert quality.keep_good_documents(odd_docs).columns == odd_docs.columns
    assert quality.judge_documents(no_docs).isEmpty()
