import random
import re

from llm.corpus import documents
from graph_overlap.llm import personal_data as P

# All addresses and numbers in these tests are made up.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits):
    total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def plain(text):
    spans = [(m.start(), 0, m.end()) for m in EMAIL.finditer(text)]
    spans += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = [int(c) for c in m[0] if c.isdigit()]
        if 12 <= len(digits) <= 19 and luhn(digits):
            spans.append((m.start(), 2, m.end()))
    return sorted(spans + [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15])


def test_usual_formats_equal_the_plain_patterns():
    r = random.Random(1)
    for _ in range(30_000):
        text = "".join(r.choice("a@.-+ 0123456789() %é\n"[: r.choice((5, 12, 22))]) for _ in range(r.randint(0, 40)))
        assert P.base_spans(text) == plain(text)


def test_identifiers_are_learned_from_their_surroundings(spark, odd_docs):
    texts = [f"some words, email: user{i}@host{i}.example.com thanks" for i in range(8)]
    docs = odd_docs.unionByName(documents(spark, texts + ["more words, email: admin@localhost thanks", "see @home page"]))
    found = {r.doc_id: r for r in P.find_personal_data(docs).where("size(spans) + size(learned) > 0").collect()}
    assert set(found) == set(range(9)) and not found[8].spans
    assert [tuple(s) for s in found[8].learned] == [(0, 19, 34)]
    masked = {r.text for r in P.mask_personal_data(docs).where("text LIKE '%email%'").collect()}
    assert masked == {"some words, email: <EMAIL> thanks", "more words, email: <EMAIL> thanks"}


def test_a_label_teaches_unusual_numbers_behind_it_but_no_other_numbers(spark):
    usual = [f"reach us, hotline: +49 30 {100000 + i} today" for i in range(70)]
    local = [f"reach us, hotline: 030 {200000 + i} today" for i in range(30)]
    # Of the numbers behind "order", only a few are known, and those behind "ref" are mostly too short.
    orders = [f"our order {3000000 + i} left" for i in range(30)] + [f"our order +49 40 {100000 + i} left" for i in range(10)]
    refs = [f"see ref {4000 + i} here" for i in range(10)] + [f"see ref +49 50 {100000 + i} here" for i in range(10)]
    docs = documents(spark, usual + local + orders + refs + ["see ref 7654321 here"])
    learned = P.find_personal_data(docs).where("size(learned) > 0").select("doc_id", "learned").collect()
    assert {r.doc_id: [tuple(s) for s in r.learned] for r in learned} == {i: [(3, 19, 29)] for i in range(70, 100)}


def test_odd_and_empty_tables(odd_docs, no_docs):
    assert P.find_personal_data(odd_docs).count() == 10
    masked = P.mask_personal_data(odd_docs)
    assert masked.columns == odd_docs.columns and masked.count() == 10
    assert P.find_personal_data(no_docs).isEmpty()
