import pytest
from pyspark.sql import functions as F

from graph_overlap.llm import mixing
from llm.corpus import SCHEMA


def corpus(spark, sizes):
    """One row for each (source, words) with texts made up for the test."""
    rows = [(i, " ".join(["w"] * n), "en", source, n, 1, "x", "y", 2) for i, (source, n) in enumerate(sizes)]
    return spark.createDataFrame(rows, SCHEMA)


def plain_targets(sizes, most=3):
    """Targets by sharing out again whatever is above a limit."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {name: i % 3 + 1 for i, name in enumerate(names)}
    target, rest, free = {}, sum(sizes.values()), set(names)
    while free:
        unit = rest / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * unit > most * sizes[s]}
        if not full:
            return target | {s: weight[s] * unit for s in free}
        target |= {s: most * sizes[s] for s in full}
        rest, free = rest - sum(most * sizes[s] for s in full), free - full
    return target


@pytest.fixture(scope="module")
def sizes():
    return [("b", 40 + i % 7) for i in range(300)] + [("a", 9)] * 50 + [("c", 5)] * 8 + [("d", 70)] * 40 + [(None, 3000)] + [("a", 0)] * 3


def test_sources_reach_their_targets(spark, sizes, monkeypatch):
    monkeypatch.setattr(mixing, "BUCKET_ROWS", 60)
    rows = mixing.mix_sources(corpus(spark, sizes), ["doc_id", "source"]).collect()
    held = {}
    for source, n in sizes:
        held[source] = held.get(source, 0) + n
    targets = plain_targets(held)
    assert {r.doc_id for r in rows} == set(range(len(sizes)))
    for source, target in targets.items():
        own = [r for r in rows if r.source == source]
        assert all(r.target == pytest.approx(target) and r.source_size == held[source] for r in own)
        assert sum(r.words for r in own) == round(target)
        assert sum(r.taken for r in own if r.use == 1) == round(target)
    assert all(r.taken <= 3 * r.size and r.words <= r.size for r in rows)
    # Only the document at which a source reaches its target can be cut.
    assert sum(0 < r.words < r.size for r in rows) <= len(targets)


def test_positions_follow_the_schedules(spark, sizes):
    rows = mixing.mix_sources(corpus(spark, sizes), ["doc_id", "source"]).collect()
    due = [r.position for r in rows if r.position is not None]
    assert due == sorted(due) and 0 <= due[0] and due[-1] <= 1
    assert all(r.position is None for r in rows[len(due) :])
    half = lambda source: sum(r.words for r in rows if r.source == source and r.position is not None and r.position < 0.5) / next(r.target for r in rows if r.source == source)
    assert half("b") == pytest.approx(5 / 8, abs=0.02)  # the second source fades from weight 3 to 1
    assert half("d") == pytest.approx(1 / 2, abs=0.05)  # the fourth is steady again


def test_moments_turn_the_integral_round(spark):
    total, pieces = mixing._pieces((0, 2, 2, 0))
    moments = spark.range(0, 101).select(mixing._moment(pieces, F.col("id") / 100).alias("t")).collect()

    def integral(t):
        return 3 * t * t if t < 1 / 3 else 1 / 3 + 2 * (t - 1 / 3) if t < 2 / 3 else total - 3 * (1 - t) ** 2

    assert [integral(r.t) / total for r in moments] == pytest.approx([i / 100 for i in range(101)], abs=1e-9)


def test_reruns_agree_and_odd_rows_have_results(odd_docs, no_docs):
    once, again = (mixing.mix_sources(docs).collect() for docs in (odd_docs, odd_docs.repartition(7)))
    assert once == again and sum(r.use == 1 for r in once) == odd_docs.count()
    assert mixing.mix_sources(no_docs).isEmpty()
