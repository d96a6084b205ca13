import datetime as dt
import random
from collections import deque

import numpy as np
import pytest

from brute import mutual_graph, neighbours
from graph_overlap.operators import connectivity as C
from graph_overlap.operators import graph as G
from graph_overlap.sources.storage import stored_by


def edges_df(spark, edges):
    return spark.createDataFrame([tuple(sorted(e)) for e in edges], "user_a bigint, user_b bigint")


def reach(nbr, start):
    """Distance of everybody whom ``start`` reaches."""
    far, queue = {start: 0}, deque([start])
    while queue:
        u = queue.popleft()
        for v in nbr.get(u, ()):
            if v not in far:
                far[v] = far[u] + 1
                queue.append(v)
    return far


def random_edges(seed, n, m, first=0):
    r = random.Random(seed)
    return {tuple(sorted(r.sample(range(first, first + n), 2))) for _ in range(m)}


def events_df(spark, rows):
    base = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(i, u, v, act, base + dt.timedelta(hours=h), base + dt.timedelta(hours=h), "web") for i, u, v, act, h in rows]
    return spark.createDataFrame(rows, "event_id long, user_id long, friend_id long, action string, event_time timestamp, ingest_time timestamp, client string")


@pytest.mark.parametrize("edges", [random_edges(3, 60, 62) | random_edges(5, 12, 30, 100) | {(5, 105), (200, 201)} | {(300 + i, 301 + i) for i in range(9)}, set()])
def test_bridges_equal_those_of_a_plain_search(spark, edges):
    expected = []
    for a, b in edges:
        nbr = neighbours(edges - {(a, b)})
        side = reach(nbr, a)
        if b not in side:
            expected.append((a, b, len(side), len(reach(nbr, b))))
    assert sorted(tuple(r) for r in C.bridges(edges_df(spark, edges)).collect()) == sorted(expected)


def test_circles_equal_those_of_a_plain_search(spark):
    r = random.Random(9)
    arcs = [(r.randrange(50), r.randrange(50)) for _ in range(70)] + [(i, i + 1) for i in range(60, 66)]
    arcs += [(80, 81), (81, 82), (82, 80), (82, 90), (90, 91), (91, 90), (95, 95), (80, 81)]
    nbr, users = {}, {u for arc in arcs for u in arc}
    for u, v in arcs:
        nbr.setdefault(u, set()).add(v)
    reached = {u: set(reach(nbr, u)) for u in users}
    circle = {u: {v for v in reached[u] if u in reached[v]} for u in users}
    df = spark.createDataFrame(arcs, "user_id long, friend_id long")
    got = {x.user_id: (x.circle, x.size) for x in C.circles(df).collect()}
    assert got == {u: (min(circle[u]), len(circle[u])) for u in users}
    assert C.circles(df.limit(0)).isEmpty()


def test_joins_read_a_stored_table_where_it_is(spark):
    arcs = stored_by(G.both_directions(edges_df(spark, random_edges(2, 50, 200))), "user_id")
    joined = arcs.hint("merge").join(spark.range(50).withColumnRenamed("id", "user_id"), "user_id")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
