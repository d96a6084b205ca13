import random
from pathlib import Path

from brute import  mutual_graph, neighbours, triangles
from conftest import arcs_df
from graph_overlap.operators import graph as G
from graph_overlap.operators import sketches as K


def _random_arcs(seed, n=14, p=0.35):
    rnd = random.Random(seed)
    arcs = []
    for u in range(1, n + 1):
        for v in range(1, n + 1):
            if u != v and rnd.random() < p:
                arcs.append((u, v))
                if rnd.random() < 0.85:
                    arcs.append((v, u))
    # A hub, a self-loop, a repeated row and a broken reference.
    arcs += [(100, u) for u in range(1, n + 1)] + [(u, 100) for u in range(1, n + 1)]
    arcs += [(3, 3), (1, 2), (1, 2), (5, None)]
    return arcs


def test_triangles_and_edge_measures_match_definitions(spark):
    raw = _random_arcs(1)
    edges = G.mutual_graph(arcs_df(spark, raw)).cache()
    exp_edges = mutual_graph(raw)
    assert sorted((r.user_a, r.user_b) for r in edges.collect()) == sorted(exp_edges)
    n = neighbours(exp_edges)
    tri = triangles(exp_edges)
    assert sorted(tuple(r) for r in G.triangles(edges).collect()) == sorted(tri)
    assert G.triangle_count(edges).first().triangles == len(tri)
    per_user = {r.user_id: (r.degree, r.triangles) for r in G.triangles_per_user(edges).collect()}
    assert per_user == {u: (len(n[u]), sum(1 for t in tri if u in t)) for u in n}
    jac = {(r.user_a, r.user_b): (r.common, r.jaccard) for r in G.jaccard_per_edge(edges).collect()}
    for a, b in exp_edges:
        common = len(n[a] & n[b])
        assert jac[(a, b)][0] == common
        assert abs(jac[(a, b)][1] - common / len(n[a] | n[b])) < 1e-12
    import math

    aa = {(r.user_a, r.user_b): r.score for r in G.adamic_adar_per_edge(edges).collect()}
    for a, b in exp_edges:
        assert abs(aa[(a, b)] - sum(1 / math.log(len(n[w])) for w in n[a] & n[b])) < 1e-9


def test_minhash_within_its_error_bound(spark):
    rnd = random.Random(5)
    groups = [list(range(g * 50, g * 50 + 30)) for g in range(4)]
    raw = []
    for grp in groups:
        for u in grp:
            for v in grp:
                if u < v and rnd.random() < 0.8:
                    raw += [(u, v), (v, u)]
    edges = G.mutual_graph(arcs_df(spark, raw)).cache()
    exact = {(r.user_a, r.user_b): r.jaccard for r in G.jaccard_per_edge(edges).collect()}
    est = {(r.user_a, r.user_b): r.estimate for r in K.minhash_similar_pairs(edges).collect()}
    assert all(abs(est[p] - exact[p]) <= 0.1 for p in est)
    assert all(exact[p] >= 0.3 for p in est)
    high = [p for p, j in exact.items() if j >= 0.6]
    assert high and sum(p in est for p in high) >= 0.95 * len(high)


def test_minhash_compares_whole_signatures(spark):
    edges = spark.createDataFrame([(1, 2), (1, 3), (2, 3)], "user_a bigint, user_b bigint")
    plan = K.minhash_similar_pairs(edges)._jdf.queryExecution().optimizedPlan().toString()
    # A friendship is one row throughout, not one row per hash that is grouped again.
    assert "array_intersect" in plan and "Aggregate" not in plan


def test_degree_per_user_and_quality(spark):
    raw = [(1, 2), (2, 1), (1, 3), (3, 3), (4, None), (1, 2)]
    df = arcs_df(spark, raw)
    got = {r.user_id: (r.out_degree, r.in_degree, r.mutual_degree) for r in G.degree_per_user(df).collect()}
    assert got == {1: (2, 1, 1), 2: (1, 1, 1), 3: (0, 1, 0), 4: (0, 0, 0)}
    q = G.arcs_quality_summary(df).first()
    assert (q.rows, q.null_friend, q.self_loops, q.repeated_rows, q.arcs, q.friendships, q.one_sided) == (6, 1, 1, 1, 3, 2, 1)
    top = [(r.rank, r.user_id) for r in G.top_degree_users(G.degree_per_user(df), 3).collect()]
    assert top == [(1, 1), (2, 2), (3, 3)]


def _suggestions_by_definition(exp_edges, k):
    n = neighbours(exp_edges)
    out = {}
    for u in n:
        cands = []
        for v in n:
            if v != u and v not in n[u]:
                c = len(n[u] & n[v])
                if c:
                    cands.append((-c, v))
        out[u] = [(v, -c) for c, v in sorted(cands)[:k]]
    return {u: lst for u, lst in out.items() if lst}
