import os
from graph_overlap.operators import graph as G
from graph_overlap.operators import sketches as K
from graph_overlap.operators.parse import parse_adjacency_lines
from graph_overlap.sources.tables import read_friend_arcs, read_friend_events


def test_approximate_answers_within_their_bounds(spark, data_dir):
    from pyspark.sql import functions as F

    from graph_overlap.functions.columns import utc_day

    folder = os.path.join(data_dir, "sf0.01")
    events = read_friend_events(spark, folder)
    involved = events.select(utc_day("event_time").alias("day"), "user_id").unionByName(
        events.where(F.col("friend_id").isNotNull()).select(utc_day("event_time").alias("day"), F.col("friend_id").alias("user_id"))
    )
    exact = {r.day: r.n for r in involved.groupBy("day").agg(F.countDistinct("user_id").alias("n")).collect()}
    exact[None] = involved.select("user_id").distinct().count()
    est = {r.day: r.users for r in K.approx_distinct_users(events).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)

    total = events.count()
    shares = {r.user_id: r.n / total for r in events.groupBy("user_id").agg(F.count("*").alias("n")).collect()}
    heavy = {r.user_id: r.share for r in K.heavy_event_users(events).collect()}
    assert all(u in heavy for u, s in shares.items() if s >= 0.01)
    assert all(shares[u] >= 0.005 and abs(s - shares[u]) <= 0.001 for u, s in heavy.items())

    per_user = G.degree_per_user(read_friend_arcs(spark, folder))
    values = sorted(r.mutual_degree for r in per_user.collect())
    n = len(values)
    for r in K.degree_quantiles(per_user).collect():
        positions = [i for i, v in enumerate(values) if v == r.degree]
        assert positions and any(abs(p - r.q * n) <= 0.01 * n + 1 for p in positions)
