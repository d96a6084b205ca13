"""Queries over the sf0.001 tables against their reference SQL, and plan checks."""

import math
import os

import duckdb
import pytest

from graph_overlap.plans import queries as Q
from graph_overlap.plans import reference_sql as RS

CHECKED = [
    ("parse_adjacency_lines", RS.PARSED_LINES_SQL),
    ("quarantine_bad_lines", RS.QUARANTINED_LINES_SQL),
    ("mutual_friends", RS.MUTUAL_FRIENDS_SQL),
    ("pairs_in_key_order", RS.PAIRS_IN_KEY_ORDER_SQL),
    ("above_average_nonzero", RS.ABOVE_AVERAGE_NONZERO_SQL),
    ("mutual_friends_from_arcs", RS.MUTUAL_FRIENDS_FROM_ARCS_SQL),
    ("degree_per_user", RS.DEGREE_PER_USER_SQL),
    ("jaccard_per_edge", RS.JACCARD_PER_EDGE_SQL),
    ("friend_triangles", RS.FRIEND_TRIANGLES_SQL),
    ("dedupe_events", RS.DEDUPE_EVENTS_SQL),
    ("apply_events_to_snapshot", RS.APPLY_EVENTS_TO_SNAPSHOT_SQL),
    ("late_event_report", RS.LATE_EVENT_REPORT_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if getattr(v, "tzinfo", None) is not None:
        import datetime as dt

        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


@pytest.fixture(scope="module")
def small(data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    con = duckdb.connect()
    for t in ("friend_lines", "friend_arcs", "friend_events"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return folder, con


@pytest.mark.parametrize("name,sql", CHECKED, ids=[c[0] for c in CHECKED])
def test_query_matches_reference_sql(spark, small, name, sql):
    folder, con = small
    df = getattr(Q, name)(spark, folder)
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)
    res = con.execute(sql)
    assert df.columns == [d[0] for d in res.description]
    exp = sorted((tuple(_norm(x) for x in r) for r in res.fetchall()), key=repr)
    assert got == exp


def _plan(df):
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_no_python_in_the_core_plans(spark, small):
    folder, _ = small
    for name in ("mutual_friends", "mutual_friends_multiset", "mutual_friends_repeats", "jaccard_per_edge", "hourly_event_counts"):
        plan = _plan(getattr(Q, name)(spark, folder))
        assert "PythonUDF" not in plan and "EvalPython" not in plan and "ArrowEval" not in plan, name
        assert "CartesianProduct" not in plan, name


def test_scans_read_only_needed_columns(spark, small):
    folder, _ = small
    plan = _plan(Q.hourly_event_counts(spark, folder))
    assert "ingest_time" in plan  # picks the earliest copy
    assert "created_at" not in plan
    arcs_plan = _plan(Q.degree_per_user(spark, folder))
    assert "ReadSchema: struct<user_id:bigint,friend_id:bigint>" in arcs_plan
