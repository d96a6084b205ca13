import datetime as dt

from graph_overlap.operators import events as E
from graph_overlap.operators.graph import mutual_graph
from conftest import arcs_df

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def _events(spark, rows):
    schema = (
        "event_id bigint, user_id bigint, friend_id bigint, action string, "
        "event_time timestamp, ingest_time timestamp, client string"
    )
    return spark.createDataFrame(rows, schema)


def _t(minutes):
    return T0 + dt.timedelta(minutes=minutes)


# Friendship events, made up for the tests: repeats, late and invalid rows.
ROWS = [
    (1, 1, 2, "add", _t(0), _t(1), "web"),
    (1, 1, 2, "add", _t(0), _t(90), "web"),
    (2, 2, 1, " Remove ", _t(10), _t(11), "ios"),
    (3, 3, 4, "ADD", _t(5), _t(400), None),
    (4, 5, None, "add", _t(6), _t(7), "api"),
    (5, 6, 6, "add", _t(7), _t(8), "api"),
    (6, 7, 8, "follow", _t(8), _t(9), "web"),
    (7, 8, 9, None, _t(9), _t(8), "web"),
    (8, 1, 3, "remove", _t(20), _t(21), "web"),
    (9, 3, 1, "add", _t(15), _t(300), "android"),
]


def test_dedupe_and_quarantine(spark):
    d = E.dedupe_events(_events(spark, ROWS))
    got = {r.event_id: (r.copies, r.first_ingest_time) for r in d.collect()}
    assert got[1] == (2, _t(1)) and len(got) == 9
    bad = {r.event_id: r.reason for r in E.quarantine_bad_events(d).collect()}
    assert bad == {4: "null_friend", 5: "self", 6: "bad_action", 7: "bad_action"}


def test_apply_as_of_and_history(spark):
    arcs = arcs_df(spark, [(1, 3), (3, 1), (5, 6), (6, 5)])
    events = _events(spark, ROWS)
    final = {(r.user_a, r.user_b): r.last_event_id for r in E.apply_events(arcs, events).collect()}
    # 1-2 added then removed; 1-3 removed at t20 after the late add at t15; 3-4 added; 5-6 untouched.
    assert final == {(3, 4): 3, (5, 6): None}
    early = {(r.user_a, r.user_b) for r in E.apply_events(arcs, events, until=_t(5)).collect()}
    assert early == {(1, 2), (1, 3), (3, 4), (5, 6)}
    hist = {(r.user_a, r.user_b): (r.adds, r.removes, r.final_action) for r in E.pair_event_history(E.dedupe_events(events)).collect()}
    assert hist == {(1, 2): (1, 1, "remove"), (1, 3): (1, 1, "remove"), (3, 4): (1, 0, "add")}


def test_hourly_and_late_reports(spark):
    d = E.dedupe_events(_events(spark, ROWS))
    hourly = {(r.hour, r.action): r.events for r in E.hourly_event_counts(d).collect()}
    assert hourly == {(T0, "add"): 3, (T0, "remove"): 2}
    late = {r.client: (r.events, r.late_events, r.early_events) for r in E.late_event_report(d).collect()}
    assert late[None] == (1, 1, 0) and late["web"] == (4, 0, 1)


def test_mutual_counts_and_changes(spark):
    before = mutual_graph(arcs_df(spark, [(1, 2), (2, 1), (2, 3), (3, 2)]))
    after = mutual_graph(arcs_df(spark, [(1, 2), (2, 1), (2, 3), (3, 2), (1, 3), (3, 1)]))
    changes = E.mutual_count_changes(E.mutual_counts(before), E.mutual_counts(after))
    got = {(r.user_a, r.user_b): (r.count_before, r.count_after) for r in changes.collect()}
    assert got == {(1, 2): (0, 1), (2, 3): (0, 1), (1, 3): (None, 1)}
