from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from brute import mutual_multiset, mutual_repeats, mutual_set, parse
from conftest import lines_df
from graph_overlap.operators.adjacency import line_sets
from graph_overlap.operators.mutual import mutual_friends, mutual_friends_multiset, mutual_friends_repeats
from graph_overlap.operators.parse import parsed_lines

# Small friendship lists, made up for the tests (F1..F6 of the design notes).
F1 = ["1\t2,5,10", "2\t1,3,10", "3\t2,4,10", "4\t3,15", "5\t1,10", "9\t", "10\t1,2,3,5", "15\t4,51", "51\t15"]
F2 = ["1\t2,3", "2\t3", "3\t1,2"]
F3 = ["1\t2,3,3", "2\t1,3", "3\t1,2", "4\t5,5"]
F4 = ["1\t2", "1\t3", "2\t1,3", "3\t1,2"]
F5 = ["1\t1,2", "2\t1"]
F6 = ["1\t2", "2\t1,3", "3\t2"]


def _result(df):
    return {(r.user_a, r.user_b): [int(x) for x in r.mutual_ids] for r in df.collect()}


def _all_forms(spark, lines):
    parsed = parsed_lines(lines_df(spark, lines))
    return (
        _result(mutual_friends(line_sets(parsed))),
        _result(mutual_friends_multiset(parsed)),
        _result(mutual_friends_repeats(parsed)),
    )


def _expected(lines):
    p = [x for x in (parse(v) for v in lines) if isinstance(x, tuple)]
    return mutual_set(p), mutual_multiset(p), mutual_repeats(p)


def test_f1_clean_graph_all_forms_agree(spark):
    s, m, r = _all_forms(spark, F1)
    assert s == m == r
    assert s == {
        (1, 2): [10], (1, 5): [10], (1, 10): [2, 5], (2, 3): [10], (2, 10): [1, 3],
        (3, 4): [], (3, 10): [2], (4, 15): [], (5, 10): [1], (15, 51): [],
    }


def test_f2_one_sided_edge(spark):
    s, m, r = _all_forms(spark, F2)
    for form in (s, m, r):
        assert form == {(1, 2): [], (1, 3): [2], (2, 3): []}


def test_f3_repeated_friend(spark):
    s, m, r = _all_forms(spark, F3)
    assert s == {(1, 2): [3], (1, 3): [2], (2, 3): [1], (4, 5): []}
    assert m == {(1, 2): [3], (1, 3): [2], (2, 3): [1], (4, 5): [5, 5]}
    assert r == {(1, 2): [3, 3], (1, 3): [2, 2, 3, 3, 3], (2, 3): [1], (4, 5): [5, 5, 5]}


def test_f4_user_on_two_lines(spark):
    s, m, r = _all_forms(spark, F4)
    assert s == {(1, 2): [3], (1, 3): [2], (2, 3): [1]}
    assert m == r == {(1, 2): [], (1, 3): [], (2, 3): [1]}


def test_f5_self_loop(spark):
    for form in _all_forms(spark, F5):
        assert form == {(1, 1): [], (1, 2): [1]}


def test_f6_no_triangle(spark):
    for form in _all_forms(spark, F6):
        assert form == {(1, 2): [], (2, 3): []}


def test_empty_input(spark):
    for form in _all_forms(spark, []):
        assert form == {}


ids = st.integers(min_value=1, max_value=7)
line = st.tuples(ids, st.lists(ids, min_size=1, max_size=6)).map(lambda t: f"{t[0]}\t" + ",".join(map(str, t[1])))


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(line, max_size=9))
def test_forms_match_their_definitions(spark, lines):
    assert _all_forms(spark, lines) == _expected(lines)


def test_forms_match_definitions_on_the_line_table(spark, data_dir):
    import os

    import duckdb

    from graph_overlap.plans import queries as Q

    folder = os.path.join(data_dir, "sf0.001")
    rows = duckdb.connect().execute(f"SELECT value FROM '{folder}/friend_lines.parquet' ORDER BY file_name, line_no").fetchall()
    parsed = [p for p in (parse(r[0]) for r in rows) if isinstance(p, tuple)]
    expected = {
        "mutual_friends": mutual_set(parsed),
        "mutual_friends_multiset": mutual_multiset(parsed),
        "mutual_friends_repeats": mutual_repeats(parsed),
    }
    for name, exp in expected.items():
        got = {
            (r.user_a, r.user_b): [int(x) for x in r.mutual_friends.split(",")] if r.mutual_friends else []
            for r in getattr(Q, name)(spark, folder).collect()
        }
        assert got == exp, name


def test_joins_by_user_leave_the_arcs_where_they_are(spark):
    arcs = spark.range(400).selectExpr("id % 20 AS user_id", "id % 19 AS friend_id").distinct()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = mutual_friends(arcs)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Bucketed: true" in plan and "hashpartitioning(user_id" not in plan
