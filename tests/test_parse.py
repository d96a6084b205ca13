import pytest

from brute import parse
from conftest import lines_df
from graph_overlap.operators.parse import (
    line_quality_summary,
    list_anomalies,
    parse_adjacency_lines,
    parsed_lines,
    quarantine_bad_lines,
)

# Dirty adjacency lines, made up for the test: every case the parser must handle.
DIRTY = [
    ("1\t2,3", (1, [2, 3])),
    ("1\t2,3\t", (1, [2, 3])),
    ("1\t2,3,,", (1, [2, 3])),
    ("1\t2,3\r", (1, [2, 3])),
    ("", "field_count"),
    ("   ", "field_count"),
    ("1", "field_count"),
    ("1\t", "field_count"),
    ("1 2,3", "field_count"),
    ("1\t2\t3", "field_count"),
    ("1\t\t2", "field_count"),
    ("1\t,", "no_friends"),
    ("x\t,", "no_friends"),
    ("\t2,3", "bad_id"),
    ("1\t2,,3", "bad_id"),
    ("1\t,2", "bad_id"),
    ("1\t2, 3", "bad_id"),
    ("1\t2.0", "bad_id"),
    ("user_id\tfriend_ids", "bad_id"),
    ("1\t２", "bad_id"),
    ("-1\t2", (-1, [2])),
    ("1\t2147483648", (1, [2147483648])),
    ("007\t+8", (7, [8])),
    ("1\t9223372036854775808", "bad_id"),
    ("5\t5,6,6", (5, [5, 6, 6])),
    ("1\t2\r\r", "bad_id"),
]


def test_dirty_lines_follow_the_rules(spark):
    df = lines_df(spark, [v for v, _ in DIRTY])
    parsed = {r.line_no: (r.user_id, [int(x) for x in r.friends.split(",")]) for r in parse_adjacency_lines(df).collect()}
    bad = {r.line_no: r.reason for r in quarantine_bad_lines(df).collect()}
    for i, (value, expected) in enumerate(DIRTY, start=1):
        got = parsed.get(i, bad.get(i))
        assert got == expected, (value, got, expected)
        assert parse(value) == expected
    assert set(parsed) | set(bad) == set(range(1, len(DIRTY) + 1))
    assert not set(parsed) & set(bad)


def test_quarantine_keeps_raw_value(spark):
    df = lines_df(spark, ["1\t2,3\r", "junk\r"])
    rows = quarantine_bad_lines(df).collect()
    assert [(r.value, r.reason) for r in rows] == [("junk\r", "field_count")]


def test_line_quality_summary_counts(spark):
    df = lines_df(spark, ["1\t2,3\r", "1\t2,3", "x", "2\t,", "3\t4,y", "1\t2,3"])
    (row,) = line_quality_summary(df).collect()
    assert (row.lines, row.parsed, row.field_count, row.no_friends, row.bad_id) == (6, 3, 1, 1, 1)
    assert row.crlf_lines == 1
    assert row.repeated_lines == 2
    assert row.friend_ids == 6


def test_list_anomalies(spark):
    df = lines_df(spark, ["1\t2,2,3", "4\t4,5", "6\t7", "6\t8", "9\t1"])
    got = {r.user_id: (r.n_lines, r.self_listed, r.repeated_friends) for r in list_anomalies(parsed_lines(df)).collect()}
    assert got == {1: (1, False, 1), 4: (1, True, 0), 6: (2, False, 0)}


def test_fail_mode_stops_on_a_malformed_id(spark):
    ok = lines_df(spark, ["1\t2", "junk", "2\t,"])
    assert parsed_lines(ok, on_invalid="fail").count() == 1
    bad = lines_df(spark, ["1\t2", "1\t2.0"])
    with pytest.raises(Exception, match="malformed ID"):
        parsed_lines(bad, on_invalid="fail").count()
