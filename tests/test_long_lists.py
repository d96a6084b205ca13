import pytest

from brute import mutual_multiset, mutual_repeats, mutual_set, parse
from conftest import lines_df
from graph_overlap.operators import mutual, overlap
from graph_overlap.operators.adjacency import line_sets
from graph_overlap.operators.parse import parsed_lines

# Made up for the test: user 1 lists everybody, on two lines, and user 2 lists somebody twice.
LINES = ["1\t2,3,4,5", "1\t6,7", "2\t1,3,3,4", "3\t1,2,4", "4\t1,2,3", "5\t1,6", "6\t1,5", "7\t1", "3\t1,2,4"]


@pytest.mark.parametrize("longest", [2, 1000])
def test_lists_of_any_length_share_the_same_friends(spark, monkeypatch, longest):
    monkeypatch.setattr(overlap, "LONG_LIST", longest)
    monkeypatch.setattr(mutual, "LONG_LIST", longest)
    lines = [parse(line) for line in LINES]
    parsed = parsed_lines(lines_df(spark, LINES))
    forms = [
        (mutual.mutual_friends(line_sets(parsed)), mutual_set),
        (mutual.mutual_friends_multiset(parsed), mutual_multiset),
        (mutual.mutual_friends_repeats(parsed), mutual_repeats),
    ]
    for found, expected in forms:
        rows = found.collect()
        assert {(r.user_a, r.user_b): r.mutual_ids for r in rows} == expected(lines)
        assert all(r.mutual_count == len(r.mutual_ids) for r in rows)


def test_only_unusual_lists_are_taken_apart(spark, monkeypatch):
    seen = []

    def rest(received, members):
        seen.append({(r.user_a, r.user_b) for r in received.collect()})
        return mutual._lists_from_multiplicity(members.selectExpr("1 AS user_a", "2 AS user_b", "member", "times").where("false"), "times")

    monkeypatch.setattr(mutual, "_repeats_rest", rest)
    # Made up for the test: only user 5 lists somebody twice.
    parsed = parsed_lines(lines_df(spark, ["1\t2,3", "2\t1,3", "3\t1,2", "5\t1,1"]))
    found = {(r.user_a, r.user_b): r.mutual_ids for r in mutual.mutual_friends_repeats(parsed).collect()}
    assert seen == [{(1, 5)}]
    assert found[1, 2] == [3] and found[1, 3] == [2] and found[2, 3] == [1]
