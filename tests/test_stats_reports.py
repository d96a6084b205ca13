import pytest

from conftest import lines_df
from graph_overlap.operators import reports as R
from graph_overlap.operators import stats as S
from graph_overlap.operators.adjacency import line_sets
from graph_overlap.operators.mutual import as_text, mutual_friends, mutual_friends_multiset
from graph_overlap.operators.parse import parsed_lines
from test_mutual import F1, F2, F6


def _mutuals(spark, lines):
    return mutual_friends(line_sets(parsed_lines(lines_df(spark, lines))))


def _pairs(df):
    return sorted((r.user_a, r.user_b) for r in df.collect())


def test_statistics_on_f1(spark):
    m = _mutuals(spark, F1)
    assert S.max_mutual_count(m).first().max_count == 2
    t = S.mutual_totals(m).first()
    assert (t.total_mutual, t.nonempty_pairs, t.all_pairs) == (9, 7, 10)
    assert S.average_nonzero(m).first().avg_mutual == pytest.approx(9 / 7)
    assert S.average_all(m).first().avg_mutual == pytest.approx(0.9)
    assert _pairs(S.above_average_nonzero(m)) == [(1, 10), (2, 10)]
    assert _pairs(S.above_average_all(m)) == [(1, 2), (1, 5), (1, 10), (2, 3), (2, 10), (3, 10), (5, 10)]
    assert _pairs(S.top_pairs(m)) == [(1, 10), (2, 10)]
    assert _pairs(S.pairs_by_endpoint_prefix(m)) == [(1, 5), (1, 10), (5, 10)]
    assert _pairs(S.pairs_by_mutual_prefix(m)) == [(1, 2), (1, 5), (1, 10), (2, 3), (2, 10), (5, 10)]
    order = [(r.position, r.user_a, r.user_b) for r in S.pairs_in_key_order(m).orderBy("position").collect()]
    assert order == [(1, 1, 10), (2, 1, 2), (3, 1, 5), (4, 2, 10), (5, 2, 3), (6, 3, 10), (7, 5, 10)]


def test_statistics_on_f2_and_f6(spark):
    m2 = _mutuals(spark, F2)
    assert S.above_average_nonzero(m2).count() == 0
    assert _pairs(S.above_average_all(m2)) == [(1, 3)]
    m6 = _mutuals(spark, F6)
    assert _pairs(S.top_pairs_with_zero(m6)) == [(1, 2), (2, 3)]
    assert S.top_pairs(m6).count() == 0
    assert S.max_mutual_count(m6).first().max_count == 0
    assert S.average_nonzero(m6).first().avg_mutual is None
    assert S.average_all(m6).first().avg_mutual == 0.0


def test_statistics_without_pairs(spark):
    m = _mutuals(spark, [])
    assert S.max_mutual_count(m).first().max_count is None
    assert S.average_nonzero(m).first().avg_mutual is None
    assert S.average_all(m).first().avg_mutual is None
    t = S.mutual_totals(m).first()
    assert (t.total_mutual, t.nonempty_pairs, t.all_pairs) == (0, 0, 0)
    assert R.average_sentence_line(S.average_all(m)).first().value == "The average number of mutual friends is NaN"


def test_two_decimals_round_half_up_exactly(spark):
    df = spark.createDataFrame([(9, 7), (201, 200), (9, 8), (5, 4), (1, 3), (0, 1)], "n long, d long")
    got = [r[0] for r in df.select(R.two_decimals_half_up("n", "d")).collect()]
    assert got == ["1.29", "1.01", "1.13", "1.25", "0.33", "0.00"]


def _read_text(spark, path):
    return [r.value for r in spark.read.text(path).collect()]


def test_a_single_file_is_joined_from_sorted_parts(spark, tmp_path):
    rows = [(s, f"{k:04}", n, f"{s} {k:04} {n}") for s in (2, 1) for k in range(3_000, 0, -1) for n in (1, 2)]
    report = spark.createDataFrame(rows, "section int, sort_key string, line_no int, value string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        R.write_sorted_lines(report, str(tmp_path / "parts"))
        R.write_sorted_lines(report, str(tmp_path / "one"), single_file=True)
        R.write_sorted_lines(report.limit(0), str(tmp_path / "none"), single_file=True)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(list((tmp_path / "parts").glob("part-*"))) > 1
    (file,) = (tmp_path / "one").glob("part-*")
    assert file.read_text() == "".join(f"{value}\n" for *_, value in sorted(rows))
    assert not any(f.read_text() for f in (tmp_path / "none").glob("part-*"))


def test_multiset_text_columns(spark):
    m = mutual_friends_multiset(parsed_lines(lines_df(spark, F1)))
    assert as_text(m).columns == ["user_a", "user_b", "mutual_friends", "mutual_count"]
