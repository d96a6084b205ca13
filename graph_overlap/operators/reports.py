"""Text reports and the sinks that write them.

A report is ``section INT, sort_key STRING, line_no INT, value STRING``: the
``value`` lines of a written file, in the order section, sort_key (byte
order), line_no. ``\\t`` below is a TAB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graph_overlap.functions.columns import DEFAULT_PREFIXES, double_text, id_list_text, pair_key, two_decimals_half_up
from graph_overlap.operators import stats as S
from graph_overlap.sources.storage import join_parts

REPORT_COLUMNS = ["section", "sort_key", "line_no", "value"]

TOP_PAIR_LABEL = "Friends with Highest Mutual Friends Count:"
TOP_COUNT_LABEL = "Mutual Friends Count:"
AVERAGE_LABEL = "Average Mutual Friends"
AVERAGE_SENTENCE = "The average number of mutual friends is "


def _report(df: DataFrame, section: int, sort_key, line_no, value) -> DataFrame:
    return df.select(
        F.lit(section).cast("int").alias("section"),
        sort_key.alias("sort_key"),
        F.lit(line_no).cast("int").alias("line_no") if isinstance(line_no, int) else line_no.alias("line_no"),
        value.alias("value"),
    )


def mutual_list_lines(m: DataFrame, section: int = 1) -> DataFrame:
    """One line per pair: ``a,b\\tm1,m2``."""
    return _report(
        m, section, pair_key(), 1, F.concat(pair_key(), F.lit("\t"), id_list_text("mutual_ids"))
    )


def top_pair_lines(pairs: DataFrame, section: int = 1) -> DataFrame:
    """Two lines per pair: the pair under the top label, then its count."""
    lines = F.array(
        F.concat(F.lit(TOP_PAIR_LABEL + "\t"), pair_key()),
        F.concat(F.lit(TOP_COUNT_LABEL + "\t"), F.col("mutual_count").cast("string")),
    )
    exploded = pairs.select(pair_key().alias("_key"), F.posexplode(lines).alias("_pos", "_value"))
    return _report(exploded, section, F.col("_key"), (F.col("_pos") + 1).cast("int"), F.col("_value"))


def count_lines(pairs: DataFrame, section: int) -> DataFrame:
    """One line per pair: ``a,b\\tn``."""
    return _report(
        pairs, section, pair_key(), 1, F.concat(pair_key(), F.lit("\t"), F.col("mutual_count").cast("string"))
    )


def list_tuple_lines(m: DataFrame, section: int = 1) -> DataFrame:
    """One line per pair in tuple notation: ``(a,b,List(m1, m2))``."""
    ids = F.array_join(F.transform("mutual_ids", lambda x: x.cast("string")), ", ")
    return _report(
        m, section, pair_key(), 1, F.concat(F.lit("("), pair_key(), F.lit(",List("), ids, F.lit("))"))
    )


def count_tuple_lines(pairs: DataFrame, section: int = 1) -> DataFrame:
    """One line per pair in tuple notation: ``(a,b,n)``."""
    return _report(
        pairs,
        section,
        pair_key(),
        1,
        F.concat(F.lit("("), pair_key(), F.lit(","), F.col("mutual_count").cast("string"), F.lit(")")),
    )


def average_header_line(totals: DataFrame, section: int = 1) -> DataFrame:
    """``Average Mutual Friends\\t1.29`` from totals; no line when no pair shares someone."""
    return _report(
        totals.where(F.col("nonempty_pairs") > 0),
        section,
        F.lit(""),
        1,
        F.concat(
            F.lit(AVERAGE_LABEL + "\t"), two_decimals_half_up("total_mutual", "nonempty_pairs")
        ),
    )


def average_sentence_line(mean: DataFrame, section: int = 1) -> DataFrame:
    """``The average number of mutual friends is 0.9`` ('NaN' without pairs)."""
    return _report(
        mean, section, F.lit(""), 1, F.concat(F.lit(AVERAGE_SENTENCE), double_text("avg_mutual"))
    )


def highlights_by_endpoint(m: DataFrame, prefixes=DEFAULT_PREFIXES) -> DataFrame:
    """Top pairs (zeros competing) as two lines each, then pairs whose two IDs match a prefix."""
    return top_pair_lines(S.top_pairs_with_zero(m), 1).unionByName(
        mutual_list_lines(S.pairs_by_endpoint_prefix(m, prefixes), 2)
    )


def highlights_by_mutual(m: DataFrame, prefixes=DEFAULT_PREFIXES) -> DataFrame:
    """Top pairs sharing someone as two lines each, then pairs with a shared friend matching a prefix."""
    return top_pair_lines(S.top_pairs(m), 1).unionByName(mutual_list_lines(S.pairs_by_mutual_prefix(m, prefixes), 2))


def average_report(m: DataFrame) -> DataFrame:
    """``Average Mutual Friends\\t1.29`` then ``a,b\\tn`` for each pair above the unrounded mean."""
    return average_header_line(S.mutual_totals(m), 1).unionByName(count_lines(S.above_average_nonzero(m), 2))


def write_lines(report: DataFrame, path: str) -> None:
    """Write the report's values as text part files; fails if ``path`` exists."""
    report.select("value").write.mode("errorifexists").text(path)


def write_sorted_lines(report: DataFrame, path: str, single_file: bool = False) -> None:
    """Write values in report order; fails if ``path`` exists.

    The sort is a range sort; part files come out in key order. With
    ``single_file`` they are joined into one file afterwards, so no task ever
    sorts or writes the whole report.
    """
    report.orderBy(*REPORT_COLUMNS[:3]).select("value").write.mode("errorifexists").text(path)
    if single_file:
        join_parts(report.sparkSession, path)
