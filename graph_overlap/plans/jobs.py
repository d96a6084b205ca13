"""The list, highlights and average jobs, end to end, in both of their forms.

Each job takes adjacency lines (``file_name, line_no, value``, from
:func:`graph_overlap.sources.tables.read_friend_lines` or
:func:`graph_overlap.sources.text.read_adjacency_text`), sets invalid lines aside in a quarantine table, computes the pairs'
mutual friends once into a table (so its several outputs do not recompute
it) and writes its text outputs. Every job returns the rows it wrote.

* Repeats form (one reducer per pair counting repeats): :func:`list_job_repeats`,
  :func:`highlights_job_endpoint`, :func:`average_job_nonzero`.
* Multiset form (bag intersection, optional first-n-lines cut):
  :func:`list_job_multiset`, :func:`highlights_job_mutual`, :func:`average_job_all`.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graph_overlap.functions.columns import DEFAULT_PREFIXES
from graph_overlap.operators import reports as R
from graph_overlap.operators import stats as S
from graph_overlap.operators.mutual import as_text, mutual_friends_multiset, mutual_friends_repeats
from graph_overlap.operators.parse import QUARANTINE_COLUMNS, classify_lines
from graph_overlap.sources.storage import fresh_path, write_table
from graph_overlap.sources.text import first_lines


def _require_absent(spark: SparkSession, path: str) -> None:
    """Fail before any work when an output folder exists already."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        raise FileExistsError(path)


def _prepare(
    lines: DataFrame,
    output_path: str,
    n: int | None,
    quarantine_path: str | None,
    form,
    name: str,
) -> DataFrame:
    spark = lines.sparkSession
    quarantine_path = quarantine_path or output_path + "_quarantine"
    _require_absent(spark, output_path)
    _require_absent(spark, quarantine_path)
    # Both outputs come from one classification of the lines, written once.
    classified = write_table(classify_lines(first_lines(lines, n)), fresh_path(spark, "classified"))
    write_table(classified.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS), quarantine_path)
    parsed = classified.where(F.col("reason").isNull()).select(
        "file_name",
        "line_no",
        "user_id",
        "friend_ids",
        F.size("friend_ids").cast("bigint").alias("n_friends"),
    )
    return write_table(form(parsed), fresh_path(spark, name))


def list_job_repeats(
    lines: DataFrame, output_path: str, quarantine_path: str | None = None
) -> DataFrame:
    """Pairs sharing someone (repeats form), written as ``a,b\\tm1,m2`` in key byte order."""
    m = _prepare(lines, output_path, None, quarantine_path, mutual_friends_repeats, "list_repeats")
    rows = S.pairs_with_mutuals(m)
    R.write_sorted_lines(R.mutual_list_lines(rows), output_path)
    return as_text(rows)


def list_job_multiset(
    lines: DataFrame,
    output_path: str,
    n: int | None = None,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Pairs sharing someone (multiset form, optional first ``n`` lines) as text part files."""
    m = _prepare(lines, output_path, n, quarantine_path, mutual_friends_multiset, "list_multiset")
    rows = S.pairs_with_mutuals(m)
    R.write_lines(R.mutual_list_lines(rows), output_path)
    return as_text(rows)


def highlights_job_endpoint(
    lines: DataFrame,
    output_path: str,
    prefixes: Iterable[str] = DEFAULT_PREFIXES,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Top pairs with zeros competing, then pairs whose two IDs match a prefix, in one file."""
    m = _prepare(lines, output_path, None, quarantine_path, mutual_friends_repeats, "highlights_repeats")
    report = R.highlights_by_endpoint(m, prefixes)
    R.write_sorted_lines(report, output_path, single_file=True)
    return report


def highlights_job_mutual(
    lines: DataFrame,
    output_folder: str,
    n: int | None = None,
    prefixes: Iterable[str] = DEFAULT_PREFIXES,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Top pairs and pairs with a shared friend matching a prefix (multiset form).

    Writes ``maxMutualFriends`` and ``filteredPairs`` in tuple notation, and
    ``finalResults`` as one ordered file, under ``output_folder``.
    """
    base = output_folder.rstrip("/")
    m = _prepare(lines, base, n, quarantine_path, mutual_friends_multiset, "highlights_multiset")
    top = S.top_pairs(m)
    matched = S.pairs_by_mutual_prefix(m, prefixes)
    R.write_lines(R.list_tuple_lines(top), f"{base}/maxMutualFriends")
    R.write_lines(R.list_tuple_lines(matched), f"{base}/filteredPairs")
    report = R.highlights_by_mutual(m, prefixes)
    R.write_sorted_lines(report, f"{base}/finalResults", single_file=True)
    return report


def average_job_nonzero(
    lines: DataFrame, output_path: str, quarantine_path: str | None = None
) -> DataFrame:
    """Mean over pairs sharing someone (two decimals), then pairs above it, in one file."""
    m = _prepare(lines, output_path, None, quarantine_path, mutual_friends_repeats, "average_repeats")
    report = R.average_report(m)
    R.write_sorted_lines(report, output_path, single_file=True)
    return report


def average_job_all(
    lines: DataFrame,
    output_folder: str,
    n: int | None = None,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Mean over all pairs: pairs above it as tuples, and a sentence with the mean.

    Writes ``pairCount.txt`` (section 1) and ``AvgMutualFriends.txt``
    (section 2) under ``output_folder``.
    """
    base = output_folder.rstrip("/")
    m = _prepare(lines, base, n, quarantine_path, mutual_friends_multiset, "average_multiset")
    pairs = R.count_tuple_lines(S.above_average_all(m), 1)
    sentence = R.average_sentence_line(S.average_all(m), 2)
    R.write_lines(pairs, f"{base}/pairCount.txt")
    R.write_lines(sentence, f"{base}/AvgMutualFriends.txt")
    return pairs.unionByName(sentence)
