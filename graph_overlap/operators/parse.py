"""Parsing of adjacency text lines, the quarantine of bad lines and line checks.

A line reads ``<user>TAB<friend>,<friend>,...``. The rules, in order:

1. one final carriage return is removed;
2. the line is split on TAB and trailing empty fields are dropped; a line
   without exactly two fields is ``field_count`` (blank, whitespace-only,
   one-field, three-field lines, a space instead of the TAB);
3. a second field made only of commas is ``no_friends``;
4. trailing commas are dropped and the second field is split on commas; the
   user and every friend token must be ASCII ``[+-]?[0-9]+`` within BIGINT
   (``007`` is 7, ``+8`` is 8), otherwise the line is ``bad_id``.

Every expression is safe on every line, so a later filter never meets a row
that an earlier one was meant to remove (ANSI mode would raise on it).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graph_overlap.functions.columns import id_list_text, parse_id

PARSED_COLUMNS = ["file_name", "line_no", "user_id", "friends", "n_friends"]
QUARANTINE_COLUMNS = ["file_name", "line_no", "value", "reason"]


def _fields(value: Column) -> Column:
    no_cr = F.regexp_replace(value, r"\r\z", "")
    return F.split(F.regexp_replace(no_cr, r"\t+\z", ""), "\t", -1)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``user_id``, ``friend_ids`` (ARRAY<BIGINT>) and ``reason`` to each line.

    ``reason`` is NULL for a line that parses; ``friend_ids`` keeps the listed
    order and repeats.
    """
    fields = _fields(F.col("value"))
    second = F.get(fields, 1)
    tokens = F.split(F.regexp_replace(second, r",+\z", ""), ",", -1)
    with_parts = lines.withColumn("_fields", fields).select(
        "*",
        F.size("_fields").alias("_n_fields"),
        parse_id(F.get("_fields", 0)).alias("user_id"),
        F.when(F.size("_fields") == 2, F.transform(tokens, parse_id)).alias("friend_ids"),
    )
    reason = (
        F.when(F.col("_n_fields") != 2, F.lit("field_count"))
        .when(F.get("_fields", 1).rlike(r"^,+\z"), F.lit("no_friends"))
        .when(
            F.col("user_id").isNull() | ~F.forall("friend_ids", lambda x: x.isNotNull()),
            F.lit("bad_id"),
        )
    )
    return with_parts.withColumn("reason", reason).drop("_fields", "_n_fields")


def parsed_lines(lines: DataFrame, on_invalid: str = "quarantine") -> DataFrame:
    """One row per valid line: ``file_name, line_no, user_id, friend_ids, friends, n_friends``.

    With ``on_invalid="fail"`` a line with a malformed ID stops the job
    instead of being set aside (lines with a wrong field count or no friends
    are still skipped, as the list jobs skip them). The check sits in a
    filter, where Catalyst cannot prune it away.
    """
    c = classify_lines(lines)
    if on_invalid == "fail":
        c = c.where(
            F.when(
                F.col("reason") == "bad_id",
                F.raise_error(F.concat(F.lit("malformed ID on line "), F.col("line_no").cast("string"), F.lit(" of "), F.col("file_name"))),
            ).otherwise(F.lit(True))
        )
    elif on_invalid != "quarantine":
        raise ValueError("on_invalid must be 'quarantine' or 'fail'")
    ok = c.where(F.col("reason").isNull())
    return ok.select(
        "file_name",
        "line_no",
        "user_id",
        "friend_ids",
        id_list_text("friend_ids").alias("friends"),
        F.size("friend_ids").cast("bigint").alias("n_friends"),
    )


def parse_adjacency_lines(lines: DataFrame) -> DataFrame:
    """Valid lines with the IDs exactly as listed (repeats kept, order kept)."""
    return parsed_lines(lines).select(*PARSED_COLUMNS)


def quarantine_bad_lines(lines: DataFrame) -> DataFrame:
    """Every line that yields no parsed row, unchanged, with its reason."""
    bad = classify_lines(lines).where(F.col("reason").isNotNull())
    return bad.select(*QUARANTINE_COLUMNS)


def line_quality_summary(lines: DataFrame) -> DataFrame:
    """Per file: lines by parse outcome, CRLF lines, repeated lines and friend IDs.

    A repeated line is a parsed line whose (user, friend list) already
    appeared on an earlier line anywhere in the input. Each distinct parsed
    content has one first occurrence; a file's repeated lines are its parsed
    lines minus the first occurrences it holds. That needs two aggregations
    and no window, so many copies of one line never gather in one task.
    """
    c = classify_lines(lines).withColumn(
        "friends", F.when(F.col("reason").isNull(), id_list_text("friend_ids"))
    )
    per_file = c.groupBy("file_name").agg(
        F.count("*").alias("lines"),
        F.count_if(F.col("reason").isNull()).alias("parsed"),
        F.count_if(F.col("reason") == "field_count").alias("field_count"),
        F.count_if(F.col("reason") == "no_friends").alias("no_friends"),
        F.count_if(F.col("reason") == "bad_id").alias("bad_id"),
        F.count_if(F.col("value").endswith("\r")).alias("crlf_lines"),
        F.coalesce(
            F.sum(F.when(F.col("reason").isNull(), F.size("friend_ids"))), F.lit(0)
        ).cast("bigint").alias("friend_ids"),
    )
    firsts = (
        c.where(F.col("reason").isNull())
        .groupBy("user_id", "friends")
        .agg(F.min(F.struct("file_name", "line_no")).alias("first"))
        .groupBy(F.col("first.file_name").alias("file_name"))
        .agg(F.count("*").alias("n_first"))
    )
    return per_file.join(firsts, "file_name", "left").select(
        "file_name",
        "lines",
        "parsed",
        "field_count",
        "no_friends",
        "bad_id",
        "crlf_lines",
        (F.col("parsed") - F.coalesce("n_first", F.lit(0))).alias("repeated_lines"),
        "friend_ids",
    )


def list_anomalies(parsed: DataFrame) -> DataFrame:
    """Users whose lists break the format's assumptions.

    ``n_lines`` > 1 (several lines), ``self_listed`` (lists itself) or
    ``repeated_friends`` > 0 (an ID twice within one line; counted once per
    line and ID). Users without any anomaly are absent.
    """
    members = parsed.select(
        "user_id", "file_name", "line_no", F.explode("friend_ids").alias("member")
    )
    per_line_member = members.groupBy("user_id", "file_name", "line_no", "member").agg(
        F.count("*").alias("times")
    )
    member_stats = per_line_member.groupBy("user_id").agg(
        F.count_if(F.col("times") > 1).alias("repeated_friends"),
        F.max(F.col("member") == F.col("user_id")).alias("self_listed"),
    )
    line_stats = parsed.groupBy("user_id").agg(F.count("*").alias("n_lines"))
    out = line_stats.join(member_stats, "user_id", "left").select(
        "user_id",
        "n_lines",
        F.coalesce("self_listed", F.lit(False)).alias("self_listed"),
        F.coalesce("repeated_friends", F.lit(0)).cast("bigint").alias("repeated_friends"),
    )
    return out.where(
        (F.col("n_lines") > 1) | F.col("self_listed") | (F.col("repeated_friends") > 0)
    )
