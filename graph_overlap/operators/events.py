"""Friendship events: deduplication, validation, merging into the snapshot.

Events arrive at least once and out of order. One event ID is one event; the
copy delivered first is kept. A *valid* event has a friend, two different
users and an action that, trimmed and lower-cased, is ``add`` or ``remove``.
The pair of an event is (min, max) of its users, whoever acted. For each
pair the valid event last by (event_time, event_id) decides its state;
arrival order and repeats do not matter.

Every per-event step groups by event ID or by pair, never by user, so the
celebrity accounts that act in a tenth of all events do not make hot groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graph_overlap.functions.columns import normalised_action, utc_day, utc_hour, whole_seconds_between
from graph_overlap.operators.graph import EDGE, common_counts, mutual_graph

EVENT_COLUMNS = ["event_id", "user_id", "friend_id", "action", "event_time", "first_ingest_time", "client", "copies"]


def dedupe_events(events: DataFrame) -> DataFrame:
    """One row per event ID: fields of the earliest delivered copy, its time and the copy count."""
    first = F.min(F.struct("ingest_time", "user_id", "friend_id", "action", "event_time", "client"))
    return events.groupBy("event_id").agg(first.alias("f"), F.count("*").alias("copies")).select(
        "event_id",
        "f.user_id",
        "f.friend_id",
        "f.action",
        "f.event_time",
        F.col("f.ingest_time").alias("first_ingest_time"),
        "f.client",
        "copies",
    )


def rejection_reason() -> F.Column:
    """Why an event cannot change a friendship, checked in order; NULL when valid."""
    act = normalised_action("action")
    return (
        F.when(F.col("friend_id").isNull(), F.lit("null_friend"))
        .when(F.col("user_id") == F.col("friend_id"), F.lit("self"))
        .when(act.isNull() | ~act.isin("add", "remove"), F.lit("bad_action"))
    )


def quarantine_bad_events(deduped: DataFrame) -> DataFrame:
    """Distinct events that cannot change a friendship, with ``reason``."""
    return (
        deduped.withColumn("reason", rejection_reason())
        .where(F.col("reason").isNotNull())
        .select("event_id", "user_id", "friend_id", "action", "reason")
    )


def valid_events(deduped: DataFrame) -> DataFrame:
    """Valid distinct events with ``user_a, user_b`` and the normalised ``act``."""
    return deduped.where(rejection_reason().isNull()).select(
        "*",
        F.least("user_id", "friend_id").alias("user_a"),
        F.greatest("user_id", "friend_id").alias("user_b"),
        normalised_action("action").alias("act"),
    )


def last_events(valid: DataFrame) -> DataFrame:
    """Per pair, the deciding event: ``user_a, user_b, last_event_id, last_act, last_time``."""
    last = F.max(F.struct("event_time", "event_id", "act"))
    return valid.groupBy(*EDGE).agg(last.alias("l")).select(
        *EDGE,
        F.col("l.event_id").alias("last_event_id"),
        F.col("l.act").alias("last_act"),
        F.col("l.event_time").alias("last_time"),
    )


def merge_friendships(start: DataFrame, decided: DataFrame) -> DataFrame:
    """Upsert and delete: the starting pairs updated by each pair's deciding event.

    ``start`` holds ``user_a, user_b`` (and optionally ``last_event_id``);
    ``decided`` comes from :func:`last_events`. Pairs whose deciding event is
    a remove are deleted, adds are inserted or updated, the rest are kept.
    """
    if "last_event_id" not in start.columns:
        start = start.withColumn("last_event_id", F.lit(None).cast("bigint"))
    s = start.select(*EDGE, F.col("last_event_id").alias("kept_id"), F.lit(True).alias("was"))
    merged = s.join(decided, EDGE, "full_outer")
    return merged.where(
        (F.col("last_act") == "add") | (F.col("last_act").isNull() & F.col("was"))
    ).select(*EDGE, F.coalesce("last_event_id", "kept_id").alias("last_event_id"))


def apply_events(arcs: DataFrame, events: DataFrame, until=None) -> DataFrame:
    """Friendships after merging valid events (only those with event_time <= ``until`` if given)."""
    valid = valid_events(dedupe_events(events))
    if until is not None:
        valid = valid.where(F.col("event_time") <= F.lit(until).cast("timestamp"))
    return merge_friendships(mutual_graph(arcs), last_events(valid))


def hourly_event_counts(deduped: DataFrame) -> DataFrame:
    """``hour, action, events`` for valid events, by the UTC hour of event_time."""
    v = valid_events(deduped)
    return v.groupBy(utc_hour("event_time").alias("hour"), F.col("act").alias("action")).agg(
        F.count("*").alias("events")
    )


def late_event_report(deduped: DataFrame, late_after_s: int = 3600) -> DataFrame:
    """Per UTC day of event_time and client: events, late and early ones, largest lateness."""
    lateness = whole_seconds_between("first_ingest_time", "event_time")
    d = deduped.select(utc_day("event_time").alias("day"), "client", lateness.alias("lateness"))
    return d.groupBy("day", "client").agg(
        F.count("*").alias("events"),
        F.count_if(F.col("lateness") > late_after_s).alias("late_events"),
        F.count_if(F.col("lateness") < 0).alias("early_events"),
        F.max("lateness").alias("max_lateness_s"),
    )


def pair_event_history(deduped: DataFrame) -> DataFrame:
    """Per pair with valid events: adds, removes, first and last time, final action."""
    v = valid_events(deduped)
    return v.groupBy(*EDGE).agg(
        F.count_if(F.col("act") == "add").alias("adds"),
        F.count_if(F.col("act") == "remove").alias("removes"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
        F.max(F.struct("event_time", "event_id", "act")).getField("act").alias("final_action"),
    )


def daily_event_activity(deduped: DataFrame) -> DataFrame:
    """Per UTC day: distinct actors, distinct pairs touched, adds and removes (valid events)."""
    v = valid_events(deduped).withColumn("day", utc_day("event_time"))
    return v.groupBy("day").agg(
        F.countDistinct("user_id").alias("active_users"),
        F.countDistinct("user_a", "user_b").alias("pairs_touched"),
        F.count_if(F.col("act") == "add").alias("adds"),
        F.count_if(F.col("act") == "remove").alias("removes"),
    )


def mutual_counts(friendships: DataFrame) -> DataFrame:
    """``user_a, user_b, mutual_count`` for every friendship of an undirected table."""
    return common_counts(friendships.select(*EDGE))


def mutual_count_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Pairs whose common-neighbour count differs between two friendship tables.

    ``before`` and ``after`` hold ``user_a, user_b, mutual_count``; a pair
    missing on one side has a NULL count there.
    """
    b = before.select(*EDGE, F.col("mutual_count").alias("count_before"))
    a = after.select(*EDGE, F.col("mutual_count").alias("count_after"))
    return b.join(a, EDGE, "full_outer").where(~F.col("count_before").eqNullSafe(F.col("count_after")))
