"""Ready-to-run queries over a folder of the friendship tables.

Each function takes ``(spark, folder)``, where ``folder`` holds
``friend_lines.parquet``, ``friend_arcs.parquet`` and ``friend_events.parquet``,
and returns a DataFrame with the published columns. Queries that publish a
table or text output write it under the session's shared work folder
(:func:`graph_overlap.sources.storage.work_dir`) and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graph_overlap.functions.columns import DEFAULT_PREFIXES, id_list_text
from graph_overlap.operators import adjacency as A
from graph_overlap.operators import connectivity as C
from graph_overlap.operators import events as E
from graph_overlap.operators import graph as G
from graph_overlap.operators import mutual as M
from graph_overlap.operators import parse as P
from graph_overlap.operators import sketches as K
from graph_overlap.operators import stats as S
from graph_overlap.operators.overlap import distinct_arcs, probe_costs
from graph_overlap.plans import jobs as J
from graph_overlap.sources.storage import checkpointed, fresh_path, publish_table, write_table
from graph_overlap.sources.tables import read_friend_arcs, read_friend_events, read_friend_lines

# ---------------------------------------------------------------------------
# Adjacency text: parsing and checks


def _parsed(spark: SparkSession, folder: str) -> DataFrame:
    return P.parsed_lines(read_friend_lines(spark, folder))


def parse_adjacency_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every line; write the parsed rows and the quarantine as tables."""
    lines = read_friend_lines(spark, folder)
    write_table(P.quarantine_bad_lines(lines), fresh_path(spark, "quarantine_lines"))
    return write_table(P.parse_adjacency_lines(lines), fresh_path(spark, "parsed_lines"))


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line that does not parse, unchanged, with the reason."""
    return P.quarantine_bad_lines(read_friend_lines(spark, folder))


def line_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: lines by parse outcome, CRLF lines, repeated lines and friend IDs."""
    return P.line_quality_summary(read_friend_lines(spark, folder))


def list_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Users listed on several lines, listing themselves, or listing a friend twice."""
    return P.list_anomalies(_parsed(spark, folder))


def friend_arcs_from_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One arc per listed friend, repeats kept, with the unordered pair."""
    return A.arcs_from_lines(_parsed(spark, folder))


def friend_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Per unordered pair: arcs listing it and how many users list it."""
    return A.friend_pairs(A.arcs_from_lines(_parsed(spark, folder)))


def one_sided_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Friendships listed by only one of the two users."""
    return A.one_sided_pairs(A.line_sets(_parsed(spark, folder)))


def merged_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """One adjacency row per user, written as a table."""
    return write_table(A.merged_adjacency(_parsed(spark, folder)), fresh_path(spark, "merged_adjacency"))


# ---------------------------------------------------------------------------
# Mutual friends from the adjacency text


def _mutual_set(spark: SparkSession, folder: str) -> DataFrame:
    """Mutual friends in set form, written once so statistics and filters read it."""
    return checkpointed(M.mutual_friends(A.line_sets(_parsed(spark, folder))), "mutual_set")


def _mutual_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Only the counts, written once so statistics and filters read them."""
    return checkpointed(M.mutual_counts(A.line_sets(_parsed(spark, folder))), "mutual_counts")


def mutual_friends(spark: SparkSession, folder: str) -> DataFrame:
    """Shared friends of every listed pair, one set per user over all its lines."""
    return M.as_text(_mutual_set(spark, folder))


def mutual_friends_multiset(spark: SparkSession, folder: str) -> DataFrame:
    """Bag intersection of the lists each pair receives, lines kept apart."""
    return M.as_text(M.mutual_friends_multiset(_parsed(spark, folder)))


def mutual_friends_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """An ID seen k times among the lists a pair receives, emitted k - 1 times."""
    return M.as_text(M.mutual_friends_repeats(_parsed(spark, folder)))


def pairs_with_mutuals(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs that share at least one friend."""
    return M.as_text(S.pairs_with_mutuals(_mutual_set(spark, folder)))


def max_mutual_count(spark: SparkSession, folder: str) -> DataFrame:
    """The largest mutual count over all pairs (NULL without pairs)."""
    return S.max_mutual_count(_mutual_counts(spark, folder))


def mutual_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of counts, pairs sharing someone and all pairs."""
    return S.mutual_totals(_mutual_counts(spark, folder))


def average_nonzero(spark: SparkSession, folder: str) -> DataFrame:
    """Mean count over pairs that share someone."""
    return S.average_nonzero(_mutual_counts(spark, folder))


def average_all(spark: SparkSession, folder: str) -> DataFrame:
    """Mean count over all pairs."""
    return S.average_all(_mutual_counts(spark, folder))


def above_average_nonzero(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs strictly above the mean over pairs sharing someone."""
    return S.above_average_nonzero(_mutual_counts(spark, folder))


def above_average_all(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs strictly above the mean over all pairs."""
    return S.above_average_all(_mutual_counts(spark, folder))


def top_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair tied at the highest count among pairs sharing someone."""
    sets = A.line_sets(_parsed(spark, folder))
    winners = S.top_pairs(checkpointed(M.mutual_counts(sets), "mutual_counts")).select("user_a", "user_b")
    return M.as_text(M.mutual_friends(sets, lambda pairs: pairs.join(winners, ["user_a", "user_b"], "left_semi")))


def top_pairs_with_zero(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair tied at the highest count, empty pairs competing."""
    return S.top_pairs_with_zero(_mutual_counts(spark, folder)).select("user_a", "user_b", "mutual_count")


def pairs_by_endpoint_prefix(spark: SparkSession, folder: str, prefixes=DEFAULT_PREFIXES) -> DataFrame:
    """Pairs sharing someone whose two IDs start with a prefix."""
    sets = A.line_sets(_parsed(spark, folder))
    return M.as_text(S.pairs_with_mutuals(M.mutual_friends(sets, lambda pairs: S.with_endpoint_prefix(pairs, prefixes))))


def pairs_by_mutual_prefix(spark: SparkSession, folder: str, prefixes=DEFAULT_PREFIXES) -> DataFrame:
    """Pairs with a shared friend whose ID starts with a prefix."""
    return M.as_text(S.pairs_by_mutual_prefix(_mutual_set(spark, folder), prefixes))


def pairs_in_key_order(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs sharing someone, numbered in byte order of their 'a,b' key."""
    ranked = S.pairs_in_key_order(_mutual_set(spark, folder))
    return ranked.select(
        "position", "user_a", "user_b", id_list_text("mutual_ids").alias("mutual_friends"), "mutual_count"
    )


def mutual_friends_of_pair(spark: SparkSession, folder: str, a: int = 8, b: int = 15) -> DataFrame:
    """Shared friends of two given users, whether or not they are friends."""
    sets = A.line_sets(_parsed(spark, folder)).where(F.col("user_id").isin(a, b))
    shared = (
        sets.groupBy("friend_id")
        .agg(F.count("*").alias("k"))
        .where(F.col("k") == 2)
        .agg(F.array_sort(F.collect_list("friend_id")).alias("ids"))
    )
    links = sets.agg(
        (
            (F.count_if((F.col("user_id") == a) & (F.col("friend_id") == b)) > 0)
            & (F.count_if((F.col("user_id") == b) & (F.col("friend_id") == a)) > 0)
        ).alias("are_friends")
    )
    return shared.crossJoin(links).select(
        F.lit(min(a, b)).cast("bigint").alias("user_a"),
        F.lit(max(a, b)).cast("bigint").alias("user_b"),
        "are_friends",
        id_list_text("ids").alias("mutual_friends"),
        F.size("ids").cast("bigint").alias("mutual_count"),
    )


# ---------------------------------------------------------------------------
# The six jobs, reading friend_lines and writing under the work folder


def list_job_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """The list job in repeats form, written as key-ordered text."""
    return J.list_job_repeats(read_friend_lines(spark, folder), fresh_path(spark, "list_job_repeats"))


def list_job_multiset(spark: SparkSession, folder: str, n: int | None = None) -> DataFrame:
    """The list job in multiset form (optional first n lines), written as text."""
    return J.list_job_multiset(read_friend_lines(spark, folder), fresh_path(spark, "list_job_multiset"), n)


def highlights_job_endpoint(spark: SparkSession, folder: str) -> DataFrame:
    """Top pairs with zeros competing and endpoint-prefix pairs, as one report."""
    return J.highlights_job_endpoint(read_friend_lines(spark, folder), fresh_path(spark, "highlights_job_endpoint")
    )


def highlights_job_mutual(spark: SparkSession, folder: str, n: int | None = None) -> DataFrame:
    """Top pairs and mutual-prefix pairs, as side folders and one report."""
    return J.highlights_job_mutual(read_friend_lines(spark, folder), fresh_path(spark, "highlights_job_mutual"), n
    )


def average_job_nonzero(spark: SparkSession, folder: str) -> DataFrame:
    """The mean over pairs sharing someone and the pairs above it, as one report."""
    return J.average_job_nonzero(read_friend_lines(spark, folder), fresh_path(spark, "average_job_nonzero"))


def average_job_all(spark: SparkSession, folder: str, n: int | None = None) -> DataFrame:
    """The mean over all pairs, the pairs above it and a sentence with the mean."""
    return J.average_job_all(read_friend_lines(spark, folder), fresh_path(spark, "average_job_all"), n)


# ---------------------------------------------------------------------------
# The edge-table export: adjacency, degrees and graph measures


def _arcs(spark: SparkSession, folder: str) -> DataFrame:
    return read_friend_arcs(spark, folder)


def _edges(spark: SparkSession, folder: str) -> DataFrame:
    return G.mutual_graph(_arcs(spark, folder))


def adjacency_from_arcs(spark: SparkSession, folder: str) -> DataFrame:
    """Clean adjacency lists from the edge table, written as a table."""
    return write_table(A.adjacency_from_arcs(_arcs(spark, folder)), fresh_path(spark, "adjacency_from_arcs"))


def export_adjacency_text(spark: SparkSession, folder: str) -> DataFrame:
    """The edge table as adjacency text lines, written as plain text files."""
    text = write_table(A.adjacency_text(A.adjacency_from_arcs(_arcs(spark, folder))), fresh_path(spark, "adjacency_rows"))
    A.write_adjacency_text(text, fresh_path(spark, "adjacency_text"))
    return text


def mutual_friends_from_arcs(spark: SparkSession, folder: str) -> DataFrame:
    """Mutual friends of every listed pair of the edge table, as a table that replaces an earlier run's."""
    return publish_table(M.as_text(M.mutual_friends(distinct_arcs(_arcs(spark, folder)))), "mutual_friends_from_arcs")


def mutual_count_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How many pairs of the edge table have each mutual count."""
    return S.mutual_count_histogram(M.mutual_counts(distinct_arcs(_arcs(spark, folder))))


def arcs_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row of defect counts of the edge table."""
    return G.arcs_quality_summary(_arcs(spark, folder))


def degree_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Out, in and reciprocated degree of every ID in the edge table."""
    return G.degree_per_user(_arcs(spark, folder))


def degree_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """How many users have each reciprocated degree."""
    return G.degree_distribution(G.degree_per_user(_arcs(spark, folder)))


def top_degree_users(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The k users with most reciprocated friends, ties by ID."""
    return G.top_degree_users(G.degree_per_user(_arcs(spark, folder)), k)


def triangle_count_global(spark: SparkSession, folder: str) -> DataFrame:
    """Number of triangles in the reciprocated graph."""
    return G.triangle_count(_edges(spark, folder))


def friend_triangles(spark: SparkSession, folder: str) -> DataFrame:
    """Every triangle of the reciprocated graph once."""
    return G.triangles(_edges(spark, folder))


def triangles_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Degree and triangle count of every user with a friend."""
    return G.triangles_per_user(_edges(spark, folder))


def clustering_coefficient(spark: SparkSession, folder: str) -> DataFrame:
    """Local clustering coefficient of every user with two or more friends."""
    return G.clustering_coefficient(_edges(spark, folder))


def jaccard_per_edge(spark: SparkSession, folder: str) -> DataFrame:
    """Common friends and Jaccard similarity of every reciprocated friendship."""
    return G.jaccard_per_edge(_edges(spark, folder))


def adamic_adar_per_edge(spark: SparkSession, folder: str) -> DataFrame:
    """Adamic-Adar score of every reciprocated friendship."""
    return G.adamic_adar_per_edge(_edges(spark, folder))


def snapshot_diff_lines_vs_arcs(spark: SparkSession, folder: str) -> DataFrame:
    """Friendships found in only one of the text and edge-table exports."""
    line_arcs = A.arcs_from_lines(_parsed(spark, folder)).select("user_id", "friend_id")
    return G.snapshot_diff(line_arcs, _arcs(spark, folder))


def approx_triangle_count(spark: SparkSession, folder: str) -> DataFrame:
    """Triangle count as a DOUBLE, without enumerating hub neighbourhoods."""
    return K.approx_triangle_count(_edges(spark, folder))


def approx_degree_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Reciprocated degree at the 0.5, 0.9, 0.99 and 0.999 quantiles."""
    return K.degree_quantiles(G.degree_per_user(_arcs(spark, folder)))


def minhash_similar_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Friendships with very similar neighbourhoods, by a MinHash estimate."""
    return K.minhash_similar_pairs(_edges(spark, folder))


# ---------------------------------------------------------------------------
# Friendship events


def _deduped(spark: SparkSession, folder: str) -> DataFrame:
    return E.dedupe_events(read_friend_events(spark, folder))


def dedupe_events(spark: SparkSession, folder: str) -> DataFrame:
    """One row per event ID, written as a table."""
    return write_table(_deduped(spark, folder), fresh_path(spark, "dedupe_events"))


def quarantine_bad_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events that cannot change a friendship, written to a quarantine table."""
    return write_table(E.quarantine_bad_events(_deduped(spark, folder)), fresh_path(spark, "quarantine_events"))


def apply_events_to_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The friendship table after the month's events; invalid events go to quarantine."""
    events = read_friend_events(spark, folder)
    write_table(E.quarantine_bad_events(E.dedupe_events(events)), fresh_path(spark, "quarantine_events"))
    merged = E.apply_events(_arcs(spark, folder), events)
    return write_table(merged, fresh_path(spark, "friendships"))


def friendships_as_of(spark: SparkSession, folder: str, t: str = "2026-03-15 00:00:00+00:00") -> DataFrame:
    """The friendship table at moment t (valid events up to t applied)."""
    return E.apply_events(_arcs(spark, folder), read_friend_events(spark, folder), until=t).select("user_a", "user_b")


def hourly_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid adds and removes per UTC hour of event time, each event once."""
    return E.hourly_event_counts(_deduped(spark, folder))


def late_event_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day and client: events, late and early ones, largest lateness."""
    return E.late_event_report(_deduped(spark, folder))


def pair_event_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per pair with valid events: adds, removes, first and last time, final action."""
    return E.pair_event_history(_deduped(spark, folder))


def daily_event_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day: actors, pairs touched, adds and removes."""
    return E.daily_event_activity(_deduped(spark, folder))


def mutual_friends_after_events(spark: SparkSession, folder: str) -> DataFrame:
    """Mutual counts of every friendship after the events, written as a table."""
    merged = E.apply_events(_arcs(spark, folder), read_friend_events(spark, folder))
    return write_table(E.mutual_counts(merged), fresh_path(spark, "mutual_after_events"))


def mutual_count_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Friendships whose mutual count differs between the snapshot and after the events."""
    arcs = _arcs(spark, folder)
    before = E.mutual_counts(G.mutual_graph(arcs))
    after = E.mutual_counts(E.apply_events(arcs, read_friend_events(spark, folder)))
    return E.mutual_count_changes(before, after)


def approx_distinct_users(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct users per UTC day of events and overall."""
    return K.approx_distinct_users(read_friend_events(spark, folder))


def approx_heavy_event_users(spark: SparkSession, folder: str) -> DataFrame:
    """Users behind a large share of delivered events, with their share."""
    return K.heavy_event_users(read_friend_events(spark, folder))


def probe_cost_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Per user of the edge table, the probe work its pairs cause in the mutual-friend job."""
    return probe_costs(distinct_arcs(_arcs(spark, folder)))


def bridge_friendships(spark: SparkSession, folder: str) -> DataFrame:
    """Friendships after the events that alone join two parts of the network, and the size of both."""
    return C.bridges(E.apply_events(_arcs(spark, folder), read_friend_events(spark, folder)))


def add_circles(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of users who reach each other along who added whom."""
    added = E.valid_events(_deduped(spark, folder)).where("act = 'add'")
    return C.circles(added.select("user_id", "friend_id"))
