"""Reference SQL for the queries whose result SQL can state exactly.

Written for DuckDB over the tables registered as views under their names
(``friend_lines``, ``friend_arcs``, ``friend_events``). Each statement is
independent of the Spark plan it checks: mutual friends are joins over arcs,
not list intersections, and positions come from window functions.
"""

# Parsing rules for adjacency lines, shared by the statements below.
_PARSED_LINES_CTE = r"""
classified AS (
  SELECT file_name, line_no, value,
         string_split(regexp_replace(regexp_replace(value, '\r$', ''), '\t+$', ''), chr(9)) AS f
  FROM friend_lines
), typed AS (
  SELECT *,
         CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS user_id,
         CASE WHEN len(f) = 2 THEN list_transform(
             string_split(regexp_replace(f[2], ',+$', ''), ','),
             lambda t: CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS BIGINT) END)
         END AS ids
  FROM classified
), reasons AS (
  SELECT *,
         CASE WHEN len(f) <> 2 THEN 'field_count'
              WHEN regexp_full_match(f[2], ',+') THEN 'no_friends'
              WHEN user_id IS NULL OR len(list_filter(ids, lambda x: x IS NULL)) > 0 THEN 'bad_id'
         END AS reason
  FROM typed
), parsed AS (
  SELECT file_name, line_no, user_id, ids FROM reasons WHERE reason IS NULL
)"""

PARSED_LINES_SQL = f"""
WITH {_PARSED_LINES_CTE}
SELECT file_name, line_no, user_id,
       array_to_string(list_transform(ids, lambda x: CAST(x AS VARCHAR)), ',') AS friends,
       CAST(len(ids) AS BIGINT) AS n_friends
FROM parsed
"""

QUARANTINED_LINES_SQL = f"""
WITH {_PARSED_LINES_CTE}
SELECT file_name, line_no, value, reason FROM reasons WHERE reason IS NOT NULL
"""

# Mutual friends in set form: one set per user over all its lines.
_MUTUAL_SET_CTE = f"""{_PARSED_LINES_CTE}, arcs AS (
  SELECT DISTINCT user_id, friend_id FROM (SELECT user_id, unnest(ids) AS friend_id FROM parsed)
), pairs AS (
  SELECT least(user_id, friend_id) AS user_a, greatest(user_id, friend_id) AS user_b, count(*) AS sides
  FROM arcs GROUP BY 1, 2
), hits AS (
  SELECT p.user_a, p.user_b, x.friend_id AS m
  FROM pairs p
  JOIN arcs x ON x.user_id = p.user_a
  JOIN arcs y ON y.user_id = p.user_b AND y.friend_id = x.friend_id
  WHERE p.sides = 2 AND p.user_a <> p.user_b
), mutual AS (
  SELECT user_a, user_b,
         coalesce(string_agg(CAST(m AS VARCHAR), ',' ORDER BY m), '') AS mutual_friends,
         CAST(count(m) AS BIGINT) AS mutual_count
  FROM pairs LEFT JOIN hits USING (user_a, user_b)
  GROUP BY 1, 2
)"""

MUTUAL_FRIENDS_SQL = f"WITH {_MUTUAL_SET_CTE} SELECT * FROM mutual"

PAIRS_WITH_MUTUALS_SQL = f"WITH {_MUTUAL_SET_CTE} SELECT * FROM mutual WHERE mutual_count > 0"

MAX_MUTUAL_COUNT_SQL = f"WITH {_MUTUAL_SET_CTE} SELECT CAST(max(mutual_count) AS BIGINT) AS max_count FROM mutual"

MUTUAL_TOTALS_SQL = f"""WITH {_MUTUAL_SET_CTE}
SELECT CAST(coalesce(sum(mutual_count), 0) AS BIGINT) AS total_mutual,
       CAST(count(*) FILTER (WHERE mutual_count > 0) AS BIGINT) AS nonempty_pairs,
       CAST(count(*) AS BIGINT) AS all_pairs
FROM mutual"""

AVERAGE_NONZERO_SQL = f"""WITH {_MUTUAL_SET_CTE}
SELECT CAST(sum(mutual_count) AS DOUBLE) / nullif(count(*) FILTER (WHERE mutual_count > 0), 0) AS avg_mutual
FROM mutual"""

AVERAGE_ALL_SQL = f"""WITH {_MUTUAL_SET_CTE}
SELECT CAST(sum(mutual_count) AS DOUBLE) / nullif(count(*), 0) AS avg_mutual FROM mutual"""

ABOVE_AVERAGE_NONZERO_SQL = f"""WITH {_MUTUAL_SET_CTE}
SELECT user_a, user_b, mutual_count FROM mutual
WHERE mutual_count > (SELECT CAST(sum(mutual_count) AS DOUBLE) / nullif(count(*) FILTER (WHERE mutual_count > 0), 0) FROM mutual)"""

ABOVE_AVERAGE_ALL_SQL = f"""WITH {_MUTUAL_SET_CTE}
SELECT user_a, user_b, mutual_count FROM mutual
WHERE mutual_count > (SELECT CAST(sum(mutual_count) AS DOUBLE) / nullif(count(*), 0) FROM mutual)"""

TOP_PAIRS_SQL = f"""WITH {_MUTUAL_SET_CTE}
SELECT * FROM mutual WHERE mutual_count > 0
  AND mutual_count = (SELECT max(mutual_count) FROM mutual WHERE mutual_count > 0)"""

TOP_PAIRS_WITH_ZERO_SQL = f"""WITH {_MUTUAL_SET_CTE}
SELECT user_a, user_b, mutual_count FROM mutual
WHERE mutual_count = (SELECT max(mutual_count) FROM mutual)"""

PAIRS_BY_ENDPOINT_PREFIX_SQL = f"""WITH {_MUTUAL_SET_CTE}
SELECT * FROM mutual WHERE mutual_count > 0
  AND (CAST(user_a AS VARCHAR) LIKE '1%' OR CAST(user_a AS VARCHAR) LIKE '5%')
  AND (CAST(user_b AS VARCHAR) LIKE '1%' OR CAST(user_b AS VARCHAR) LIKE '5%')"""

PAIRS_BY_MUTUAL_PREFIX_SQL = f"""WITH {_MUTUAL_SET_CTE}
SELECT * FROM mutual WHERE mutual_count > 0
  AND len(list_filter(string_split(mutual_friends, ','), lambda x: x LIKE '1%' OR x LIKE '5%')) > 0"""

PAIRS_IN_KEY_ORDER_SQL = f"""WITH {_MUTUAL_SET_CTE}
SELECT CAST(row_number() OVER (ORDER BY CAST(CAST(user_a AS VARCHAR) || ',' || CAST(user_b AS VARCHAR) AS BLOB)) AS BIGINT)
         AS position, user_a, user_b, mutual_friends, mutual_count
FROM mutual WHERE mutual_count > 0"""

FRIEND_PAIRS_SQL = f"""WITH {_PARSED_LINES_CTE}, arcs AS (SELECT user_id, unnest(ids) AS friend_id FROM parsed)
SELECT least(user_id, friend_id) AS user_a, greatest(user_id, friend_id) AS user_b,
       CAST(count(*) AS BIGINT) AS n_lists, CAST(count(DISTINCT user_id) AS BIGINT) AS n_sides
FROM arcs GROUP BY 1, 2"""

ONE_SIDED_PAIRS_SQL = f"""WITH {_PARSED_LINES_CTE}, arcs AS (
  SELECT DISTINCT user_id, friend_id FROM (SELECT user_id, unnest(ids) AS friend_id FROM parsed)
)
SELECT x.user_id AS user_a, x.friend_id AS user_b, x.user_id AS listed_by FROM arcs x
WHERE x.user_id < x.friend_id AND NOT EXISTS (SELECT 1 FROM arcs y WHERE y.user_id = x.friend_id AND y.friend_id = x.user_id)
UNION ALL
SELECT x.friend_id, x.user_id, x.user_id FROM arcs x
WHERE x.user_id > x.friend_id AND NOT EXISTS (SELECT 1 FROM arcs y WHERE y.user_id = x.friend_id AND y.friend_id = x.user_id)"""

MERGED_ADJACENCY_SQL = f"""WITH {_PARSED_LINES_CTE}, members AS (
  SELECT DISTINCT user_id, friend_id FROM (SELECT user_id, unnest(ids) AS friend_id FROM parsed)
), lists AS (
  SELECT user_id, string_agg(CAST(friend_id AS VARCHAR), ',' ORDER BY friend_id) AS friends,
         CAST(count(*) AS BIGINT) AS degree
  FROM members GROUP BY 1
)
SELECT l.user_id, l.friends, l.degree, CAST(n.n_lines AS BIGINT) AS n_lines
FROM lists l JOIN (SELECT user_id, count(*) AS n_lines FROM parsed GROUP BY 1) n USING (user_id)"""

FRIEND_ARCS_FROM_LINES_SQL = f"""WITH {_PARSED_LINES_CTE}, arcs AS (SELECT user_id, unnest(ids) AS friend_id FROM parsed)
SELECT user_id, friend_id, least(user_id, friend_id) AS user_a, greatest(user_id, friend_id) AS user_b FROM arcs"""

FIRST_LINES_ADJACENCY_SQL = f"""WITH first_n AS (
  SELECT * FROM friend_lines ORDER BY CAST(file_name AS BLOB), line_no LIMIT 1000
), {_PARSED_LINES_CTE.replace('FROM friend_lines', 'FROM first_n')}
SELECT file_name, line_no, user_id,
       array_to_string(list_transform(ids, lambda x: CAST(x AS VARCHAR)), ',') AS friends,
       CAST(len(ids) AS BIGINT) AS n_friends
FROM parsed"""

# ---------------------------------------------------------------------------
# The edge-table export

_MUTUAL_GRAPH_CTE = """
arcs AS (
  SELECT DISTINCT user_id, friend_id FROM friend_arcs
  WHERE friend_id IS NOT NULL AND user_id <> friend_id
), edges AS (
  SELECT x.user_id AS user_a, x.friend_id AS user_b FROM arcs x
  JOIN arcs y ON y.user_id = x.friend_id AND y.friend_id = x.user_id
  WHERE x.user_id < x.friend_id
), nbr AS (
  SELECT user_a AS u, user_b AS v FROM edges UNION ALL SELECT user_b, user_a FROM edges
), deg AS (
  SELECT u, CAST(count(*) AS BIGINT) AS d FROM nbr GROUP BY u
), hits AS (
  SELECT e.user_a, e.user_b, x.v AS w FROM edges e
  JOIN nbr x ON x.u = e.user_a
  JOIN nbr y ON y.u = e.user_b AND y.v = x.v
)"""

ADJACENCY_FROM_ARCS_SQL = """
SELECT user_id, string_agg(CAST(friend_id AS VARCHAR), ',' ORDER BY friend_id) AS friends,
       CAST(count(*) AS BIGINT) AS degree
FROM (SELECT DISTINCT user_id, friend_id FROM friend_arcs WHERE friend_id IS NOT NULL)
GROUP BY user_id"""

EXPORT_ADJACENCY_TEXT_SQL = f"""
SELECT user_id, CAST(user_id AS VARCHAR) || chr(9) || friends AS value FROM ({ADJACENCY_FROM_ARCS_SQL})"""

MUTUAL_FRIENDS_FROM_ARCS_SQL = """
WITH arcs AS (
  SELECT DISTINCT user_id, friend_id FROM friend_arcs WHERE friend_id IS NOT NULL
), pairs AS (
  SELECT least(user_id, friend_id) AS user_a, greatest(user_id, friend_id) AS user_b, count(*) AS sides
  FROM arcs GROUP BY 1, 2
), hits AS (
  SELECT p.user_a, p.user_b, x.friend_id AS m FROM pairs p
  JOIN arcs x ON x.user_id = p.user_a
  JOIN arcs y ON y.user_id = p.user_b AND y.friend_id = x.friend_id
  WHERE p.sides = 2 AND p.user_a <> p.user_b
)
SELECT user_a, user_b, coalesce(string_agg(CAST(m AS VARCHAR), ',' ORDER BY m), '') AS mutual_friends,
       CAST(count(m) AS BIGINT) AS mutual_count
FROM pairs LEFT JOIN hits USING (user_a, user_b) GROUP BY 1, 2"""

MUTUAL_COUNT_HISTOGRAM_SQL = f"""
SELECT mutual_count, CAST(count(*) AS BIGINT) AS pairs FROM ({MUTUAL_FRIENDS_FROM_ARCS_SQL}) GROUP BY 1"""

ARCS_QUALITY_SUMMARY_SQL = """
WITH proper AS (
  SELECT DISTINCT user_id, friend_id FROM friend_arcs WHERE friend_id IS NOT NULL AND user_id <> friend_id
), pairs AS (
  SELECT least(user_id, friend_id) a, greatest(user_id, friend_id) b, count(*) sides FROM proper GROUP BY 1, 2
)
SELECT CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE friend_id IS NULL) AS BIGINT) AS null_friend,
       CAST(count(*) FILTER (WHERE user_id = friend_id) AS BIGINT) AS self_loops,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT user_id, friend_id, created_at FROM friend_arcs)) AS BIGINT) AS repeated_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM proper) AS arcs,
       (SELECT CAST(count(*) AS BIGINT) FROM pairs) AS friendships,
       (SELECT CAST(count(*) FILTER (WHERE sides = 1) AS BIGINT) FROM pairs) AS one_sided,
       CAST(count(*) FILTER (WHERE created_at IS NULL) AS BIGINT) AS null_created
FROM friend_arcs"""

DEGREE_PER_USER_SQL = f"""
WITH {_MUTUAL_GRAPH_CTE}, nodes AS (
  SELECT user_id FROM friend_arcs UNION SELECT friend_id FROM friend_arcs WHERE friend_id IS NOT NULL
)
SELECT n.user_id,
       CAST(coalesce((SELECT count(*) FROM arcs a WHERE a.user_id = n.user_id), 0) AS BIGINT) AS out_degree,
       CAST(coalesce((SELECT count(*) FROM arcs a WHERE a.friend_id = n.user_id), 0) AS BIGINT) AS in_degree,
       CAST(coalesce((SELECT d FROM deg WHERE deg.u = n.user_id), 0) AS BIGINT) AS mutual_degree
FROM nodes n"""

DEGREE_DISTRIBUTION_SQL = f"""
SELECT mutual_degree, CAST(count(*) AS BIGINT) AS users FROM ({DEGREE_PER_USER_SQL}) GROUP BY 1"""

TOP_DEGREE_USERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY mutual_degree DESC, user_id) AS INTEGER) AS rank, user_id, mutual_degree
FROM ({DEGREE_PER_USER_SQL}) ORDER BY mutual_degree DESC, user_id LIMIT 100"""

FRIEND_TRIANGLES_SQL = f"""
WITH {_MUTUAL_GRAPH_CTE}
SELECT user_a, user_b, w AS user_c FROM hits WHERE w > user_b"""

TRIANGLE_COUNT_GLOBAL_SQL = f"""
WITH {_MUTUAL_GRAPH_CTE}
SELECT CAST(count(*) AS BIGINT) AS triangles FROM hits WHERE w > user_b"""

TRIANGLES_PER_USER_SQL = f"""
WITH {_MUTUAL_GRAPH_CTE}, tri AS (SELECT user_a, user_b, w AS user_c FROM hits WHERE w > user_b),
corners AS (SELECT user_a AS u FROM tri UNION ALL SELECT user_b FROM tri UNION ALL SELECT user_c FROM tri)
SELECT deg.u AS user_id, deg.d AS degree,
       CAST(coalesce((SELECT count(*) FROM corners c WHERE c.u = deg.u), 0) AS BIGINT) AS triangles
FROM deg"""

CLUSTERING_COEFFICIENT_SQL = f"""
SELECT user_id, degree, 2.0 * triangles / (degree * (degree - 1)) AS coefficient
FROM ({TRIANGLES_PER_USER_SQL}) WHERE degree >= 2"""

JACCARD_PER_EDGE_SQL = f"""
WITH {_MUTUAL_GRAPH_CTE}, c AS (SELECT user_a, user_b, count(*) AS n FROM hits GROUP BY 1, 2)
SELECT e.user_a, e.user_b, CAST(coalesce(c.n, 0) AS BIGINT) AS common,
       coalesce(c.n, 0) / (da.d + db.d - coalesce(c.n, 0)) AS jaccard
FROM edges e LEFT JOIN c USING (user_a, user_b)
JOIN deg da ON da.u = e.user_a JOIN deg db ON db.u = e.user_b"""

ADAMIC_ADAR_PER_EDGE_SQL = f"""
WITH {_MUTUAL_GRAPH_CTE}, s AS (
  SELECT h.user_a, h.user_b, sum(1.0 / ln(deg.d)) AS score FROM hits h JOIN deg ON deg.u = h.w GROUP BY 1, 2
)
SELECT e.user_a, e.user_b, coalesce(s.score, 0.0) AS score FROM edges e LEFT JOIN s USING (user_a, user_b)"""

SNAPSHOT_DIFF_LINES_VS_ARCS_SQL = f"""
WITH {_PARSED_LINES_CTE}, l AS (
  SELECT DISTINCT least(user_id, f) AS user_a, greatest(user_id, f) AS user_b
  FROM (SELECT user_id, unnest(ids) AS f FROM parsed) WHERE user_id <> f
), a AS (
  SELECT DISTINCT least(user_id, friend_id) AS user_a, greatest(user_id, friend_id) AS user_b
  FROM friend_arcs WHERE friend_id IS NOT NULL AND user_id <> friend_id
)
SELECT user_a, user_b, 'lines' AS source FROM (SELECT * FROM l EXCEPT SELECT * FROM a)
UNION ALL
SELECT user_a, user_b, 'arcs' AS source FROM (SELECT * FROM a EXCEPT SELECT * FROM l)"""

# ---------------------------------------------------------------------------
# Friendship events

DEDUPE_EVENTS_SQL = """
SELECT event_id, arg_min_null(user_id, ingest_time) AS user_id, arg_min_null(friend_id, ingest_time) AS friend_id,
       arg_min_null(action, ingest_time) AS action, arg_min_null(event_time, ingest_time) AS event_time,
       min(ingest_time) AS first_ingest_time, arg_min_null(client, ingest_time) AS client,
       CAST(count(*) AS BIGINT) AS copies
FROM friend_events GROUP BY event_id"""

_VALID_EVENTS_CTE = f"""
dedup AS ({DEDUPE_EVENTS_SQL}),
classified AS (
  SELECT *, lower(regexp_replace(action, '^\\s+|\\s+$', '', 'g')) AS act,
         CASE WHEN friend_id IS NULL THEN 'null_friend'
              WHEN user_id = friend_id THEN 'self'
              WHEN action IS NULL OR lower(regexp_replace(action, '^\\s+|\\s+$', '', 'g')) NOT IN ('add', 'remove') THEN 'bad_action'
         END AS reason
  FROM dedup
), valid AS (
  SELECT *, least(user_id, friend_id) AS user_a, greatest(user_id, friend_id) AS user_b
  FROM classified WHERE reason IS NULL
)"""

QUARANTINE_BAD_EVENTS_SQL = f"""
WITH {_VALID_EVENTS_CTE}
SELECT event_id, user_id, friend_id, action, reason FROM classified WHERE reason IS NOT NULL"""

HOURLY_EVENT_COUNTS_SQL = f"""
WITH {_VALID_EVENTS_CTE}
SELECT date_trunc('hour', event_time) AS hour, act AS action, CAST(count(*) AS BIGINT) AS events
FROM valid GROUP BY 1, 2"""

PAIR_EVENT_HISTORY_SQL = f"""
WITH {_VALID_EVENTS_CTE}
SELECT user_a, user_b,
       CAST(count(*) FILTER (WHERE act = 'add') AS BIGINT) AS adds,
       CAST(count(*) FILTER (WHERE act = 'remove') AS BIGINT) AS removes,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time,
       arg_max(act, (event_time, event_id)) AS final_action
FROM valid GROUP BY 1, 2"""

DAILY_EVENT_ACTIVITY_SQL = f"""
WITH {_VALID_EVENTS_CTE}
SELECT CAST(event_time AS DATE) AS day, CAST(count(DISTINCT user_id) AS BIGINT) AS active_users,
       CAST(count(DISTINCT (user_a, user_b)) AS BIGINT) AS pairs_touched,
       CAST(count(*) FILTER (WHERE act = 'add') AS BIGINT) AS adds,
       CAST(count(*) FILTER (WHERE act = 'remove') AS BIGINT) AS removes
FROM valid GROUP BY 1"""

LATE_EVENT_REPORT_SQL = f"""
WITH d AS ({DEDUPE_EVENTS_SQL}), l AS (
  SELECT CAST(event_time AS DATE) AS day, client,
         CAST(floor((epoch_us(first_ingest_time) - epoch_us(event_time)) / 1000000.0) AS BIGINT) AS lateness
  FROM d
)
SELECT day, client, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE lateness > 3600) AS BIGINT) AS late_events,
       CAST(count(*) FILTER (WHERE lateness < 0) AS BIGINT) AS early_events,
       max(lateness) AS max_lateness_s
FROM l GROUP BY 1, 2"""

_SNAPSHOT_AFTER_EVENTS_CTE = f"""{_VALID_EVENTS_CTE},
{_MUTUAL_GRAPH_CTE.strip()},
last AS (
  SELECT user_a, user_b, arg_max(event_id, (event_time, event_id)) AS last_event_id,
         arg_max(act, (event_time, event_id)) AS last_act
  FROM valid GROUP BY 1, 2
), merged AS (
  SELECT coalesce(e.user_a, l.user_a) AS user_a, coalesce(e.user_b, l.user_b) AS user_b, l.last_event_id
  FROM edges e FULL OUTER JOIN last l ON e.user_a = l.user_a AND e.user_b = l.user_b
  WHERE l.last_act = 'add' OR (l.last_act IS NULL AND e.user_a IS NOT NULL)
)"""

APPLY_EVENTS_TO_SNAPSHOT_SQL = f"WITH {_SNAPSHOT_AFTER_EVENTS_CTE} SELECT user_a, user_b, last_event_id FROM merged"

MUTUAL_FRIENDS_AFTER_EVENTS_SQL = f"""
WITH {_SNAPSHOT_AFTER_EVENTS_CTE}, mn AS (
  SELECT user_a AS u, user_b AS v FROM merged UNION ALL SELECT user_b, user_a FROM merged
), mh AS (
  SELECT m.user_a, m.user_b, count(*) AS n FROM merged m
  JOIN mn x ON x.u = m.user_a JOIN mn y ON y.u = m.user_b AND y.v = x.v GROUP BY 1, 2
)
SELECT m.user_a, m.user_b, CAST(coalesce(mh.n, 0) AS BIGINT) AS mutual_count
FROM merged m LEFT JOIN mh USING (user_a, user_b)"""

PROBE_COST_PER_USER_SQL = """
WITH arcs AS (
  SELECT DISTINCT user_id, friend_id FROM friend_arcs WHERE friend_id IS NOT NULL
), sizes AS (
  SELECT user_id, CAST(count(*) AS BIGINT) AS set_size FROM arcs GROUP BY 1
), pairs AS (
  SELECT x.user_id AS a, x.friend_id AS b FROM arcs x
  JOIN arcs y ON y.user_id = x.friend_id AND y.friend_id = x.user_id
  WHERE x.user_id < x.friend_id
), probes AS (
  SELECT CASE WHEN (sa.set_size, p.a) <= (sb.set_size, p.b) THEN p.a ELSE p.b END AS probe, p.a, p.b
  FROM pairs p JOIN sizes sa ON sa.user_id = p.a JOIN sizes sb ON sb.user_id = p.b
), per_user AS (
  SELECT u AS user_id, count(*) AS pairs, count(*) FILTER (WHERE u = probe) AS probed_pairs
  FROM (SELECT a AS u, probe FROM probes UNION ALL SELECT b AS u, probe FROM probes) GROUP BY 1
)
SELECT s.user_id, s.set_size, CAST(coalesce(p.pairs, 0) AS BIGINT) AS pairs,
       CAST(coalesce(p.probed_pairs, 0) AS BIGINT) AS probed_pairs,
       CAST(coalesce(p.probed_pairs, 0) * s.set_size AS BIGINT) AS probe_rows
FROM sizes s LEFT JOIN per_user p USING (user_id)"""
