"""Batch jobs over the activity topic (and the stored site counts and control topic).

Each query function takes ``(spark, root)``, where ``root`` is the folder of input
tables.  The ``*_SQL`` constants state the same results in plain SQL over the raw
tables, as an independent check run in DuckDB by the test suite.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docpulse.operators import activity as act
from docpulse.operators import events as ev
from docpulse.operators import interest as gi
from docpulse.operators import sites
from docpulse.operators import trending as tr
from docpulse.operators.control import decode_control_commands as decode_commands
from docpulse.plans.logs import ACCEPTED_LOG_SQL, accepted_rows
from docpulse.session import materialize, run_dir, spread_small_input
from docpulse.sources import sinks, tables
from docpulse.vocabulary import (
    ACTIVITY_EVENT_CLASS, COMMENTED, DASHBOARD_TOPIC, DOCUMENT_PAGE_PREFIX, FOLDER_PAGE_PREFIX,
    INTEREST_TYPES, JOINED, LIKED, RETRAIN_COMMAND, UPDATED,
)

# Month whose interest events form the batch of related_nodes.
RELATED_MONTH = "201602"

_INTEREST = ", ".join(f"'{t}'" for t in INTEREST_TYPES)
_PAGE_RE = (
    "^(?:" + DOCUMENT_PAGE_PREFIX.replace("?", "[?]") + "|" + FOLDER_PAGE_PREFIX.replace("?", "[?]")
    + ")([^&]+)(?:&.*)?$"
)

# CTEs from raw records to canonical activity rows (no leading WITH).
EVENT_CTES = f"""
parsed AS (
  SELECT topic_partition, msg_offset, timezone('UTC', arrived_at) AS arrived_at, value,
    CASE WHEN regexp_matches(value, '^[ \\t\\n\\r]*[{{]') AND json_valid(value) THEN value END AS whole,
    CASE WHEN strpos(value, '{{') > 0 AND json_valid(substr(value, strpos(value, '{{')))
         THEN substr(value, strpos(value, '{{')) END AS tail
  FROM activity_events
), repaired AS (
  SELECT *,
    CASE WHEN whole IS NOT NULL THEN value WHEN tail IS NOT NULL THEN tail END AS repaired,
    CASE WHEN whole IS NOT NULL THEN 'ok' WHEN tail IS NOT NULL THEN 'repaired' ELSE 'rejected' END
      AS repair_status
  FROM parsed
), classed AS (
  SELECT *,
    CASE WHEN repaired IS NULL THEN 'rejected'
         WHEN coalesce(json_extract_string(repaired, '$."@class"') = '{ACTIVITY_EVENT_CLASS}', false)
           THEN 'ok'
         ELSE 'other_class' END AS status,
    json_extract_string(repaired, '$.activityData') AS activity_data
  FROM repaired
), decoded AS (
  SELECT topic_partition, msg_offset, arrived_at, value, status,
    CASE WHEN status = 'ok' THEN json_extract_string(repaired, '$."@class"') END AS event_class,
    CASE WHEN status = 'ok' THEN json_extract_string(repaired, '$.type') END AS activity_type,
    CASE WHEN status = 'ok' THEN json_extract_string(repaired, '$.txnId') END AS txn_id,
    CASE WHEN status = 'ok' THEN json_extract_string(repaired, '$.siteId') END AS site_id,
    CASE WHEN status = 'ok' THEN json_extract_string(repaired, '$.username') END AS username,
    CASE WHEN status = 'ok' THEN json_extract_string(repaired, '$.nodeType') END AS node_type,
    CASE WHEN status = 'ok' THEN TRY_CAST(json_extract_string(repaired, '$.timestamp') AS BIGINT) END
      AS event_ms,
    CASE WHEN status = 'ok' THEN json_extract_string(repaired, '$.nodeId') END AS node_id_raw,
    CASE WHEN status = 'ok' THEN json_extract_string(repaired, '$.mimeType') END AS mime_type,
    CASE WHEN status = 'ok' AND json_type(repaired, '$.paths') = 'ARRAY'
         THEN CAST(json_extract(repaired, '$.paths') AS VARCHAR[]) END AS paths,
    CASE WHEN status = 'ok' AND json_valid(activity_data)
         THEN json_extract_string(activity_data, '$.title') END AS title,
    CASE WHEN status = 'ok' AND json_valid(activity_data)
         THEN json_extract_string(activity_data, '$.page') END AS page
  FROM classed
), resolved AS (
  SELECT *,
    CASE WHEN node_id_raw IS NOT NULL AND node_id_raw <> '' THEN node_id_raw
         ELSE nullif(regexp_extract(page, '(?s){_PAGE_RE}', 1), '') END AS node_id
  FROM decoded WHERE status = 'ok'
), activity AS (
  SELECT topic_partition, msg_offset, txn_id AS event_id, make_timestamp(event_ms * 1000) AS ts,
    strftime(make_timestamp(event_ms * 1000), '%Y%m') AS year_month, username, node_id, site_id,
    activity_type, node_type, coalesce(mime_type, '') AS mime_type, paths
  FROM resolved WHERE node_id IS NOT NULL
), interesting AS (
  SELECT * FROM activity WHERE activity_type IN ({_INTEREST})
)
"""

ACTIVITY_SQL = "WITH " + EVENT_CTES

REPAIR_PAYLOADS_SQL = ACTIVITY_SQL + """
SELECT topic_partition, msg_offset, value, repaired, repair_status AS status FROM repaired
"""

DECODE_EVENTS_SQL = ACTIVITY_SQL + """
SELECT topic_partition, msg_offset, arrived_at, status, event_class, activity_type, txn_id, site_id,
       username, node_type, event_ms, node_id_raw, mime_type, paths, title, page
FROM decoded
"""

RESOLVE_NODE_IDS_SQL = ACTIVITY_SQL + """
SELECT topic_partition, msg_offset, node_id_raw, page, node_id FROM resolved
"""

NORMALIZE_ACTIVITIES_SQL = ACTIVITY_SQL + "SELECT * FROM activity"

EVENT_REJECTS_SQL = ACTIVITY_SQL + """
SELECT topic_partition, msg_offset, arrived_at, 'undecodable' AS reason, value
FROM decoded WHERE status = 'rejected'
UNION ALL
SELECT d.topic_partition, d.msg_offset, d.arrived_at, 'no_node_id' AS reason, d.value
FROM decoded d JOIN resolved r USING (topic_partition, msg_offset)
WHERE r.node_id IS NULL
"""

CANONICALIZE_NODE_IDS_SQL = ACTIVITY_SQL + """
SELECT topic_partition, msg_offset, node_id, regexp_replace(node_id, '(?s);[^;]*$', '') AS canonical_node_id
FROM activity
"""

SCORE_ACTIVITIES_SQL = ACTIVITY_SQL + f"""
SELECT topic_partition, msg_offset, activity_type,
       CASE WHEN activity_type IN ('{LIKED}', '{COMMENTED}') THEN 10.0 ELSE 0.0 END::DOUBLE AS rating
FROM activity
"""

INTERESTING_EVENTS_SQL = ACTIVITY_SQL + """
SELECT topic_partition, msg_offset, event_id, ts, year_month, username, node_id, site_id, activity_type
FROM interesting
"""

CONTENT_UPDATES_SQL = ACTIVITY_SQL + f"""
SELECT topic_partition, msg_offset, node_id, username, site_id, mime_type,
       CASE WHEN len(paths) > 0 THEN paths[1] END AS path
FROM activity
WHERE activity_type = '{UPDATED}' AND node_id <> '' AND mime_type <> ''
"""

BUCKET_BY_MONTH_SQL = ACCEPTED_LOG_SQL + ", " + EVENT_CTES + """
SELECT 'log' AS source, file_name || ':' || line_no AS row_ref, year_month FROM accepted
UNION ALL
SELECT 'events', topic_partition || ':' || msg_offset, year_month FROM activity
"""

UNION_ACTIVITIES_SQL = ACCEPTED_LOG_SQL + ", " + EVENT_CTES + """
SELECT 'log' AS source, file_name || ':' || line_no AS row_ref, event_id, ts, year_month, username,
       node_id, site_id, NULL::VARCHAR AS activity_type, activity_code, node_type, mime_type
FROM accepted
UNION ALL
SELECT 'events', topic_partition || ':' || msg_offset, event_id, ts, year_month, username, node_id,
       site_id, activity_type, NULL::INTEGER, node_type, mime_type
FROM activity
"""

LATEST_ACTIVITY_SQL = ACTIVITY_SQL + """
SELECT node_id, username, activity_type, event_id, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY node_id, username
      ORDER BY ts DESC NULLS LAST, event_id DESC NULLS LAST, activity_type DESC NULLS LAST) AS r
  FROM activity)
WHERE r = 1
"""

EVENT_USER_NODE_EDGES_SQL = ACTIVITY_SQL + """
SELECT DISTINCT year_month, username, node_id FROM interesting
"""

MERGE_SITE_COUNTS_SQL = ACTIVITY_SQL + """
SELECT d.year_month, d.site_id, (d.n + coalesce(s.stored, 0))::BIGINT AS count
FROM (SELECT year_month, site_id, count(*) AS n FROM interesting WHERE site_id IS NOT NULL
      GROUP BY year_month, site_id) d
LEFT JOIN (SELECT year_month, site_id, max(count) AS stored FROM site_count_history
           GROUP BY year_month, site_id) s USING (year_month, site_id)
"""

STORED_SITE_COUNTS_SQL = """
SELECT year_month, site_id, count, timezone('UTC', written_at) AS written_at FROM (
  SELECT *, row_number() OVER (PARTITION BY year_month, site_id
      ORDER BY written_at DESC, count DESC) AS r
  FROM site_count_history)
WHERE r = 1
"""

_RELATED_CTES = ACTIVITY_SQL + f""", month_delta AS (
  SELECT year_month, username, node_id FROM interesting
  WHERE year_month = '{RELATED_MONTH}' AND username IS NOT NULL
), month_edges AS (
  SELECT DISTINCT year_month, username, node_id FROM month_delta
), popular AS (
  SELECT year_month, node_id FROM month_edges GROUP BY year_month, node_id
  HAVING count(DISTINCT username) >= 3
), related AS (
  SELECT d.year_month, d.node_id, e2.node_id AS related_node_id, count(*) AS paths
  FROM month_delta d
  JOIN month_edges e1 ON e1.year_month = d.year_month AND e1.node_id = d.node_id
                      AND e1.username <> d.username
  JOIN month_edges e2 ON e2.year_month = e1.year_month AND e2.username = e1.username
                      AND e2.node_id <> d.node_id
  JOIN popular p ON p.year_month = e2.year_month AND p.node_id = e2.node_id
  GROUP BY d.year_month, d.node_id, e2.node_id
)
"""

RELATED_NODES_SQL = _RELATED_CTES + "SELECT * FROM related"

INTERESTING_NODES_SQL = _RELATED_CTES + """
SELECT coalesce(list(related_node_id ORDER BY total DESC, related_node_id), []::VARCHAR[]) AS nodes,
       '{"nodes":' || to_json(coalesce(list(related_node_id ORDER BY total DESC, related_node_id),
                                       []::VARCHAR[])) || '}' AS value
FROM (SELECT related_node_id, sum(paths) AS total FROM related GROUP BY related_node_id
      ORDER BY total DESC, related_node_id LIMIT 10)
"""

SITE_MEMBER_GROWTH_SQL = ACTIVITY_SQL + f"""
SELECT year_month, site_id, count(*) AS new_members,
       CAST(sum(count(*)) OVER (PARTITION BY site_id ORDER BY year_month) AS BIGINT) AS total_members
FROM (SELECT site_id, username, strftime(make_timestamp(min(event_ms) * 1000), '%Y%m') AS year_month
      FROM decoded
      WHERE status = 'ok' AND activity_type = '{JOINED}' AND site_id IS NOT NULL AND username IS NOT NULL
        AND event_ms IS NOT NULL
      GROUP BY site_id, username)
GROUP BY year_month, site_id
"""

DECODE_CONTROL_COMMANDS_SQL = f"""
SELECT msg_offset, timezone('UTC', arrived_at) AS arrived_at, command,
       CASE WHEN command = '{RETRAIN_COMMAND}' THEN 'retrain' ELSE 'ignore' END AS action
FROM (SELECT msg_offset, arrived_at,
        CASE WHEN regexp_matches(value, '^[ \\t\\n\\r]*[{{]') AND json_valid(value)
                  AND json_type(value, '$.msg') = 'VARCHAR'
             THEN json_extract_string(value, '$.msg') END AS command
      FROM control_messages)
"""


def _trending_sql(slide_us: int, size_us: int) -> str:
    return ACTIVITY_SQL + f""", windows AS (
  SELECT node_id, (epoch_us(ts) // {slide_us}) * {slide_us} + k * {slide_us} AS end_us
  FROM activity, unnest(range(1, {size_us // slide_us} + 1)) AS t(k)
  WHERE ts IS NOT NULL
), trending AS (
  SELECT strftime(make_timestamp(end_us - 1000), '%Y%m') AS year_month,
         make_timestamp(end_us) AS window_end, end_us, node_id, count(*) AS count
  FROM windows GROUP BY end_us, node_id
)
"""


_TRENDING_CTES = _trending_sql(10_000_000, 20_000_000)
_DAILY_CTES = _trending_sql(86_400_000_000, 172_800_000_000)

TRENDING_CONTENT_SQL = _TRENDING_CTES + "SELECT year_month, window_end, node_id, count FROM trending"
TRENDING_CONTENT_DAILY_SQL = _DAILY_CTES + "SELECT year_month, window_end, node_id, count FROM trending"

TRENDING_TOP_NODES_SQL = _DAILY_CTES + """
SELECT window_end, rank, node_id, count FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_end ORDER BY count DESC, node_id) AS INTEGER)
    AS rank FROM trending)
WHERE rank <= 10
"""

TRENDING_SNAPSHOTS_SQL = _TRENDING_CTES + """
SELECT window_end, '{"l":[' || string_agg(json_object('yearmonth', year_month,
         'timestamp', end_us // 1000, 'nodeid', node_id, 'count', count)::VARCHAR, ',' ORDER BY node_id)
       || ']}' AS value
FROM trending GROUP BY window_end
"""


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return spread_small_input(tables.activity_events(spark, root))


def activities(spark: SparkSession, root: str, columns: Iterable[str] = ev.ACTIVITY_COLUMNS) -> DataFrame:
    """Canonical activity rows of the activity topic, with the given columns."""
    return ev.activities_from_records(_raw(spark, root), columns)


def interest_events(spark: SparkSession, root: str, columns: Iterable[str] = ev.ACTIVITY_COLUMNS) -> DataFrame:
    """Previews, likes and comments of the activity topic; ``columns`` include the activity type."""
    return ev.interesting_events(activities(spark, root, columns))


def event_edges(spark: SparkSession, root: str) -> DataFrame:
    """Monthly user-document edges of the activity topic's interest events."""
    return gi.user_node_edges(interest_events(spark, root, [*gi.EDGE_COLUMNS, "activity_type"]))


# Query functions: (spark, root) -> DataFrame.

def repair_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Payloads with junk before their JSON object, rescued; hopeless ones marked."""
    return ev.repair_payloads(_raw(spark, root))


def decode_events(spark: SparkSession, root: str) -> DataFrame:
    """Every record decoded with the fixed activity-event schema, with its status."""
    return ev.decode_events(_raw(spark, root))


def resolve_node_ids(spark: SparkSession, root: str) -> DataFrame:
    """Node id of each decoded activity event, from the event or its page URL."""
    return ev.resolve_node_ids(ev.decode_events(_raw(spark, root))).select(
        *ev.RECORD_KEY, "node_id_raw", "page", "node_id"
    )


def normalize_activities(spark: SparkSession, root: str) -> DataFrame:
    """Canonical activity rows."""
    return activities(spark, root)


def event_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Records that cannot become activity rows, written with the reason to a quarantine table."""
    path = f"{run_dir(spark, 'event-rejects')}/event_rejects"
    rejects = ev.event_rejects(_raw(spark, root))
    sinks.write_table(rejects, path, ["reason"], ["topic_partition", "msg_offset"])
    return sinks.read_table(spark, path, rejects.schema).select(*rejects.columns)


def canonicalize_node_ids(spark: SparkSession, root: str) -> DataFrame:
    """Node ids without their version suffix."""
    return ev.canonicalize_node_ids(activities(spark, root)).select(
        *ev.RECORD_KEY, "node_id", "canonical_node_id"
    )


def score_activities(spark: SparkSession, root: str) -> DataFrame:
    """Implicit rating of each activity from its type."""
    return ev.score_activities(activities(spark, root)).select(*ev.RECORD_KEY, "activity_type", "rating")


def interesting_events(spark: SparkSession, root: str) -> DataFrame:
    """Previews, likes and comments."""
    return interest_events(spark, root).select(
        *ev.RECORD_KEY, "event_id", "ts", "year_month", "username", "node_id", "site_id", "activity_type"
    )


def content_updates(spark: SparkSession, root: str) -> DataFrame:
    """Document updates that trigger text extraction, with the document's path."""
    return ev.content_updates(activities(spark, root)).select(
        *ev.RECORD_KEY, "node_id", "username", "site_id", "mime_type", "path"
    )


def bucket_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Month key of every activity row from both inputs."""
    return act.bucket_by_month(accepted_rows(spark, root), activities(spark, root))


def union_activities(spark: SparkSession, root: str) -> DataFrame:
    """Export rows and event rows as one activity table."""
    return act.union_log_and_events(accepted_rows(spark, root), activities(spark, root))


def latest_activity(spark: SparkSession, root: str) -> DataFrame:
    """Each user's most recent action on each document, stored keyed by document and by user."""
    path = f"{run_dir(spark, 'latest-activity')}/latest_activity"
    latest = act.latest_activity(activities(spark, root))
    act.write_latest_activity(latest, path)
    return sinks.read_table(spark, f"{path}/by_node", latest.schema)


def event_user_node_edges(spark: SparkSession, root: str) -> DataFrame:
    """Monthly user-document edges from previews, likes and comments."""
    return event_edges(spark, root)


def related_nodes(spark: SparkSession, root: str, year_month: str = RELATED_MONTH) -> DataFrame:
    """Documents related to one month's interest events through other users."""
    delta = _interest_of_month(spark, root, year_month)
    return gi.related_nodes(delta, gi.user_node_edges(delta))


def _interest_of_month(spark: SparkSession, root: str, year_month: str) -> DataFrame:
    # These rows feed several branches of a plan; three short columns are checkpointed so that
    # the payloads are decoded once, not once per branch.
    return materialize(
        interest_events(spark, root, [*gi.EDGE_COLUMNS, "activity_type"])
        .where(F.col("year_month") == year_month)
        .select(*gi.EDGE_COLUMNS)
    )


def interesting_nodes(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard message naming up to ten related documents, published without a key."""
    delta = _interest_of_month(spark, root, RELATED_MONTH)
    message = gi.interesting_nodes_of(delta, gi.user_node_edges(delta), 10)
    path = f"{run_dir(spark, 'interesting-nodes')}/messages"
    sinks.publish(message.select(F.lit(DASHBOARD_TOPIC).alias("topic"), "nodes", "value"), path=path)
    return sinks.read_table(spark, path, "topic string, nodes array<string>, value string, key string").select(
        "nodes", "value"
    )


def merge_site_counts(spark: SparkSession, root: str) -> DataFrame:
    """Interest events per site and month added to the stored counts."""
    return sites.merge_site_counts(interest_events(spark, root, [*sites.SITE_KEY, "activity_type"]), tables.site_count_history(spark, root))


def site_member_growth(spark: SparkSession, root: str) -> DataFrame:
    """New members per site and month, with each site's running total."""
    return sites.member_growth(ev.decode_events(_raw(spark, root)))


def stored_site_counts(spark: SparkSession, root: str) -> DataFrame:
    """The stored site counts folded to the newest write per month and site."""
    return sites.stored_site_counts(tables.site_count_history(spark, root))


def decode_control_commands(spark: SparkSession, root: str) -> DataFrame:
    """Commands of the control topic and which ones trigger a retrain."""
    return decode_commands(tables.control_messages(spark, root))


def trending_content(spark: SparkSession, root: str) -> DataFrame:
    """Activity per document in 20-second windows sliding by 10 seconds."""
    return tr.trending_content(activities(spark, root, ["ts", "node_id"]))


def trending_content_daily(spark: SparkSession, root: str) -> DataFrame:
    """Activity per document in two-day windows sliding by one day."""
    return tr.trending_content(activities(spark, root, ["ts", "node_id"]), "2 days", "1 day")


def trending_top_nodes(spark: SparkSession, root: str) -> DataFrame:
    """The ten most active documents of each two-day window."""
    return tr.trending_top_nodes(trending_content_daily(spark, root), 10)


def trending_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """One dashboard message per 20-second window with every document's count, published."""
    snapshots = tr.trending_snapshots(trending_content(spark, root))
    path = f"{run_dir(spark, 'trending-snapshots')}/messages"
    sinks.publish(snapshots.select(F.lit(DASHBOARD_TOPIC).alias("topic"), "window_end", "value"), path=path)
    return sinks.read_table(spark, path, "topic string, window_end timestamp, value string, key string").select(
        "window_end", "value"
    )

