"""Batch jobs over the monthly activity exports.

Each query function takes ``(spark, root)``, where ``root`` is the folder of input
tables, and returns a DataFrame.  The ``*_SQL`` constants state the same results in
plain SQL over the raw tables; the test suite runs them in DuckDB as an independent
check.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docpulse.operators import activity as act
from docpulse.operators import interest as gi
from docpulse.operators import popularity as pop
from docpulse.session import materialize, run_dir
from docpulse.sources import activity_log as logsrc
from docpulse.sources import sinks, tables
from docpulse.vocabulary import DASHBOARD_TOPIC, ENGAGEMENT_CODES, LOG_NAME_PATTERN, SITE_CODES

EDGE_SCHEMA = "year_month string, username string, node_id string"
POPULAR_CONTENT_SCHEMA = "year_month string, node_id string, count bigint"
POPULAR_SITES_SCHEMA = "year_month string, site_id string, count bigint"

# Date of the archiving review, and how many months without engagement make a document stale.
REVIEW_DATE = datetime(2016, 3, 1, tzinfo=timezone.utc)
STALE_MONTHS = 6

_CODES = ", ".join(str(c) for c in ENGAGEMENT_CODES)
_SITE_CODES = ", ".join(str(c) for c in SITE_CODES)

# Export lines of matching files, classified: reason is null for accepted rows.
LOG_LINES_SQL = f"""
WITH split_lines AS (
  SELECT file_name, line_no, line, string_split(line, chr(9)) AS f
  FROM activity_log
  WHERE contains(file_name, '{LOG_NAME_PATTERN}')
), classified AS (
  SELECT *,
    CASE
      WHEN len(f) <> 9 THEN 'field_count'
      WHEN NOT coalesce(regexp_full_match(f[1], '[0-9]{{8}}')
                        AND try_strptime(f[1], '%Y%m%d') IS NOT NULL, false) THEN 'bad_date'
      WHEN NOT coalesce(regexp_full_match(f[5], '-?[0-9]+')
                        AND TRY_CAST(f[5] AS INTEGER) IS NOT NULL, false) THEN 'bad_code'
    END AS reason
  FROM split_lines
  WHERE f[1] <> 'date_yyyymmdd'
)
"""

# Accepted rows of the exports, as read_activity_log returns them.
ACCEPTED_LOG_SQL = f"""
{LOG_LINES_SQL}, accepted AS (
  SELECT file_name, line_no, f[3] AS event_id,
    CASE WHEN regexp_full_match(f[2], '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
         THEN strptime(f[1] || ' ' || f[2], '%Y%m%d %H:%M:%S')
         ELSE strptime(f[1], '%Y%m%d') END AS ts,
    substr(f[1], 1, 6) AS year_month, f[4] AS username, CAST(f[5] AS INTEGER) AS activity_code,
    f[6] AS site_id, f[7] AS node_id, f[8] AS node_type, f[9] AS mime_type
  FROM classified WHERE reason IS NULL
)
"""

READ_ACTIVITY_LOG_SQL = ACCEPTED_LOG_SQL + "SELECT * FROM accepted"

LOG_REJECTS_SQL = LOG_LINES_SQL + (
    "SELECT file_name, line_no, reason, line FROM classified WHERE reason IS NOT NULL"
)

FILTER_ENGAGEMENT_CODES_SQL = ACCEPTED_LOG_SQL + f"""
SELECT file_name, line_no, event_id, year_month, username, activity_code, site_id, node_id
FROM accepted WHERE activity_code IN ({_CODES})
"""

POPULAR_CONTENT_SQL = ACCEPTED_LOG_SQL + f"""
SELECT year_month, node_id, count(*) AS count
FROM accepted WHERE activity_code IN ({_CODES}) GROUP BY year_month, node_id
"""

POPULAR_SITES_SQL = ACCEPTED_LOG_SQL + f"""
SELECT year_month, site_id, count(*) AS count
FROM accepted WHERE activity_code IN ({_CODES}) GROUP BY year_month, site_id
"""

SITE_TOTALS_SQL = ACCEPTED_LOG_SQL + f"""
SELECT site_id, count(*) AS count
FROM accepted WHERE activity_code IN ({_SITE_CODES}) GROUP BY site_id
"""

SITE_ACTIVE_USERS_SQL = ACCEPTED_LOG_SQL + f"""
SELECT year_month, site_id, count(DISTINCT username) AS users
FROM accepted WHERE activity_code IN ({_CODES}) GROUP BY year_month, site_id
"""

CONTENT_TYPE_MIX_SQL = ACCEPTED_LOG_SQL + f"""
SELECT year_month, mime_type, count(*) AS count, count(DISTINCT username) AS users
FROM accepted WHERE activity_code IN ({_CODES}) GROUP BY year_month, mime_type
"""

CONTENT_TOTALS_SQL = ACCEPTED_LOG_SQL + f"""
SELECT node_id, count(*) AS count
FROM accepted WHERE activity_code IN ({_CODES}) GROUP BY node_id
"""

RANKED_CONTENT_SQL = ACCEPTED_LOG_SQL + """
SELECT year_month, node_id, count, CAST(row_number() OVER (
    PARTITION BY year_month ORDER BY count DESC, node_id) AS INTEGER) AS rank
FROM (SELECT year_month, node_id, count(username) AS count FROM accepted GROUP BY year_month, node_id)
"""

MONTHLY_TOP_CONTENT_SQL = ACCEPTED_LOG_SQL + f"""
SELECT year_month, rank, node_id, count FROM (
  SELECT year_month, node_id, count, CAST(row_number() OVER (
      PARTITION BY year_month ORDER BY count DESC, node_id) AS INTEGER) AS rank
  FROM (SELECT year_month, node_id, count(*) AS count FROM accepted
        WHERE activity_code IN ({_CODES}) GROUP BY year_month, node_id)
) WHERE rank <= 10
"""

MONTHLY_TOP_SITES_SQL = ACCEPTED_LOG_SQL + f"""
SELECT year_month, rank, site_id, count FROM (
  SELECT year_month, site_id, count, CAST(row_number() OVER (
      PARTITION BY year_month ORDER BY count DESC, site_id) AS INTEGER) AS rank
  FROM (SELECT year_month, site_id, count(*) AS count FROM accepted
        WHERE activity_code IN ({_CODES}) GROUP BY year_month, site_id)
) WHERE rank <= 10
"""

LOG_DUPLICATE_AUDIT_SQL = ACCEPTED_LOG_SQL + """
SELECT event_id, count(*) AS count, (SELECT count(*) FROM accepted) AS total_rows
FROM accepted GROUP BY event_id HAVING count(*) > 1
"""

# The monthly edge set and the literal joins that the interest queries rewrite.
EDGES_SQL = ACCEPTED_LOG_SQL + f""", edges AS (
  SELECT DISTINCT year_month, username, node_id FROM accepted WHERE activity_code IN ({_CODES})
)
"""

USER_NODE_EDGES_SQL = EDGES_SQL + "SELECT * FROM edges"

NODE_PAIR_COUNTS_SQL = EDGES_SQL + """
SELECT a.year_month, a.node_id, count(*) AS pair_count
FROM edges a JOIN edges b ON a.year_month = b.year_month AND a.node_id = b.node_id
WHERE a.username <> b.username
GROUP BY a.year_month, a.node_id
"""

CO_VISITORS_SQL = EDGES_SQL + """
SELECT a.year_month, a.username, b.username AS from_username, count(*) AS shared_nodes
FROM edges a JOIN edges b ON a.year_month = b.year_month AND a.node_id = b.node_id
WHERE a.username <> b.username
GROUP BY a.year_month, a.username, b.username
"""

_INTEREST_SQL = EDGES_SQL + """, interest AS (
  SELECT DISTINCT a.username, c.node_id, b.username AS from_username, a.year_month
  FROM edges a
  JOIN edges b ON a.year_month = b.year_month AND a.node_id = b.node_id AND a.username <> b.username
  JOIN edges c ON c.year_month = b.year_month AND c.username = b.username
)
"""

USER_NODE_INTEREST_SQL = _INTEREST_SQL + "SELECT * FROM interest"

UNSEEN_NODE_INTEREST_SQL = _INTEREST_SQL + """
SELECT i.* FROM interest i
WHERE NOT EXISTS (SELECT 1 FROM edges e WHERE e.year_month = i.year_month
                  AND e.username = i.username AND e.node_id = i.node_id)
"""

USER_NODE_INTEREST_ALL_TIME_SQL = _INTEREST_SQL + "SELECT DISTINCT username, node_id FROM interest"

NODE_USER_LISTS_SQL = EDGES_SQL + """
SELECT year_month, node_id, list_sort(list(username)) AS users, count(*) AS size
FROM edges GROUP BY year_month, node_id
"""

USER_NODE_LISTS_SQL = EDGES_SQL + """
SELECT year_month, username, list_sort(list(node_id)) AS nodes, count(*) AS size
FROM edges GROUP BY year_month, username
"""

READ_MONTH_SQL = EDGES_SQL + "SELECT * FROM edges WHERE year_month = '201506'"

READ_SITE_MONTH_SQL = POPULAR_SITES_SQL + "HAVING year_month = '201506'"

STALE_CONTENT_SQL = ACCEPTED_LOG_SQL + f"""
SELECT node_id, max(ts) AS last_engaged_at, count(*) AS count
FROM accepted WHERE activity_code IN ({_CODES})
GROUP BY node_id HAVING max(ts) < TIMESTAMP '{REVIEW_DATE:%Y-%m-%d %H:%M:%S}' - INTERVAL {STALE_MONTHS} MONTH
"""

USER_RETENTION_SQL = ACCEPTED_LOG_SQL + f""", active AS (
  SELECT DISTINCT username, year_month FROM accepted WHERE activity_code IN ({_CODES}) AND username IS NOT NULL
), cohorts AS (
  SELECT username, min(year_month) AS cohort FROM active GROUP BY username
), months AS (
  SELECT strftime(unnest(generate_series(
    (SELECT strptime(min(year_month), '%Y%m') FROM active), (SELECT strptime(max(year_month), '%Y%m') FROM active),
    INTERVAL 1 MONTH)), '%Y%m') AS year_month
)
SELECT cohort, m.year_month, count(DISTINCT c.username) AS cohort_users, count(a.username) AS active_users
FROM cohorts c JOIN months m ON m.year_month >= cohort
LEFT JOIN active a ON a.username = c.username AND a.year_month = m.year_month
GROUP BY cohort, m.year_month
"""

SUGGESTION_BACKTEST_SQL = _INTEREST_SQL + """, suggested AS (
  SELECT DISTINCT year_month, username, node_id FROM interest
  EXCEPT SELECT year_month, username, node_id FROM edges
), following AS (
  SELECT strftime(strptime(year_month, '%Y%m') - INTERVAL 1 MONTH, '%Y%m') AS year_month, username, node_id
  FROM edges
), turned_to AS (
  SELECT * FROM following f
  WHERE EXISTS (SELECT 1 FROM edges e WHERE e.year_month = f.year_month AND e.username = f.username)
  EXCEPT SELECT year_month, username, node_id FROM edges
)
SELECT m.year_month,
  (SELECT count(*) FROM suggested s WHERE s.year_month = m.year_month) AS suggestions,
  (SELECT count(*) FROM turned_to t WHERE t.year_month = m.year_month) AS new_edges,
  (SELECT count(*) FROM turned_to t JOIN suggested s USING (year_month, username, node_id)
   WHERE t.year_month = m.year_month) AS hits
FROM (SELECT DISTINCT year_month FROM edges INTERSECT SELECT DISTINCT year_month FROM following) m
"""

EXPORT_IMPORT_SQL = ACCEPTED_LOG_SQL + "SELECT * EXCLUDE (line_no) FROM accepted"

POPULAR_CONTENT_MESSAGES_SQL = ACCEPTED_LOG_SQL + f"""
SELECT '{DASHBOARD_TOPIC}' AS topic,
       json_object('year_month', year_month, 'node_id', node_id, 'count', count)::VARCHAR AS value
FROM (SELECT year_month, node_id, count(*) AS count
      FROM accepted WHERE activity_code IN ({_CODES}) GROUP BY year_month, node_id)
"""


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return tables.activity_log(spark, root)


def accepted_rows(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of every valid export line (the input of all export counts)."""
    return logsrc.read_activity_log(_lines(spark, root))


def log_edges(spark: SparkSession, root: str) -> DataFrame:
    """Monthly user-document edges of the exports' engagement rows."""
    return gi.user_node_edges(pop.filter_codes(accepted_rows(spark, root)))


# Query functions: (spark, root) -> DataFrame.

def read_activity_log(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of every valid export line."""
    return accepted_rows(spark, root)


def log_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Export lines that are neither headers nor valid rows, written to a quarantine table."""
    path = f"{run_dir(spark, 'log-rejects')}/log_rejects"
    rejects = logsrc.log_rejects(_lines(spark, root))
    sinks.write_table(rejects, path, ["file_name"], ["line_no"])
    return sinks.read_table(spark, path, rejects.schema).select(*rejects.columns)


def filter_engagement_codes(spark: SparkSession, root: str) -> DataFrame:
    """Export rows with an engagement code, the input of the popularity counts."""
    return pop.filter_codes(accepted_rows(spark, root)).select(
        "file_name", "line_no", "event_id", "year_month", "username", "activity_code",
        "site_id", "node_id",
    )


def popular_content(spark: SparkSession, root: str) -> DataFrame:
    """Engagement events per month and document."""
    return pop.popular_content(accepted_rows(spark, root))


def popular_sites(spark: SparkSession, root: str) -> DataFrame:
    """Engagement events per month and site."""
    return pop.popular_sites(accepted_rows(spark, root))


def site_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct engaged users per site and month, from the exports."""
    return pop.active_users(accepted_rows(spark, root))


def content_type_mix(spark: SparkSession, root: str) -> DataFrame:
    """Engagement events and distinct users per content type and month, from the exports."""
    return pop.content_type_mix(accepted_rows(spark, root))


def content_totals(spark: SparkSession, root: str) -> DataFrame:
    """Engagement events per document over all months."""
    return pop.content_totals(accepted_rows(spark, root))


def ranked_content(spark: SparkSession, root: str) -> DataFrame:
    """Activity per month and document over all codes, ranked within the month."""
    return pop.ranked_content(accepted_rows(spark, root))


def monthly_top_content(spark: SparkSession, root: str) -> DataFrame:
    """The ten most popular documents of each month."""
    return pop.top_content(pop.popular_content(accepted_rows(spark, root)), 10)


def monthly_top_sites(spark: SparkSession, root: str) -> DataFrame:
    """The ten busiest sites of each month."""
    return pop.top_sites(pop.popular_sites(accepted_rows(spark, root)), 10)


def user_node_edges(spark: SparkSession, root: str) -> DataFrame:
    """Who touched which document in which month, from the exports."""
    return log_edges(spark, root)


def node_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    """Ordered pairs of different users per document and month."""
    return gi.node_pair_counts(log_edges(spark, root))


def co_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of users who touched the same documents in a month."""
    return gi.co_visitors(materialize(log_edges(spark, root)))


def user_node_interest(spark: SparkSession, root: str) -> DataFrame:
    """Every document touched by each co-visitor of each user, per month."""
    return gi.user_node_interest(materialize(log_edges(spark, root)))


def unseen_node_interest(spark: SparkSession, root: str) -> DataFrame:
    """Shared-interest documents the user has not touched that month."""
    return gi.user_node_interest(materialize(log_edges(spark, root)), exclude_seen=True)


def user_node_interest_all_time(spark: SparkSession, root: str) -> DataFrame:
    """Documents of interest per user over all months and co-visitors."""
    return gi.user_node_interest_all_time(log_edges(spark, root))


def node_user_lists(spark: SparkSession, root: str) -> DataFrame:
    """Sorted users of each document per month."""
    return gi.adjacency_lists(log_edges(spark, root), by="node_id")


def user_node_lists(spark: SparkSession, root: str) -> DataFrame:
    """Sorted documents of each user per month."""
    return gi.adjacency_lists(log_edges(spark, root), by="username")


def log_duplicate_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Event ids repeated across all export files, with the total row count."""
    return pop.duplicate_events(accepted_rows(spark, root))


def popular_content_messages(spark: SparkSession, root: str) -> DataFrame:
    """Monthly popular-content rows published as keyless JSON dashboard messages."""
    counts = pop.popular_content(accepted_rows(spark, root))
    messages = sinks.to_messages(counts, DASHBOARD_TOPIC, ["year_month", "node_id", "count"])
    path = f"{run_dir(spark, 'popular-content-messages')}/messages"
    sinks.publish(messages, path=path)
    return sinks.read_table(spark, path, "topic string, value string, key string").select("topic", "value")


# Jobs that write result tables.

def write_popular_content(counts: DataFrame, path: str) -> DataFrame:
    """Write monthly popular content partitioned by month and read the table back.

    Only the months present in ``counts`` are replaced.
    """
    sinks.write_table(counts, path, ["year_month"], ["node_id"])
    return sinks.read_table(counts.sparkSession, path, counts.schema).select(*counts.columns)


def run_site_totals_job(activity: DataFrame, path: str, codes=SITE_CODES) -> DataFrame:
    """Count site-level events per site and upsert the totals table keyed by site."""
    totals = pop.site_totals(activity, codes)
    sinks.upsert_table(activity.sparkSession, path, totals, ["site_id"])
    return sinks.read_table(activity.sparkSession, path, totals.schema)


def run_monthly_log_analytics_job(lines: DataFrame, out: str,
                                  name_contains: str = LOG_NAME_PATTERN) -> DataFrame:
    """The monthly batch job over all exports.

    Writes, under ``out``: ``log_rejects`` (by file), ``popular_content`` and
    ``popular_sites`` (by month), ``nodes_by_user`` and ``users_by_node`` (the edge set,
    by month, clustered by user and by document) and ``user_node_interest`` (by month).
    A rerun replaces the months (and files) it covers.  Returns the popular-content table.
    The engagement rows are kept once, in memory or on local disk, for the three counts
    and the edges; the interest join reads the edge table back, not the raw lines.
    """
    spark = lines.sparkSession
    sinks.write_table(logsrc.log_rejects(lines, name_contains), f"{out}/log_rejects",
                      ["file_name"], ["line_no"])
    engaged = (
        pop.filter_codes(logsrc.read_activity_log(lines, name_contains))
        .select("year_month", "username", "node_id", "site_id", "activity_code")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        sinks.write_table(pop.popular_content(engaged), f"{out}/popular_content",
                          ["year_month"], ["node_id"])
        sinks.write_table(pop.popular_sites(engaged), f"{out}/popular_sites",
                          ["year_month"], ["site_id"])
        edges = gi.user_node_edges(engaged)
        sinks.write_table(edges, f"{out}/nodes_by_user", ["year_month"], ["username", "node_id"],
                          cluster=True)
    finally:
        engaged.unpersist()
    stored_edges = sinks.read_table(spark, f"{out}/nodes_by_user", EDGE_SCHEMA)
    sinks.write_table(stored_edges, f"{out}/users_by_node", ["year_month"], ["node_id", "username"],
                      cluster=True)
    sinks.write_where_made(gi.user_node_interest(stored_edges), f"{out}/user_node_interest", ["year_month"])
    return sinks.read_table(spark, f"{out}/popular_content", POPULAR_CONTENT_SCHEMA).select(
        "year_month", "node_id", "count"
    )


def read_month_edges(spark: SparkSession, edge_table: str, year_month: str) -> DataFrame:
    """One month of stored user-document edges; other month folders are not read."""
    return sinks.read_table(spark, edge_table, EDGE_SCHEMA).where(F.col("year_month") == year_month).select(
        "year_month", "username", "node_id"
    )


def import_exports(spark: SparkSession, folder: str, out: str, name_contains: str = LOG_NAME_PATTERN) -> DataFrame:
    """Import the export files in ``folder`` into the activity table under ``out``, and return the table.

    Rows are stored by month and file, rejected lines in a table of their own by file.  Importing a file again
    replaces its rows and leaves those of all other files.
    """
    lines = logsrc.read_export_files(spark, folder)
    rejects = logsrc.log_rejects(lines, name_contains).drop("line_no")
    sinks.write_table(rejects, f"{out}/log_rejects", ["file_name"])
    rows = logsrc.read_activity_log(lines, name_contains).drop("line_no")
    sinks.write_table(rows, f"{out}/activity", ["year_month", "file_name"])
    return sinks.read_table(spark, f"{out}/activity", rows.schema).select(*rows.columns)


def stale_content(spark: SparkSession, root: str, as_of: datetime = REVIEW_DATE,
                  months: int = STALE_MONTHS) -> DataFrame:
    """Documents without engagement in the last months, for archiving reviews."""
    return pop.stale_content(accepted_rows(spark, root), as_of, months)


def user_retention(spark: SparkSession, root: str) -> DataFrame:
    """Of the users who first engage with content in a month, how many are active in each later month."""
    return act.user_retention(pop.filter_codes(accepted_rows(spark, root)))


def suggestion_backtest_job(spark: SparkSession, root: str) -> DataFrame:
    """How many of each month's suggestions came true in the next month."""
    return gi.suggestion_backtest(log_edges(spark, root))


def write_result_table(spark: SparkSession, root: str) -> DataFrame:
    """Popular content written as a month-partitioned table and read back."""
    counts = pop.popular_content(accepted_rows(spark, root))
    return write_popular_content(counts, f"{run_dir(spark, 'popular-content')}/popular_content")


def site_totals_job(spark: SparkSession, root: str) -> DataFrame:
    """Site-level totals over all exports, kept current by upsert."""
    return run_site_totals_job(accepted_rows(spark, root), f"{run_dir(spark, 'site-totals')}/site_totals")


def monthly_log_analytics_job(spark: SparkSession, root: str) -> DataFrame:
    """The monthly batch job; returns the popular-content table it wrote."""
    return run_monthly_log_analytics_job(_lines(spark, root), run_dir(spark, "monthly-logs"))


def read_month(spark: SparkSession, root: str, year_month: str = "201506") -> DataFrame:
    """One month of the edge table written by the monthly job."""
    out = run_dir(spark, "monthly-logs")
    run_monthly_log_analytics_job(_lines(spark, root), out)
    return read_month_edges(spark, f"{out}/nodes_by_user", year_month)


def read_site_month(spark: SparkSession, root: str, year_month: str = "201506") -> DataFrame:
    """One month of the site counts written by the monthly job; other month folders are not read."""
    out = run_dir(spark, "monthly-logs")
    run_monthly_log_analytics_job(_lines(spark, root), out)
    return sinks.read_table(spark, f"{out}/popular_sites", POPULAR_SITES_SCHEMA).where(
        F.col("year_month") == year_month).select("year_month", "site_id", "count")
