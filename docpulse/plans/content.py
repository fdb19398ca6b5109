"""Batch jobs over the stored document versions: listing, text, tokens and entities.

Each query function takes ``(spark, root)``.  The ``*_SQL`` constants state results that
plain SQL can express, as an independent check run in DuckDB by the test suite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docpulse.operators import content as ct
from docpulse.operators import entities as en
from docpulse.operators import events as ev
from docpulse.operators import text as tx
from docpulse.operators.popularity import filter_codes, popular_content
from docpulse.plans.events import ACTIVITY_SQL, activities
from docpulse.plans.logs import accepted_rows
from docpulse.session import run_dir, spread_small_input
from docpulse.sources import sinks, tables
from docpulse.vocabulary import UPDATED

READ_CONTENT_FILES_SQL = """
SELECT node_id, node_version, file_name, octet_length(content)::BIGINT AS size,
       CASE WHEN NOT contains(file_name, '.') OR regexp_extract(file_name, '[.]([^.]*)$', 1) = 'txt'
            THEN 'text/plain'
            WHEN regexp_extract(file_name, '[.]([^.]*)$', 1) = 'pdf' THEN 'application/pdf'
            ELSE '' END AS mime_from_name
FROM content_store
"""

_LATEST_CTE = """
latest AS (
  SELECT c.* FROM content_store c
  JOIN (SELECT node_id, max(node_version) AS node_version FROM content_store GROUP BY node_id) m
    USING (node_id, node_version)
)
"""

LATEST_CONTENT_VERSIONS_SQL = "WITH " + _LATEST_CTE + "SELECT * FROM latest"

NORMALIZE_TIMESTAMPS_SQL = """
SELECT node_id, node_version, modified_text, timezone('UTC', ts) AS ts,
       strftime(timezone('UTC', ts), '%Y-%m-%dT%H:%M:%S') || '+00:00' AS ts_iso
FROM (SELECT *, CASE WHEN regexp_full_match(modified_text,
          '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})')
        THEN try_strptime(regexp_replace(modified_text, 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S%z') END AS ts
      FROM content_store)
"""

ATTACH_CONTENT_SQL = ACTIVITY_SQL + ", " + _LATEST_CTE + f"""
SELECT u.topic_partition, u.msg_offset, u.lookup AS node_id,
       CASE WHEN l.node_version IS NULL THEN 'missing' ELSE 'found' END AS status,
       l.node_version, l.mime_type, l.content
FROM (SELECT topic_partition, msg_offset, regexp_replace(node_id, '(?s);[^;]*$', '') AS lookup
      FROM activity WHERE activity_type = '{UPDATED}' AND node_id <> '' AND mime_type <> '') u
LEFT JOIN latest l ON l.node_id = u.lookup
"""


def content(spark: SparkSession, root: str) -> DataFrame:
    """Every stored document version."""
    return tables.content_store(spark, root)


def spread_content(spark: SparkSession, root: str) -> DataFrame:
    """Every stored document version, spread over all cores when the table is small."""
    return spread_small_input(content(spark, root))


def texts(spark: SparkSession, root: str) -> DataFrame:
    """Text of every stored version that converted."""
    return ct.extract_text(spread_content(spark, root)).where(F.col("status") == "ok")


def tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every converted text."""
    return tx.tokenize(texts(spark, root))


def mentions(spark: SparkSession, root: str) -> DataFrame:
    """Entity mentions of every converted text, from the name list."""
    return en.tag_entities(tokens(spark, root), tables.gazetteer(spark, root))


# Query functions: (spark, root) -> DataFrame.

def read_content_files(spark: SparkSession, root: str) -> DataFrame:
    """Stored files with their real size and a MIME type from the file name."""
    return ct.read_content_files(content(spark, root))


def latest_content_versions(spark: SparkSession, root: str) -> DataFrame:
    """The newest stored version of every document."""
    return ct.latest_content_versions(content(spark, root))


def normalize_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Stored modification times brought to UTC."""
    return ct.normalize_timestamps(content(spark, root)).select(
        "node_id", "node_version", "modified_text", "ts", "ts_iso"
    )


def attach_content(spark: SparkSession, root: str) -> DataFrame:
    """The current stored bytes of each document update, or a missing mark."""
    updates = ev.content_updates(activities(spark, root))
    return ct.attach_content(updates, ct.latest_content_versions(content(spark, root)))


def extract_text(spark: SparkSession, root: str) -> DataFrame:
    """Plain text of every stored version, with its conversion status."""
    return ct.extract_text(content(spark, root))


def split_records(spark: SparkSession, root: str) -> DataFrame:
    """Trimmed, non-blank lines of every text with byte and character offsets."""
    return tx.split_records(texts(spark, root))


def tokenize(spark: SparkSession, root: str) -> DataFrame:
    """Every token of every text with code-point offsets."""
    return tokens(spark, root)


def tag_entities(spark: SparkSession, root: str) -> DataFrame:
    """Entity mentions from the name list."""
    return mentions(spark, root)


def entities_by_type(spark: SparkSession, root: str, entity_type: str = "person") -> DataFrame:
    """All mentions of one entity type, ordered by document."""
    return en.entities_by_type(mentions(spark, root), entity_type)


def entities_by_node(spark: SparkSession, root: str) -> DataFrame:
    """All mentions of one document version, ordered by type and position."""
    return en.entities_by_node(mentions(spark, root))


def tag_entities_with_model(spark: SparkSession, root: str) -> DataFrame:
    """Entity mentions from the stored sequence model, which looks at a word's neighbours too."""
    model = en.load_weights(tables.tagger_weights(spark, root))
    return en.tag_entities_by_weights(tx.split_records(texts(spark, root)), model)


def popular_entities_job(spark: SparkSession, root: str) -> DataFrame:
    """Names in the current documents that people engage with, ranked per month and type, stored by month."""
    current = ct.extract_text(ct.latest_content_versions(spread_content(spark, root))).where(F.col("status") == "ok")
    mentions_now = en.tag_entities(tx.tokenize(current), tables.gazetteer(spark, root))
    ranked = en.popular_entities(mentions_now, popular_content(accepted_rows(spark, root))).select(
        "year_month", "entity_type", "entity", "documents", "count", "rank")
    path = f"{run_dir(spark, 'popular-entities')}/popular_entities"
    sinks.write_table(ranked, path, ["year_month"], ["entity_type", "rank"])
    return sinks.read_table(spark, path, ranked.schema).select(*ranked.columns)


def entity_experts_job(spark: SparkSession, root: str) -> DataFrame:
    """Whom to ask about each person, place or organisation in the current documents, stored by entity."""
    current = ct.extract_text(ct.latest_content_versions(spread_content(spark, root))).where(F.col("status") == "ok")
    experts = en.entity_experts(en.tag_entities(tx.tokenize(current), tables.gazetteer(spark, root)),
                                filter_codes(accepted_rows(spark, root)))
    path = f"{run_dir(spark, 'entity-experts')}/entity_experts"
    sinks.write_table(experts, path, ["entity_type"], ["entity", "rank"], cluster=True)
    return sinks.read_table(spark, path, experts.schema).select(*experts.columns)


def entity_counts(spark: SparkSession, root: str) -> DataFrame:
    """Mentions per entity and document version, with the first offset."""
    return en.entity_counts(mentions(spark, root))
