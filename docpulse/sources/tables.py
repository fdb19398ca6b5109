"""Raw input tables of a repository's activity, stored as Parquet in one folder.

``root`` is the folder; each table is ``<root>/<name>.parquet``.  Readers select only the
columns a job needs, so Parquet column pruning and filter push-down apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ACTIVITY_EVENTS = "activity_events"
ACTIVITY_LOG = "activity_log"
CONTENT_STORE = "content_store"
CONTROL_MESSAGES = "control_messages"
SITE_COUNT_HISTORY = "site_count_history"
GAZETTEER = "gazetteer"
TAGGER_WEIGHTS = "tagger_weights"

# Columns and types of each raw table.
SCHEMAS = {
    ACTIVITY_EVENTS: "msg_offset bigint, topic_partition int, arrived_at timestamp, msg_key string, value string",
    ACTIVITY_LOG: "file_name string, line_no int, line string",
    CONTENT_STORE: (
        "node_id string, node_version int, file_name string, mime_type string, "
        "modified_text string, size bigint, content binary"
    ),
    CONTROL_MESSAGES: "msg_offset bigint, arrived_at timestamp, value string",
    SITE_COUNT_HISTORY: "year_month string, site_id string, count bigint, written_at timestamp",
    GAZETTEER: "token string, label string",
    TAGGER_WEIGHTS: "feature string, value string, label string, weight int",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def activity_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, ACTIVITY_EVENTS)


def activity_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, ACTIVITY_LOG)


def content_store(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CONTENT_STORE)


def control_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CONTROL_MESSAGES)


def site_count_history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SITE_COUNT_HISTORY)


def gazetteer(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, GAZETTEER)


def tagger_weights(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TAGGER_WEIGHTS)
