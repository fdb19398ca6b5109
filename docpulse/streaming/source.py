"""Streaming readers for the activity and control topics.

In production the topics are Kafka topics.  The same records can also arrive as files
(for a replay, a backfill or a test): Parquet files with the raw-table columns, picked
up by Spark's file source in file order.  Either way the stream has the raw columns
``topic_partition, msg_offset, arrived_at, value`` (``msg_offset, arrived_at, value``
for the control topic), with the payload kept as a string, byte for byte.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docpulse.sources.sinks import is_directory
from docpulse.sources.tables import SCHEMAS


def kafka_stream(spark: SparkSession, topic: str, bootstrap_servers: str, **options: str) -> DataFrame:
    """Raw records of a Kafka topic from the earliest offset, payload as a string.

    Needs the Kafka connector on the classpath.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .options(**options)
        .load()
    )
    return raw.select(
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("arrived_at"),
        F.col("value").cast("string").alias("value"),
    )


def file_stream(spark: SparkSession, path: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw records stored as Parquet files, read as a stream.

    ``path`` is a folder of record files, or one ``<table>.parquet`` file inside a folder
    (the file source reads folders, so the file is picked out with a name filter).
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not is_directory(spark, path):
        folder, name = posixpath.split(path.rstrip("/"))
        reader = reader.option("pathGlobFilter", name)
        path = folder
    columns = [c.split()[0] for c in SCHEMAS[table].split(", ") if not c.startswith("msg_key")]
    return reader.parquet(path).select(*columns)


def read_event_stream(spark: SparkSession, path: str | None = None, *, topic: str | None = None,
                      bootstrap_servers: str | None = None,
                      max_files_per_trigger: int | None = None, **options: str) -> DataFrame:
    """The activity topic as a stream of raw records, from Kafka or from record files."""
    if bootstrap_servers:
        return kafka_stream(spark, topic or "activities", bootstrap_servers, **options)
    if path is None:
        raise ValueError("give a record path or Kafka servers")
    return file_stream(spark, path, "activity_events", max_files_per_trigger)


def read_control_stream(spark: SparkSession, path: str | None = None, *, topic: str | None = None,
                        bootstrap_servers: str | None = None,
                        max_files_per_trigger: int | None = None, **options: str) -> DataFrame:
    """The control topic as a stream of raw records, from Kafka or from record files."""
    if bootstrap_servers:
        return kafka_stream(spark, topic or "control", bootstrap_servers, **options).drop(
            "topic_partition"
        )
    if path is None:
        raise ValueError("give a record path or Kafka servers")
    return file_stream(spark, path, "control_messages", max_files_per_trigger)
