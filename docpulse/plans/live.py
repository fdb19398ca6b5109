"""Live jobs run to the end of their input, for replays and reports.

Each function takes ``(spark, root)``, streams the raw topic table of ``root`` through
the live job with an ``availableNow`` trigger into a fresh folder under the session's
shared folder, and returns the job's result table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docpulse.operators import entities as en
from docpulse.operators import ratings as rt
from docpulse.operators import recommend as rec
from docpulse.session import materialize, run_dir
from docpulse.sources import sinks, tables
from docpulse.streaming import jobs
from docpulse.streaming.source import read_control_stream, read_event_stream

_TO_END = {"availableNow": True}

# Live results that equal a batch query over the same records.
READ_EVENT_STREAM_SQL = (
    "SELECT topic_partition, msg_offset, timezone('UTC', arrived_at) AS arrived_at, value FROM activity_events"
)
ACTIVITY_FEED_JOB_SQL = "SELECT topic_partition, msg_offset, value FROM activity_events"


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_event_stream(spark, tables.table_path(root, tables.ACTIVITY_EVENTS))


def _spread(spark: SparkSession, root: str) -> int | None:
    """Cores to spread the replayed records over, when the table scans as fewer splits."""
    cores = spark.sparkContext.defaultParallelism
    splits = tables.activity_events(spark, root).rdd.getNumPartitions()
    return cores if splits < cores else None


def read_event_stream_table(spark: SparkSession, root: str) -> DataFrame:
    """Every record of the activity topic, copied through the stream."""
    out = run_dir(spark, "event-stream")
    jobs.run_until_done(jobs.start_record_copy(_events(spark, root), f"{out}/records",
                                               f"{out}/checkpoint", _TO_END))
    return spark.read.schema(tables.SCHEMAS[tables.ACTIVITY_EVENTS]).parquet(f"{out}/records").select(
        "topic_partition", "msg_offset", "arrived_at", "value"
    )


def activity_feed_job(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard feed: every record's payload, unchanged."""
    out = run_dir(spark, "activity-feed")
    jobs.run_until_done(jobs.start_activity_feed(_events(spark, root), f"{out}/feed",
                                                 f"{out}/checkpoint", trigger=_TO_END))
    return spark.read.schema("topic_partition int, msg_offset bigint, value string, key string").parquet(
        f"{out}/feed"
    ).select("topic_partition", "msg_offset", "value")


def live_event_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """The canonical activity table built by the live ingestion job."""
    out = run_dir(spark, "event-ingest")
    jobs.run_until_done(jobs.start_event_ingest(_events(spark, root), f"{out}/activity",
                                                f"{out}/rejects", f"{out}/checkpoint", _TO_END))
    columns = [c.split()[0] for c in jobs.ACTIVITY_SCHEMA.split(", ")]
    return sinks.read_or_empty(spark, f"{out}/activity", jobs.ACTIVITY_SCHEMA).select(*columns)


def live_ratings_table(spark: SparkSession, root: str, out: str) -> str:
    """Run the live ratings job over the activity topic into ``out``; returns the table path."""
    path = f"{out}/ratings"
    jobs.run_until_done(jobs.start_ratings(_events(spark, root), path, f"{out}/ratings-checkpoint",
                                           trigger=_TO_END))
    return path


def live_ratings_job(spark: SparkSession, root: str) -> DataFrame:
    """The implicit-ratings table kept current by the live ratings job."""
    path = live_ratings_table(spark, root, run_dir(spark, "live-ratings"))
    return jobs.ratings_table(path).read(spark).select(*rt.RATING_COLUMNS)


def live_site_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly interest counts per site, seeded by the stored counts."""
    out = run_dir(spark, "site-counts")
    query = jobs.start_site_counts(_events(spark, root), tables.site_count_history(spark, root),
                                   f"{out}/counts", f"{out}/checkpoint", _TO_END,
                                   spread=_spread(spark, root))
    jobs.run_until_done(query)
    return jobs.site_counts_table(f"{out}/counts").read(spark).select("year_month", "site_id", "count")


def live_latest_activity_job(spark: SparkSession, root: str) -> DataFrame:
    """Each user's most recent action on each document, from the copy stored by document."""
    out = run_dir(spark, "latest-activity")
    jobs.run_until_done(jobs.start_latest_activity(_events(spark, root), f"{out}/latest", f"{out}/checkpoint",
                                                   trigger=_TO_END))
    return jobs.latest_activity_tables(f"{out}/latest")["node_id"].read(spark).drop("bucket")


def live_trending_job(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot messages of the closed 20-second trending windows."""
    out = run_dir(spark, "trending")
    jobs.run_until_done(jobs.start_trending(_events(spark, root), f"{out}/snapshots",
                                            f"{out}/checkpoint", trigger=_TO_END,
                                            spread=_spread(spark, root)))
    return sinks.read_or_empty(
        spark, f"{out}/snapshots", "window_end timestamp, value string, batch_id bigint"
    ).select("window_end", "value")


def live_related_nodes_job(spark: SparkSession, root: str) -> DataFrame:
    """The related-documents message published for each batch of interest events."""
    out = run_dir(spark, "related-nodes")
    jobs.run_until_done(jobs.start_related_nodes(_events(spark, root), f"{out}/edges",
                                                 f"{out}/messages", f"{out}/checkpoint",
                                                 trigger=_TO_END))
    return sinks.read_or_empty(
        spark, f"{out}/messages", "nodes array<string>, value string, batch_id bigint"
    ).select("batch_id", "nodes", "value")


def _train(ratings: DataFrame, path: str) -> DataFrame:
    splits = materialize(rt.split_ratings(ratings))
    encoded, users, items = rt.encode_ids(splits)
    return rec.train_recommender(materialize(encoded), users, items, path)


def command_retrain_job(spark: SparkSession, root: str) -> DataFrame:
    """Retrain runs triggered by the control topic, on the live ratings table."""
    out = run_dir(spark, "retrain")
    ratings_path = live_ratings_table(spark, root, out)
    control = read_control_stream(spark, tables.table_path(root, tables.CONTROL_MESSAGES))
    jobs.run_until_done(jobs.start_retrain_on_command(
        control, ratings_path, f"{out}/models", f"{out}/runs", f"{out}/retrain-checkpoint",
        _train, trigger=_TO_END,
    ))
    return sinks.read_or_empty(
        spark, f"{out}/runs",
        "year_month string, rank int, reg_param double, max_iter int, validation_rmse double, "
        "model_path string, reason string, batch_id bigint",
    )


def entity_extraction_job(spark: SparkSession, root: str) -> DataFrame:
    """Current entity mentions of every updated, stored document."""
    out = run_dir(spark, "entities")
    query = jobs.start_entity_extraction(
        _events(spark, root), lambda: tables.content_store(spark, root), tables.gazetteer(spark, root),
        out, f"{out}/checkpoint", trigger=_TO_END,
    )
    jobs.run_until_done(query)
    return jobs.current_mentions(spark, out).select(*en.MENTION_COLUMNS)

