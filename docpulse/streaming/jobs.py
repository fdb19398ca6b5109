"""Live jobs over the activity and control topics.

Every job takes a streaming frame of raw records, result folders and a durable
checkpoint folder, and returns the started ``StreamingQuery``.  The batch operators do
the work inside ``foreachBatch``.  ``foreachBatch`` runs a batch at least once, so each
job writes in a way that a replayed batch id cannot double: rows go to the batch's own
``batch_id`` partition (replaced on replay), or are merged into a keyed table with an
idempotent fold (max, newest-wins), or are counted in Spark's checkpointed state.

A micro-batch has as many partitions as its source has splits (one per Kafka topic partition,
one per file), often far fewer than the cluster's cores; handlers that decode payloads spread
such small batches over all cores first.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docpulse.functions.ids import strip_version_suffix
from docpulse.functions.time import utc_month
from docpulse.operators import activity as act
from docpulse.operators import content as ct
from docpulse.operators import entities as en
from docpulse.operators import events as ev
from docpulse.operators import interest as gi
from docpulse.operators import ratings as rt
from docpulse.operators import sites
from docpulse.operators import text as tx
from docpulse.operators import trending as tr
from docpulse.operators.control import decode_control_commands
from docpulse.session import materialize, spread_small_input
from docpulse.sources import sinks
from docpulse.sources.folded import FoldedTable
from docpulse.vocabulary import DEFAULT_WEIGHTS, TRAINING_TYPES

ACTIVITY_SCHEMA = (
    "topic_partition int, msg_offset bigint, event_id string, ts timestamp, year_month string, "
    "username string, node_id string, site_id string, activity_type string, node_type string, "
    "mime_type string, paths array<string>"
)
RATINGS_SCHEMA = (
    "year_month string, activity_type string, username string, node_id string, rating double, "
    "ts timestamp"
)
LATEST_SCHEMA = "node_id string, username string, activity_type string, event_id string, ts timestamp"
SITE_COUNTS_SCHEMA = "year_month string, site_id string, count bigint"
EDGE_SCHEMA = "year_month string, username string, node_id string"


def _start(df: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None],
           trigger: dict | None, name: str, output_mode: str = "append") -> StreamingQuery:
    writer = (
        df.writeStream.queryName(name)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
    )
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()


def _send(messages: DataFrame, kafka: dict | None) -> None:
    """Send the ``value`` column to Kafka without a key (at least once, like any Kafka sink)."""
    if not kafka:
        return
    options = dict(kafka)
    topic = options.pop("topic")
    out = messages.select(F.lit(topic).alias("topic"), "value")
    sinks.publish(out, "kafka", **options)


def start_record_copy(raw: DataFrame, out: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Copy raw topic records to a Parquet table, exactly once per record.

    The file sink commits each batch under the checkpoint, so a restart resumes after
    the last committed batch and never writes a record twice.
    """
    return (
        raw.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
        .start()
    )


def start_activity_feed(raw: DataFrame, out: str, checkpoint: str, shape: str = "whole",
                        trigger: dict | None = None, sink_format: str = "parquet",
                        **sink_options: str) -> StreamingQuery:
    """Mirror every topic record, undecoded, to the dashboard feed with a null key.

    With ``sink_format='kafka'`` the feed is a Kafka topic (give ``topic`` and
    ``kafka.bootstrap.servers``); otherwise it is a table at ``out``.
    """
    feed = ev.activity_feed(raw, shape).withColumn("key", F.lit(None).cast("string"))
    writer = feed.writeStream.option("checkpointLocation", checkpoint).trigger(
        **(trigger or {"processingTime": "10 seconds"})
    )
    if sink_format == "kafka":
        return writer.format("kafka").options(**sink_options).start()
    return writer.format(sink_format).options(**sink_options).option("path", out).start()


def start_event_ingest(raw: DataFrame, activity_out: str, rejects_out: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Decode the activity topic into the activity table, quarantining bad records.

    Each batch is decoded once; the decoded rows are kept for the batch's two outputs, which
    go to their own ``batch_id`` partition of both tables, so a replay replaces, never appends.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = ev.decode_events(spread_small_input(batch), keep=("arrived_at", "value")).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        try:
            activity = ev.normalize_activities(ev.resolve_node_ids(decoded.drop("arrived_at", "value")))
            sinks.write_batch(activity, activity_out, batch_id)
            sinks.write_batch(ev.rejects_of_decoded(decoded), rejects_out, batch_id)
        finally:
            decoded.unpersist()

    return _start(raw, checkpoint, handle, trigger, "event_ingest")


def ratings_table(path: str) -> FoldedTable:
    """The live ratings: of each rating, the latest time."""
    return FoldedTable(path, RATINGS_SCHEMA, rt.merge_ratings)


def start_ratings(raw: DataFrame, ratings_out: str, checkpoint: str, weights=DEFAULT_WEIGHTS,
                  trigger: dict | None = None) -> StreamingQuery:
    """Keep the implicit ratings current: one row per rating key, latest time.

    Each batch adds its own ratings to :func:`ratings_table` and rewrites nothing.  The current rows are
    the same whatever the batch boundaries, record order or replays.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        activity = ev.activities_from_records(spread_small_input(batch), rt.RATED_COLUMNS)
        ratings_table(ratings_out).add(rt.build_ratings(activity, weights), batch_id)

    return _start(raw, checkpoint, handle, trigger, "ratings")


def site_counts_table(path: str) -> FoldedTable:
    """The live site counts: of each site and month, the largest, as they only grow."""
    return FoldedTable(path, SITE_COUNTS_SCHEMA, lambda rows: rows.groupBy(*sites.SITE_KEY).agg(F.max("count").alias("count")))


def start_site_counts(raw: DataFrame, stored: DataFrame, counts_out: str, checkpoint: str,
                      trigger: dict | None = None, spread: int | None = None) -> StreamingQuery:
    """Keep monthly interest counts per site current, seeded by the stored counts.

    The running count lives in Spark's checkpointed state (one row per month and site),
    so a restart neither loses nor double-counts a batch.  Each batch adds the sites that it changed,
    with the stored count included, to :func:`site_counts_table`.  With ``spread`` the records are
    spread round-robin over that many tasks before decoding.
    """
    if spread:
        raw = raw.repartition(spread)
    interest = ev.interesting_events(ev.activities_from_records(raw, [*sites.SITE_KEY, "activity_type"]))
    counts = (
        interest.where(F.col("site_id").isNotNull())
        .groupBy("year_month", "site_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    seed = sites.stored_counts(stored)

    def handle(batch: DataFrame, batch_id: int) -> None:
        current = batch.join(seed, sites.SITE_KEY, "left").select(
            *sites.SITE_KEY,
            (F.col("n") + F.coalesce(F.col("stored"), F.lit(0))).cast("bigint").alias("count"),
        )
        site_counts_table(counts_out).add(current, batch_id)

    return _start(counts, checkpoint, handle, trigger, "site_counts", output_mode="update")


# Folders that each copy of the latest actions is split into.
LATEST_BUCKETS = 32


def latest_activity_tables(path: str, buckets: int = LATEST_BUCKETS) -> dict[str, FoldedTable]:
    """The live latest actions, stored by document (``node_id``) and by user (``username``).

    A bucket of a table holds all actions on some documents, or of some users; see :func:`bucket_of`.
    """
    def fold_for(key: str) -> Callable[[DataFrame], DataFrame]:
        return lambda rows: act.latest_activity(rows).withColumn("bucket", bucket_of(F.col(key), buckets))

    return {key: FoldedTable(f"{path}/{name}", f"{LATEST_SCHEMA}, bucket int", fold_for(key), "bucket")
            for key, name in (("node_id", "by_node"), ("username", "by_user"))}


def bucket_of(key: Column, buckets: int = LATEST_BUCKETS) -> Column:
    """The bucket of a document or user in its copy of the latest actions."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def start_latest_activity(raw: DataFrame, out: str, checkpoint: str, buckets: int = LATEST_BUCKETS,
                          trigger: dict | None = None) -> StreamingQuery:
    """Keep each user's most recent action on each document current, for lookups by document or by user.

    An event that arrives late never replaces a later action, and a replayed batch changes nothing.  Both
    copies get every batch; after a failure between the two, the replay completes the second.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        latest = materialize(act.latest_activity(ev.activities_from_records(
            spread_small_input(batch), ["node_id", "username", "activity_type", "event_id", "ts"])))
        for table in latest_activity_tables(out, buckets).values():
            table.add(latest, batch_id)

    return _start(raw, checkpoint, handle, trigger, "latest_activity")


def start_trending(raw: DataFrame, snapshots_out: str, checkpoint: str,
                   window: str = "20 seconds", slide: str = "10 seconds",
                   watermark: str = "20 seconds", trigger: dict | None = None,
                   kafka: dict | None = None, spread: int | None = None,
                   counts_out: str | None = None) -> StreamingQuery:
    """Sliding per-document counts on event time, one snapshot message per closed window.

    Windows close when the watermark passes their end; later events for a closed window
    are dropped.  Each batch's snapshots go to its own ``batch_id`` partition and, with
    ``kafka`` (``topic`` and ``kafka.bootstrap.servers``), to a Kafka topic without a key.
    With ``counts_out`` the counts of the closed windows are stored there first, a row for each window
    and document.  With ``spread`` the records are spread round-robin over that many tasks before decoding.
    """
    if spread:
        raw = raw.repartition(spread)
    activity = ev.activities_from_records(raw, ["ts", "node_id"])
    counts = tr.trending_content(activity, window, slide, watermark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if counts_out:
            batch = materialize(batch)
            sinks.write_batch(batch, counts_out, batch_id)
        snapshots = materialize(tr.trending_snapshots(batch))
        sinks.write_batch(snapshots, snapshots_out, batch_id)
        _send(snapshots, kafka)

    return _start(counts, checkpoint, handle, trigger, "trending", output_mode="append")


class LiveEdges:
    """The user-document edges of each month, stored by document and by user in buckets.

    A batch looks up the edges of a few documents and users, and opens only their buckets.
    """

    def __init__(self, path: str, buckets: int = 32) -> None:
        self.buckets = buckets
        self.tables = {key: FoldedTable(f"{path}/{name}", f"{EDGE_SCHEMA}, part string", self._fold_for(key), "part")
                       for key, name in (("node_id", "by_node"), ("username", "by_user"))}

    def _part(self, key: str) -> Column:
        bucket = F.pmod(F.xxhash64(key), F.lit(self.buckets))
        return F.concat_ws("-", F.coalesce("year_month", F.lit("none")), bucket)

    def _fold_for(self, key: str) -> Callable[[DataFrame], DataFrame]:
        return lambda rows: gi.user_node_edges(rows).withColumn("part", self._part(key))

    def add(self, edges: DataFrame, batch_id: int) -> None:
        for table in self.tables.values():
            table.add(edges, batch_id)

    def of(self, wanted: DataFrame, key: str) -> DataFrame:
        """Edges of the months and documents (``key='node_id'``) or users (``'username'``) in ``wanted``."""
        wanted = wanted.select("year_month", key).distinct()
        parts = {part for (part,) in wanted.select(self._part(key)).distinct().toLocalIterator()}
        return self.tables[key].read(wanted.sparkSession, parts).join(
            wanted, ["year_month", key], "left_semi").select(*gi.EDGE_COLUMNS)


def start_related_nodes(raw: DataFrame, edges_out: str, messages_out: str, checkpoint: str,
                        k: int = 10, trigger: dict | None = None, kafka: dict | None = None,
                        min_users: int = 3) -> StreamingQuery:
    """Per batch of interest events: add the edges, then publish up to ``k`` related documents.

    Edges go to :class:`LiveEdges`.  Paths lead from the batch's documents to their users and on to the
    documents of these, so a batch reads the edges of the documents and users that it touches, not those
    of its months.  The message goes to the batch's partition of ``messages_out`` and, with ``kafka``,
    to a Kafka topic without a key.
    """
    edges = LiveEdges(edges_out)

    def handle(batch: DataFrame, batch_id: int) -> None:
        delta = materialize(
            ev.interesting_events(ev.activities_from_records(
                spread_small_input(batch), [*gi.EDGE_COLUMNS, "activity_type"])).select(*gi.EDGE_COLUMNS)
        )
        if delta.isEmpty():
            return
        edges.add(delta, batch_id)
        starts = materialize(gi.path_starts(delta, edges.of(delta, "node_id")))
        theirs = materialize(edges.of(starts, "username"))
        targets = gi.popular_targets(theirs, edges.of(theirs, "node_id"), min_users)
        message = materialize(gi.ends_of_paths(starts, targets, k))
        sinks.write_batch(message, messages_out, batch_id)
        _send(message, kafka)

    return _start(raw, checkpoint, handle, trigger, "related_nodes")


def start_retrain_on_command(control: DataFrame, ratings_path: str, models_out: str,
                             runs_out: str, checkpoint: str,
                             train: Callable[[DataFrame, str], DataFrame],
                             trigger: dict | None = None) -> StreamingQuery:
    """Retrain the recommender when a batch of control records holds a retrain command.

    The model is trained once per batch, on the ratings of the month of the batch's latest
    retrain command, by ``train(ratings, model_path)``, which returns the grid report.
    ``ratings_path`` is the :func:`ratings_table`, which need not exist yet.  One run row per retrain
    goes to ``runs_out``; if ``train`` finds too few ratings (a ``ValueError``), the row has the reason
    and no model.  Other commands are ignored.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        latest = (
            decode_control_commands(batch)
            .where(F.col("action") == "retrain")
            .agg(F.max("arrived_at").alias("at"))
            .select(utc_month(F.col("at")).alias("m"))
            .first()
        )
        if latest is None or latest["m"] is None:
            return
        month = latest["m"]
        ratings = rt.select_ratings(ratings_table(ratings_path).read(spark, {month}), month, TRAINING_TYPES)
        model_path = f"{models_out}/batch_id={batch_id}"
        try:
            report = train(ratings, model_path)
        except ValueError as reason:
            # Too few ratings for a model.  The run is on record and the job goes on.
            failed = spark.range(1).select(F.lit(month).alias("year_month"), F.lit(str(reason)).alias("reason"))
            sinks.write_batch(failed, runs_out, batch_id)
            return
        run = report.where(F.col("chosen")).select(
            F.lit(month).alias("year_month"), "rank", "reg_param", "max_iter", "validation_rmse",
            F.lit(model_path).alias("model_path"),
        )
        sinks.write_batch(run, runs_out, batch_id)

    return _start(control, checkpoint, handle, trigger, "retrain")


def start_entity_extraction(raw: DataFrame, content: Callable[[], DataFrame], gazetteer: DataFrame, out: str,
                            checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """For updated documents: fetch current content, extract text, tag entities, store, notify.

    ``content`` opens the stored versions; it is called for each batch, so versions that were
    stored after the job started are found.  Per batch, under ``out``: ``updates`` (each update's status: ok, missing, unsupported
    or failed), ``processed`` (each processed document version), ``mentions_by_node`` and
    ``mentions_by_type`` (the mentions, clustered by document and by type) and
    ``notices`` (one ``{"nodeId": ...}`` per processed document, even with no mentions),
    all in the batch's ``batch_id`` partition.  :func:`current_mentions` folds them so
    that a document's newest version replaces the others, and its latest processing earlier ones.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        updates = materialize(ev.content_updates(ev.activities_from_records(spread_small_input(batch))))
        if updates.isEmpty():
            return
        lookups = updates.select(strip_version_suffix(F.col("node_id")).alias("node_id"))
        latest = ct.latest_versions_of(content(), lookups)
        attached = materialize(ct.attach_content(updates, latest).drop("content"))
        found = attached.where(F.col("status") == "found").select("node_id").distinct()
        docs = latest.join(found, "node_id", "left_semi")
        converted = materialize(ct.extract_text(docs))
        statuses = attached.join(
            converted.select("node_id", "node_version", F.col("status").alias("text_status")),
            ["node_id", "node_version"], "left",
        ).select(
            "topic_partition", "msg_offset", "node_id",
            F.when(F.col("status") == "missing", F.lit("missing"))
            .when(F.col("text_status") == "ok", F.lit("ok"))
            .otherwise(F.col("text_status")).alias("status"),
        )
        sinks.write_batch(statuses, f"{out}/updates", batch_id)
        sinks.write_batch(converted.select("node_id", "node_version", "status"), f"{out}/processed", batch_id)
        texts = converted.where(F.col("status") == "ok")
        mentions = materialize(en.tag_entities(tx.tokenize(texts), gazetteer))
        # Range partitioning on the full sort key keeps a large type (or document) from
        # landing in one task; each task writes one sorted key range.
        by_node = ["node_id", "node_version", "begin_offset"]
        by_type = ["entity_type", "node_id", "node_version", "begin_offset"]
        sinks.write_batch(mentions.repartitionByRange(*by_node), f"{out}/mentions_by_node", batch_id, by_node)
        sinks.write_batch(mentions.repartitionByRange(*by_type), f"{out}/mentions_by_type", batch_id, by_type)
        notices = converted.select(F.to_json(F.struct(F.col("node_id").alias("nodeId"))).alias("value"))
        sinks.write_batch(notices, f"{out}/notices", batch_id)

    return _start(raw, checkpoint, handle, trigger, "entity_extraction")


def current_mentions(spark: SparkSession, out: str) -> DataFrame:
    """Mentions in the newest processed version of each document, from its latest processing batch."""
    processed = sinks.read_or_empty(
        spark, f"{out}/processed", "node_id string, node_version int, status string, batch_id bigint"
    )
    mentions = sinks.read_or_empty(spark, f"{out}/mentions_by_node", f"{en.MENTION_SCHEMA}, batch_id bigint")
    newest = processed.groupBy("node_id").agg(F.max(F.struct("node_version", "batch_id")).alias("last")).select(
        "node_id", "last.*")
    return mentions.join(newest, ["node_id", "node_version", "batch_id"], "left_semi").select(
        *en.MENTION_COLUMNS
    )


def run_until_done(query: StreamingQuery) -> None:
    """Wait for a query started with an ``availableNow`` or ``once`` trigger to finish."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
