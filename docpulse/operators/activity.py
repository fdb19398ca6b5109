"""Operators over activity from both inputs: month buckets, union and latest action."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNION_COLUMNS = [
    "source", "row_ref", "event_id", "ts", "year_month", "username", "node_id", "site_id",
    "activity_type", "activity_code", "node_type", "mime_type",
]


def _log_ref() -> Column:
    return F.concat_ws(":", F.col("file_name"), F.col("line_no").cast("string"))


def _event_ref() -> Column:
    return F.concat_ws(":", F.col("topic_partition").cast("string"), F.col("msg_offset").cast("string"))


def tag_source(log_rows: DataFrame | None = None, events: DataFrame | None = None) -> list[DataFrame]:
    """Add ``source`` (``log`` or ``events``) and ``row_ref`` (file:line or partition:offset)."""
    out = []
    if log_rows is not None:
        out.append(log_rows.withColumn("source", F.lit("log")).withColumn("row_ref", _log_ref()))
    if events is not None:
        out.append(events.withColumn("source", F.lit("events")).withColumn("row_ref", _event_ref()))
    return out


def bucket_by_month(log_rows: DataFrame, events: DataFrame) -> DataFrame:
    """Month key of every activity row from the exports and from the event stream.

    Log rows carry the month of their own date, event rows the UTC month of their event
    time; a late event keeps its own month.
    """
    frames = [f.select("source", "row_ref", "year_month") for f in tag_source(log_rows, events)]
    return frames[0].unionByName(frames[1])


def union_activities(*frames: DataFrame) -> DataFrame:
    """Bag union of activity frames, columns matched by name, missing columns null."""
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    return out


def union_log_and_events(log_rows: DataFrame, events: DataFrame) -> DataFrame:
    """Export rows and event rows as one activity table with ``source`` and ``row_ref``."""
    tagged = tag_source(log_rows, events)
    log_part = tagged[0].withColumn("activity_type", F.lit(None).cast("string"))
    event_part = tagged[1].withColumn("activity_code", F.lit(None).cast("int"))
    return union_activities(log_part.select(*UNION_COLUMNS), event_part.select(*UNION_COLUMNS))


def user_retention(activity: DataFrame) -> DataFrame:
    """How many of the users who are first active in a month are active in each later one.

    ``(cohort, year_month, cohort_users, active_users)``, a row for each month with new users and calendar
    month from then to the latest one, those without activity too.  Rows without a user are left out.
    """
    # A user has one row, with as many months as the calendar; a cohort after that as well.
    months = activity.where(F.col("username").isNotNull()).groupBy("username").agg(F.collect_set("year_month").alias("months"))
    counts = months.select(F.array_min("months").alias("cohort"), F.explode("months").alias("year_month")).groupBy(
        "cohort", "year_month").count()
    cohorts = counts.groupBy("cohort").agg(
        F.map_from_entries(F.collect_list(F.struct("year_month", "count"))).alias("active"), F.max("year_month").alias("last"))
    latest = F.max("last").over(Window.partitionBy())
    calendar = cohorts.withColumn("latest", latest).select("cohort", "active", F.explode(F.sequence(
        F.to_date("cohort", "yyyyMM"), F.to_date("latest", "yyyyMM"), F.expr("interval 1 month"))).alias("day")
    ).withColumn("year_month", F.date_format("day", "yyyyMM"))
    return calendar.select(
        "cohort", "year_month", F.try_element_at("active", F.col("cohort")).alias("cohort_users"),
        F.coalesce(F.try_element_at("active", F.col("year_month")), F.lit(0)).cast("long").alias("active_users"))


def latest_activity(activity: DataFrame) -> DataFrame:
    """Each user's most recent action on each document.

    The greatest ``ts`` wins, then the greatest ``event_id``, then ``activity_type``; arrival
    order plays no part.  A partial aggregate keeps one row per key in each task, so a hot
    document or user is reduced before the shuffle.
    """
    latest = F.max_by(
        F.struct("activity_type", "event_id", "ts"),
        F.struct("ts", "event_id", "activity_type"),
    )
    return activity.groupBy("node_id", "username").agg(latest.alias("r")).select(
        "node_id", "username",
        F.col("r.activity_type").alias("activity_type"),
        F.col("r.event_id").alias("event_id"),
        F.col("r.ts").alias("ts"),
    )


def write_latest_activity(latest: DataFrame, path: str) -> None:
    """Store the latest actions twice: clustered by document and clustered by user.

    Each copy is range-partitioned and sorted on its lookup key then the other key, so a
    lookup by document or by user reads few row groups, and a user or document with a
    large share of the rows is spread over several tasks.
    """
    latest = latest.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for key, other, name in (("node_id", "username", "by_node"), ("username", "node_id", "by_user")):
            (
                latest.repartitionByRange(key, other)
                .sortWithinPartitions(key, other)
                .write.mode("overwrite")
                .parquet(f"{path}/{name}")
            )
    finally:
        latest.unpersist()
