"""Sites by month: stored counts with new events added, and growing membership."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docpulse.functions.time import utc_month
from docpulse.vocabulary import JOINED

SITE_KEY = ["year_month", "site_id"]


def stored_site_counts(history: DataFrame) -> DataFrame:
    """One row per ``(year_month, site_id)``: the newest write, ties to the larger count.

    Idempotent: folding the result again changes nothing.
    """
    newest = F.max_by(
        F.struct("count", "written_at"), F.struct("written_at", "count")
    )
    return history.groupBy(*SITE_KEY).agg(newest.alias("r")).select(
        *SITE_KEY, F.col("r.count").alias("count"), F.col("r.written_at").alias("written_at")
    )


def stored_counts(existing: DataFrame) -> DataFrame:
    """The stored count per key: the largest count among its rows (counts only grow)."""
    return existing.groupBy(*SITE_KEY).agg(F.max("count").alias("stored"))


def merge_site_counts(delta: DataFrame, existing: DataFrame) -> DataFrame:
    """New totals of the sites touched by ``delta``: delta events plus the stored count.

    Keys absent from the delta are not returned; rows with a null site are ignored.
    """
    counts = delta.where(F.col("site_id").isNotNull()).groupBy(*SITE_KEY).agg(
        F.count(F.lit(1)).alias("n")
    )
    return counts.join(stored_counts(existing), SITE_KEY, "left").select(
        *SITE_KEY, (F.col("n") + F.coalesce(F.col("stored"), F.lit(0))).cast("bigint").alias("count")
    )


def member_growth(decoded: DataFrame) -> DataFrame:
    """New members and the running total per month and site, from decoded events.

    A user joins a site once, at the earliest event for it.  Events need no document; those without a site,
    a user or a time are left out.
    """
    joins = decoded.where((F.col("status") == "ok") & (F.col("activity_type") == JOINED)).dropna(
        subset=["site_id", "username", "event_ms"])
    first = joins.groupBy("site_id", "username").agg(F.min("event_ms").alias("ms"))
    monthly = first.groupBy(utc_month(F.timestamp_millis("ms")).alias("year_month"), "site_id").agg(
        F.count(F.lit(1)).alias("new_members"))
    # One row per site and month: a site's window holds as many rows as months.
    so_far = Window.partitionBy("site_id").orderBy("year_month")
    return monthly.withColumn("total_members", F.sum("new_members").over(so_far))
