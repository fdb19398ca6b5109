"""Popularity counts: documents and sites per month, all-time totals and top-k rankings.

Counts are of events, not of distinct users: a repeated line counts again.  Every
count is a ``groupBy`` with a map-side partial aggregate, so a hot site or document
is pre-aggregated in each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docpulse.session import materialize
from docpulse.vocabulary import ENGAGEMENT_CODES, SITE_CODES


def filter_codes(activity: DataFrame, codes: Iterable[int] = ENGAGEMENT_CODES) -> DataFrame:
    """Rows whose numeric ``activity_code`` is one of ``codes``, duplicates kept."""
    return activity.where(F.col("activity_code").isin(list(codes)))


def popular_content(activity: DataFrame, codes: Iterable[int] = ENGAGEMENT_CODES) -> DataFrame:
    """Engagement events per month and document: ``(year_month, node_id, count)``."""
    return filter_codes(activity, codes).groupBy("year_month", "node_id").count()


def popular_sites(activity: DataFrame, codes: Iterable[int] = ENGAGEMENT_CODES) -> DataFrame:
    """Engagement events per month and site: ``(year_month, site_id, count)``."""
    return filter_codes(activity, codes).groupBy("year_month", "site_id").count()


def site_totals(activity: DataFrame, codes: Iterable[int] = SITE_CODES) -> DataFrame:
    """Site-level events per site over all months: ``(site_id, count)``."""
    return filter_codes(activity, codes).groupBy("site_id").count()


def active_users(activity: DataFrame, codes: Iterable[int] = ENGAGEMENT_CODES) -> DataFrame:
    """Distinct users with engagement per month and site: ``(year_month, site_id, users)``.

    Spark plans the distinct count in two aggregations: ``(month, site, user)`` is
    de-duplicated first, partially in every task, so a site with most of the traffic is
    spread over tasks by user before its users are counted.
    """
    return filter_codes(activity, codes).groupBy("year_month", "site_id").agg(
        F.count_distinct("username").alias("users")
    )


def content_type_mix(activity: DataFrame, codes: Iterable[int] = ENGAGEMENT_CODES) -> DataFrame:
    """Engagement per month and content type: ``(year_month, mime_type, count, users)``.

    ``count`` counts events and ``users`` distinct users; an empty content type is its own
    group.  Both are aggregated in one pass with partial aggregation before the shuffle.
    """
    return filter_codes(activity, codes).groupBy("year_month", "mime_type").agg(
        F.count(F.lit(1)).alias("count"), F.count_distinct("username").alias("users")
    )


def content_totals(activity: DataFrame, codes: Iterable[int] = ENGAGEMENT_CODES) -> DataFrame:
    """Engagement events per document over all months: ``(node_id, count)``."""
    return filter_codes(activity, codes).groupBy("node_id").count()


def rank_within(counts: DataFrame, per: str, item: str, k: int | None = None) -> DataFrame:
    """Add ``rank`` (from 1) within each ``per`` group by count descending, then ``item``.

    With ``k`` only ranks up to ``k`` are kept; Spark plans the row-number filter as a
    group limit in every task before the shuffle, so only ``k`` rows per task and group
    move.  Without ``k`` the ranking is distributed (see :func:`distributed_rank`), so a
    large group is never ranked in one task.
    """
    if k is None:
        return distributed_rank(counts, per, item)
    order = Window.partitionBy(per).orderBy(F.col("count").desc(), F.col(item).asc())
    return counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def distributed_rank(counts: DataFrame, per: str, item: str) -> DataFrame:
    """Exact row-number rank within ``per`` by count descending, then ``item``, at any group size.

    Rows are range-partitioned on ``(per, count desc, item)``, so every task holds one
    contiguous slice of the global order.  Rows are numbered within their slice, and each
    slice's first number is the sum of the sizes of the slices of the same group before it.
    The slices are checkpointed: their sizes and their rows must come from the same cut.  The
    slice sizes form a table of at most groups x partitions rows.  ``(per, item)`` must be
    unique, as it is for counts.
    """
    order = [F.col(per).asc(), F.col("count").desc(), F.col(item).asc()]
    sliced = materialize(counts.repartitionByRange(*order).withColumn("_slice", F.spark_partition_id()))
    sizes = sliced.groupBy(per, "_slice").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(per).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(per, "_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy(per, "_slice").orderBy(F.col("count").desc(), F.col(item).asc())
    numbered = sliced.withColumn("_i", F.row_number().over(within))
    return numbered.join(offsets, [per, "_slice"]).select(
        *counts.columns, (F.col("_off") + F.col("_i")).cast("int").alias("rank")
    )


def ranked_content(activity: DataFrame) -> DataFrame:
    """Activity per month and document over all codes, with its rank in the month.

    ``count`` counts rows with a non-null username.
    """
    counts = activity.groupBy("year_month", "node_id").agg(F.count("username").alias("count"))
    return rank_within(counts, "year_month", "node_id").select(
        "year_month", "node_id", "count", "rank"
    )


def top_content(counts: DataFrame, k: int = 10, per: str = "year_month") -> DataFrame:
    """The ``k`` largest counts per month (or window), ties broken by ``node_id``."""
    return rank_within(counts, per, "node_id", k).select(per, "rank", "node_id", "count")


def top_sites(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest sites of each month, ties broken by ``site_id``."""
    return rank_within(counts, "year_month", "site_id", k).select(
        "year_month", "rank", "site_id", "count"
    )


def duplicate_events(activity: DataFrame) -> DataFrame:
    """Event ids that occur on more than one row, with the total number of rows.

    ``total_rows`` is a scalar subquery, evaluated once and inlined, so no row is joined
    to a one-row total.
    """
    per_id = activity.groupBy("event_id").count()
    total = per_id.select(F.sum("count")).scalar()
    return per_id.where(F.col("count") > 1).select(
        "event_id", "count", F.coalesce(total, F.lit(0)).cast("bigint").alias("total_rows")
    )


def stale_content(activity: DataFrame, as_of: datetime, months: int,
                  codes: Iterable[int] = ENGAGEMENT_CODES) -> DataFrame:
    """Documents whose latest engagement is older than ``months`` calendar months before ``as_of``.

    ``as_of`` carries its time zone.  A document engaged with exactly at the cutoff is not stale, and one
    without any engagement is not listed.
    """
    cutoff = pd.Timestamp(as_of) - pd.DateOffset(months=months)
    latest = filter_codes(activity, codes).groupBy("node_id").agg(
        F.max("ts").alias("last_engaged_at"), F.count(F.lit(1)).alias("count")
    )
    return latest.where(F.col("last_engaged_at") < F.lit(cutoff.to_pydatetime()))
