"""Trending documents: sliding event-time windows of activity counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docpulse.functions.time import epoch_millis, utc_month
from docpulse.operators.popularity import top_content


def trending_content(activity: DataFrame, window: str = "20 seconds", slide: str = "10 seconds",
                     watermark: str | None = None) -> DataFrame:
    """Activity per document in sliding windows ``[start, end)`` aligned to the epoch.

    One row per ``(window_end, node_id)`` with at least one event; ``year_month`` is the UTC
    month of ``window_end - 1 ms``.  An event counts in every window that contains it.  A
    ``watermark`` is only needed on a stream.
    """
    if watermark is not None:
        activity = activity.withWatermark("ts", watermark)
    counts = activity.groupBy(F.window("ts", window, slide).alias("w"), "node_id").count()
    end = F.col("w.end")
    return counts.select(
        utc_month(end - F.expr("INTERVAL 1 MILLISECOND")).alias("year_month"),
        end.alias("window_end"),
        "node_id",
        "count",
    )


def trending_top_nodes(trending: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most active documents of each window, ties broken by ``node_id``."""
    return top_content(trending, k, per="window_end")


def trending_snapshots(trending: DataFrame) -> DataFrame:
    """One dashboard message per window with every document's count, ordered by node id.

    ``value`` is ``{"l":[{"yearmonth":..,"timestamp":<epoch ms>,"nodeid":..,"count":..}]}``.
    """
    entry = F.struct(
        F.col("node_id").alias("k"),
        F.struct(
            F.col("year_month").alias("yearmonth"),
            epoch_millis(F.col("window_end")).alias("timestamp"),
            F.col("node_id").alias("nodeid"),
            F.col("count").alias("count"),
        ).alias("v"),
    )
    per_window = trending.groupBy("window_end").agg(F.sort_array(F.collect_list(entry)).alias("e"))
    return per_window.select(
        "window_end",
        F.to_json(F.struct(F.transform("e", lambda x: x["v"]).alias("l"))).alias("value"),
    )
