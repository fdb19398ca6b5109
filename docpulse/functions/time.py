"""Time expressions that give the same answer whatever the session time zone is."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_month(ts: Column) -> Column:
    """Month key ``yyyyMM`` of an instant, in UTC."""
    # Dates have no zone, so a clock change in the session's zone can't move them.
    day = F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
    return F.date_format(day, "yyyyMM")


def utc_text(ts: Column) -> Column:
    """An instant in UTC as ``yyyy-MM-ddTHH:mm:ss``."""
    seconds = F.unix_seconds(ts)
    day = F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))
    clock = [F.lpad(F.floor(F.pmod(seconds, F.lit(86400)) / unit % size).cast("string"), 2, "0")
             for unit, size in ((3600, 24), (60, 60), (1, 60))]
    return F.concat(day.cast("string"), F.lit("T"), F.concat_ws(":", *clock))


def epoch_millis(ts: Column) -> Column:
    """Milliseconds since 1970-01-01 UTC."""
    return F.unix_millis(ts)
