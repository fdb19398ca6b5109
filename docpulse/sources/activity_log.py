"""Monthly activity exports: tab-separated lines in, typed activity rows and rejects out.

An export line has nine fields: date (``yyyyMMdd``), time (``HH:mm:ss``), event id,
username, numeric activity code, site id, node id, node type and content type.  Line 0
of a file is normally a header.  Each line is validated on its own, so a file that
spans two months, or a month split over two files, needs no special handling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docpulse.vocabulary import LOG_HEADER_FIRST_FIELD, LOG_NAME_PATTERN

LOG_FIELD_COUNT = 9

_DATE = r"^[0-9]{8}\z"
_CODE = r"^-?[0-9]+\z"
_TIME = r"^([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])\z"


def read_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the export files in ``folder``, for :func:`read_activity_log` and :func:`log_rejects`.

    A line ends only at a line feed.  ``line_no`` is null, as large files are read in pieces.  A filter on
    ``file_name`` keeps other files from being opened.
    """
    # Spark gives the name as in a URL, where a plus sign stands for itself.
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    return spark.read.option("lineSep", "\n").text(folder).select(
        name.alias("file_name"), F.lit(None).cast("int").alias("line_no"),
        F.col("value").alias("line"),
    )


def _field(i: int) -> Column:
    return F.col("fields")[i]


def _classified(lines: DataFrame, name_contains: str) -> DataFrame:
    """Lines of matching files with their fields and a reject reason (null when accepted)."""
    # The fields come out of a generator, so the header and reason filters stay above it and
    # the optimizer cannot copy the split into every pushed-down predicate; the file-name
    # filter still reaches the Parquet scan.
    split = lines.where(F.col("file_name").contains(name_contains)).select(
        "file_name", "line_no", "line",
        F.inline(F.array(F.struct(F.split(F.col("line"), "\t", -1).alias("fields")))),
    )
    date_ok = _field(0).rlike(_DATE) & F.try_to_date(_field(0), "yyyyMMdd").isNotNull()
    code_ok = _field(4).rlike(_CODE) & F.expr("try_cast(fields[4] AS INT)").isNotNull()
    reason = (
        F.when(F.size("fields") != LOG_FIELD_COUNT, F.lit("field_count"))
        .when(~F.coalesce(date_ok, F.lit(False)), F.lit("bad_date"))
        .when(~F.coalesce(code_ok, F.lit(False)), F.lit("bad_code"))
    )
    return (
        split.where(_field(0) != LOG_HEADER_FIRST_FIELD)
        .withColumn("reason", reason)
    )


def _event_time() -> Column:
    """Date and time in UTC; midnight when the time field is not exactly ``HH:mm:ss``."""
    day = F.to_date(_field(0), "yyyyMMdd")
    time = _field(1)
    good = time.rlike(_TIME)
    hour = F.when(good, F.substring(time, 1, 2).cast("int")).otherwise(0)
    minute = F.when(good, F.substring(time, 4, 2).cast("int")).otherwise(0)
    second = F.when(good, F.substring(time, 7, 2).cast("int")).otherwise(0)
    return F.make_timestamp(
        F.year(day), F.month(day), F.dayofmonth(day), hour, minute, second, F.lit("UTC")
    )


def read_activity_log(lines: DataFrame, name_contains: str = LOG_NAME_PATTERN) -> DataFrame:
    """Accepted activity rows of the export lines ``(file_name, line_no, line)``.

    Only files whose name contains ``name_contains`` are read.  Headers are dropped and
    invalid lines are left to :func:`log_rejects`.  Fields are copied untrimmed.
    """
    rows = _classified(lines, name_contains).where(F.col("reason").isNull())
    return rows.select(
        "file_name",
        "line_no",
        _field(2).alias("event_id"),
        _event_time().alias("ts"),
        F.substring(_field(0), 1, 6).alias("year_month"),
        _field(3).alias("username"),
        _field(4).cast("int").alias("activity_code"),
        _field(5).alias("site_id"),
        _field(6).alias("node_id"),
        _field(7).alias("node_type"),
        _field(8).alias("mime_type"),
    )


def log_rejects(lines: DataFrame, name_contains: str = LOG_NAME_PATTERN) -> DataFrame:
    """Export lines of matching files that are neither headers nor valid rows, with the reason.

    ``reason`` is the first check that fails: ``field_count`` (not nine fields),
    ``bad_date`` (first field not a ``yyyyMMdd`` date) or ``bad_code`` (fifth field not an
    optionally negative integer that fits 32 bits).
    """
    return (
        _classified(lines, name_contains)
        .where(F.col("reason").isNotNull())
        .select("file_name", "line_no", "reason", "line")
    )
