"""A web archive that stores each payload once.

The archive is two Parquet tables.  ``payloads`` has one row for each distinct payload under
its SHA-256 digest.  ``headers`` has one row for each record, with the exact bytes of the WARC
and HTTP headers and the digest of the payload they belong to.  ``restore_records`` joins them
to the original records, and ``export_warc`` writes these as ordinary WARC files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docpulse.llm.tables import read
from docpulse.session import run_dir

LINE = "\r\n"
# Shorter payloads are not worth a reference; their records are complete each.
LEAST_REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def fields(*lines: Column | str | None) -> Column:
    """Header lines and the blank line after them; a null column leaves its line out."""
    return F.concat(F.concat_ws(LINE, *[F.lit(x) if isinstance(x, str) else x for x in lines]), F.lit(LINE * 2))


def archive_pages(pages: DataFrame, folder: str, date: str, least: int = LEAST_REVISIT_BYTES) -> None:
    """Write a record for each of ``pages (page_id, url, html)`` to a new archive in ``folder``.

    Of the pages with the same payload of at least ``least`` bytes, the one with the smallest
    id is a response and the others are revisits that refer to it.  ``date`` is the capture
    time for the headers.  A null html is an empty payload, a null url is left out of the
    header.  Rows that repeat a page are records of their own.  A page without an id is a
    revisit if a page with an id has its payload, and else a response.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")).withColumn(
        "digest", F.sha2("payload", 256))
    # Each task keeps one copy of a payload before the shuffle.
    first = F.min(F.struct(F.col("page_id").isNull().alias("unnamed"), "page_id", "payload"))
    rows.groupBy("digest").agg(first.alias("first")).select(
        "digest", "first.page_id", "first.payload").write.parquet(f"{folder}/payloads")
    stored = pages.sparkSession.read.parquet(f"{folder}/payloads").select("digest", F.col("page_id").alias("first_id"))
    known = rows.select("page_id", "url", "digest", F.length("payload").alias("size")).join(stored, "digest")
    revisit = (F.col("size") >= least) & F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    http = fields("HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8",
                  F.concat(F.lit("Content-Length: "), F.col("size")))
    block = F.octet_length("http") + F.when(F.col("revisit"), 0).otherwise(F.col("size"))
    warc = fields(
        "WARC/1.1",
        F.concat(F.lit("WARC-Type: "), F.when(F.col("revisit"), "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("none")), F.lit(">")),
        F.when(F.col("revisit"), F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("first_id"), F.lit(">"))),
        F.when(F.col("revisit"), F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
        f"WARC-Date: {date}",
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"\s", "%20")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        "Content-Type: application/http; msgtype=response",
        F.concat(F.lit("Content-Length: "), block))
    known.withColumn("revisit", revisit).withColumn("http", http).select(
        "page_id", "digest", F.concat(warc, F.col("http")).alias("header")).write.parquet(f"{folder}/headers")


def restore_records(spark: SparkSession, folder: str) -> DataFrame:
    """``(page_id, header, payload, record)`` of every record of the archive in ``folder``.

    ``payload`` is the full payload, of a revisit too; ``record`` has the bytes of the WARC
    record without the two line ends after it.  A stored payload that does not match its digest
    fails the job.
    """
    payloads = spark.read.parquet(f"{folder}/payloads").select("digest", F.when(
        F.sha2("payload", 256) == F.col("digest"), F.col("payload")
    ).otherwise(F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))).cast("binary")).alias("payload"))
    header = F.col("header").cast("binary")
    return spark.read.parquet(f"{folder}/headers").join(payloads, "digest").select(
        "page_id", "header", "payload",
        F.when(header_field("WARC-Type") == "revisit", header).otherwise(F.concat(header, F.col("payload"))).alias("record"))


def header_field(name: str) -> Column:
    """The value of a field of the column ``header``, or an empty string."""
    return F.regexp_extract("header", rf"(?m)^{name}: ([^\r\n]*)", 1)


def read_records(records: DataFrame) -> DataFrame:
    """What the bytes of each WARC record in ``records (record, payload)`` say.

    Returns ``(page_id, payload_bytes, payload_digest, record_type, refers_to)``.  The payload
    is the one in the record; only that of a revisit, which has none, is taken from ``payload``.
    """
    def page(field: str) -> Column:
        return F.nullif(F.regexp_extract(header_field(field), r"urn:page:(-?\d+)", 1), F.lit("")).cast("long")

    # The WARC header and the HTTP header each end with a blank line.
    header = F.substring_index(F.col("record").cast("string"), LINE * 2, 2)
    parts = records.select("record", "payload", header.alias("header"))
    inside = F.substr("record", F.octet_length("header") + 2 * len(LINE) + 1)
    content = F.when(header_field("WARC-Type") == "revisit", F.col("payload")).otherwise(inside)
    return parts.select(
        page("WARC-Record-ID").alias("page_id"), F.length(content).cast("long").alias("payload_bytes"),
        F.sha2(content, 256).alias("payload_digest"), header_field("WARC-Type").alias("record_type"),
        page("WARC-Refers-To").alias("refers_to"))


def export_warc(spark: SparkSession, folder: str, path: str) -> None:
    """Write the records of the archive in ``folder`` to ``path`` as gzipped WARC files."""
    # Spark ends each row with the separator, which is how a WARC record ends.
    restore_records(spark, folder).select(F.col("record").cast("string")).write.option(
        "lineSep", LINE * 2).option("compression", "gzip").text(path)


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, read the archive back, and say what became of each page."""
    folder = run_dir(spark, "web-archive")
    date = spark.sql("select date_format(current_timestamp(), \"yyyy-MM-dd'T'HH:mm:ss'Z'\")").first()[0]
    archive_pages(read(spark, root, "pages"), folder, date)
    return read_records(restore_records(spark, folder))
