"""Exact duplicates: documents whose texts are the same bytes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docpulse.llm.tables import read


def find_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          keep: Callable[[Column], Column] = F.max,
                          digest: Callable[[Column], Column] = F.md5) -> DataFrame:
    """``(<id_col>, keep_id, group_size, kept, text_sha256)`` for each row of ``docs``.

    Texts are grouped by a 128-bit ``digest`` and, inside a digest, by their bytes, so texts
    that only share the digest stay apart.  Each task first folds its own copies of a text
    into one row, so a text that fills a third of the corpus crosses the network once per task.
    ``keep`` picks the id that stays in a group: ``F.max`` the largest, ``F.min`` the smallest.

    A null text is an empty one.  Repeated rows count each in ``group_size`` and share the
    value of ``kept``.  A row without an id is never kept if its group has an id; a group
    without any id keeps all its rows.  Other columns are not read.
    """
    rows = docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text")).select(
        "id", "text", digest(F.col("text")).alias("digest"), F.sha2("text", 256).alias("text_sha256"))
    groups = (
        rows.groupBy("digest", "text", "text_sha256")
        .agg(keep(F.col("id")).alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1").drop("text")
    )
    # Groups are found by their bytes above; the second digest only leads each row to its group.
    return rows.drop("text").join(groups, ["digest", "text_sha256"], "left").select(
        F.col("id").alias(id_col),
        F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("group_size").isNull() | F.col("id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256",
    )


def one_of_each_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     digest: Callable[[Column], Column] = F.md5) -> DataFrame:
    """The rows of ``docs`` without exact copies, grouped as in :func:`find_exact_duplicates`.

    Of the rows with a text, the one with the largest id stays; of those that share this id too,
    the one with the largest other values.  So of equal rows one stays, and a text that stands
    once stays even if its id repeats.  A row without an id stays only if no copy has one.
    A null text is an empty one.
    """
    # The text itself is the key of its group, so it is not carried a second time.
    others = [docs[c] for c in docs.columns if c not in (id_col, text_col)]
    others = [F.struct(*others).alias("others")] if others else []
    text = F.coalesce(docs[text_col], F.lit(""))
    row = F.struct(docs[id_col].alias("id"), docs[text_col].isNotNull().alias("has_text"), *others)
    groups = docs.select(digest(text).alias("digest"), text.alias("text"), row.alias("row")).groupBy(
        "digest", "text").agg(F.max("row").alias("row"))
    special = {id_col: F.col("row.id"), text_col: F.when(F.col("row.has_text"), F.col("text"))}
    return groups.select(*[(special[c] if c in special else F.col("row.others").getField(c)).alias(c) for c in docs.columns])


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """For every document, which of its exact copies stays: the one with the largest id."""
    return find_exact_duplicates(read(spark, root, "documents"))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each text, as :func:`one_of_each_text` picks it."""
    return one_of_each_text(docs)
