"""Token totals by source, language and tokenizer, kept current by signed changes.

A ledger is a folder of three tables.  ``changes`` has signed rows for single documents: a new
document adds its count, a deleted one takes it back, and a revised one does both.  ``deltas``
has their sums for each batch, so totals are read without the documents.  ``commits`` names
the batches that count.  All tables are only appended to: a batch that stops half-way leaves
rows that no commit names, and a batch that is committed again changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docpulse.llm.byte_bpe import LibraryEncoder, WordEncoder, encoded, tokenizer_file
from docpulse.llm.tables import read
from docpulse.session import materialize, run_dir

GROUP = ["source", "lang", "tokenizer"]
TABLES = {
    "changes": "doc_id bigint, source string, lang string, tokenizer string, documents bigint, tokens bigint, attempt string",
    "deltas": "source string, lang string, tokenizer string, documents bigint, tokens bigint, attempt string",
    "commits": "batch string, attempt string, committed_at timestamp",
}


def count_tokens(docs: DataFrame, tokenizer: str, version: str) -> DataFrame:
    """``docs (doc_id, source, lang, text)`` with ``tokenizer`` (``version``) and ``tokens``.

    ``tokenizer`` is the content of a byte-level BPE tokenizer file.  A null text has no tokens.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = LibraryEncoder(tokenizer)
        encoder = WordEncoder(library, library.special)
        for about, ids in encoded(batches, encoder):
            doc_id, source, lang = about.flatten()
            yield pa.RecordBatch.from_pydict({
                "doc_id": doc_id, "source": source, "lang": lang,
                "tokenizer": pa.array([version] * len(ids), pa.string()),
                "tokens": pa.array([len(i) for i in ids], pa.int64())})

    return docs.select(F.struct("doc_id", "source", "lang").alias("about"), "text").mapInArrow(
        run, "doc_id long, source string, lang string, tokenizer string, tokens long")


def committed(spark: SparkSession, ledger: str, table: str) -> DataFrame:
    """Rows of a ledger table that belong to committed batches."""
    commits = spark.read.schema(TABLES["commits"]).parquet(f"{ledger}/commits")
    counted = commits.groupBy("batch").agg(F.min_by("attempt", F.struct("committed_at", "attempt")).alias("attempt"))
    return spark.read.schema(TABLES[table]).parquet(f"{ledger}/{table}").join(counted, "attempt", "left_semi")


def commit_batch(ledger: str, batch: str, counts: DataFrame, deleted: DataFrame | None = None) -> bool:
    """Bring the totals of ``ledger`` up to date with a batch of changes; false if it already was.

    ``counts (doc_id, source, lang, tokenizer, tokens)`` has new and revised documents,
    ``deleted (doc_id)`` those that are gone.  A document in both is new.  Of rows that repeat a
    document and tokenizer, the one with the most tokens counts.  Documents without an id are
    counted each and can't be revised.  Null sources and languages are groups of their own.
    """
    spark = counts.sparkSession
    for table, schema in TABLES.items():
        empty = spark.createDataFrame([], schema)
        empty.write.mode("ignore").parquet(f"{ledger}/{table}")
    if spark.read.schema(TABLES["commits"]).parquet(f"{ledger}/commits").where(F.col("batch") == batch).take(1):
        return False
    attempt = uuid.uuid4().hex
    # Several reads follow; the numbers are small, counting the tokens again is not.
    counts = materialize(counts)
    named = counts.where("doc_id is not null").groupBy("doc_id", "tokenizer").agg(
        F.max(F.struct("tokens", "source", "lang")).alias("last")
    ).select("doc_id", "last.source", "last.lang", "tokenizer", "last.tokens")
    new = named.unionByName(counts.where("doc_id is null").select(named.columns)).withColumn("documents", F.lit(1))
    stored, revised = committed(spark, ledger, "changes"), counts.select("doc_id", "tokenizer")
    replaced = stored.join(revised, ["doc_id", "tokenizer"], "left_semi")
    if deleted is not None:
        gone = stored.join(deleted, "doc_id", "left_semi")
        replaced = replaced.unionByName(gone.join(revised, ["doc_id", "tokenizer"], "left_anti"))
    old = replaced.groupBy("doc_id", *GROUP).agg(
        (-F.sum("documents")).alias("documents"), (-F.sum("tokens")).alias("tokens")).where("documents <> 0")
    new.unionByName(old).withColumn("attempt", F.lit(attempt)).write.mode("append").parquet(f"{ledger}/changes")
    spark.read.schema(TABLES["changes"]).parquet(f"{ledger}/changes").where(F.col("attempt") == attempt).groupBy(
        *GROUP, "attempt").agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")
                               ).write.mode("append").parquet(f"{ledger}/deltas")
    spark.range(1).select(F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt"),
                          F.current_timestamp().alias("committed_at")).write.mode("append").parquet(f"{ledger}/commits")
    return True


def token_totals(spark: SparkSession, ledger: str) -> DataFrame:
    """``(source, lang, tokenizer, documents, tokens)`` over all committed batches."""
    return committed(spark, ledger, "deltas").groupBy(*GROUP).agg(
        F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents <> 0")


def corpus_token_totals(spark: SparkSession, root: str) -> DataFrame:
    """Token totals of all documents by source, language and tokenizer, through a new ledger."""
    ledger = run_dir(spark, "token-totals")
    commit_batch(ledger, "documents", count_tokens(read(spark, root, "documents"), tokenizer_file(), "byte_bpe_50k"))
    return token_totals(spark, ledger)
