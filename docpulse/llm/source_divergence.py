"""How far the words of each source of a corpus are from those of other sources of its language.

Terms are cut out of the bytes of a text with one translation: letters become lower case and
everything between words a space, so that the rest is a split.  Tasks count the terms of each
document and add them up by source before anything is shuffled.  All later arithmetic is on
whole numbers, so results do not depend on the order of sums.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docpulse.llm.tables import read
from docpulse.session import run_dir

# Letters in lower case and all bytes of other characters stay; ASCII's other characters are blank.
LETTERS = bytes(b if b >= 0x80 else ord(chr(b).lower()) if chr(b).isalpha() else 0x20 for b in range(256))
PIECE_BYTES = 1 << 20
TERMS_HELD = 500_000
CELLS_AT_ONCE = 1_000_000
# Chances are whole numbers of this part of one.
UNIT = 1_000_000_000


def pieces(text: bytes) -> Iterator[bytes]:
    """``text`` with blanks between its terms, cut at blanks into pieces of about a megabyte."""
    text, begin = text.translate(LETTERS), 0
    while begin < len(text):
        end = text.find(b" ", begin + PIECE_BYTES)
        end = len(text) if end < 0 else end
        yield text[begin:end]
        begin = end


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(lang, source, term, documents, count)`` summed over many documents of a task.

    A row without a term names each group and has its number of documents.
    """
    documents: dict[tuple[str, str], Counter] = defaultdict(Counter)
    repeats: dict[tuple[str, str], Counter] = defaultdict(Counter)

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), found in documents.items():
            n, more = np.fromiter(found.values(), np.int64, len(found)), repeats[lang, source]
            terms = [None if t is None else t.decode("utf-8", "replace") for t in found]
            yield pa.RecordBatch.from_pydict({
                "lang": [lang] * len(n), "source": [source] * len(n), "term": pa.array(terms, pa.string()),
                "documents": n, "count": n + np.fromiter((more[t] for t in found), np.int64, len(n))})
        documents.clear()
        repeats.clear()

    for batch in batches:
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
            own = Counter()
            for piece in pieces(text):
                own.update(piece.split())
            group = documents[lang, source]
            group.update(own.keys())
            group[None] += 1
            # Most terms of a document stand in it once, so only the others are added one by one.
            more = repeats[lang, source]
            for term, n in own.items():
                if n > 1:
                    more[term] += n - 1
        if sum(map(len, documents.values())) > TERMS_HELD:
            yield from rows()
    yield from rows()


def chances(counts: np.ndarray, totals: np.ndarray, terms: int) -> np.ndarray:
    """Smoothed chances of terms that stand ``counts`` times among ``totals``, in whole units."""
    left, out = counts + 2, np.zeros(np.broadcast(counts, totals).shape, np.int64)
    # Digit by digit, so that counts of any corpus fit.
    for _ in range(len(str(UNIT)) - 1):
        left = left * 10
        out = out * 10 + left // (totals + 2 * terms)
        left = left % (totals + 2 * terms)
    return out + 1


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def count_corpus_terms(docs: DataFrame, folder: str, least_documents: int) -> tuple[DataFrame, DataFrame]:
    """Terms in at least ``least_documents`` documents of their language, with their counts; and all groups.

    Returns ``(lang, term, found)``, a row for each term with ``(source, count)`` pairs in ``found``,
    and ``(lang, source)``.  Both are stored in ``folder``.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select(F.coalesce("lang", F.lit("")), F.coalesce("source", F.lit("")), text).mapInArrow(
        count_terms, "lang string, source string, term string, documents long, count long")
    # One shuffle serves both groupings; a term has a row for each task and source at most.
    rows.repartition("lang", "term").groupBy("lang", "term", "source").agg(
        F.sum("documents").alias("documents"), F.sum("count").alias("count")
    ).groupBy("lang", "term").agg(
        F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "count")).alias("found")
    ).where(F.col("term").isNull() | (F.col("documents") >= least_documents)).write.parquet(folder)
    stored = docs.sparkSession.read.parquet(folder)
    groups = stored.where("term is null").select("lang", F.inline("found")).select("lang", "source")
    return stored.where("term is not null").select("lang", "term", "found"), groups


def compare(batches: Iterator[pa.RecordBatch], groups: dict[str, dict[str, int]], sizes: dict[str, int],
            top: int) -> Iterator[pd.DataFrame]:
    """Distances summed over the terms of a task: part ``pair``; and terms that may be leading: ``term``.

    ``groups`` has the number of words of each source by language, ``sizes`` the number of terms.
    A task holds a number for each two sources of a language, as many as the result has.
    """
    sums = {}
    for batch in batches:
        of_lang = pd.Series(batch["lang"].to_pylist())
        for lang, rows in of_lang.groupby(of_lang).groups.items():
            sources = {source: k for k, source in enumerate(groups[lang])}
            totals, n = np.array([*groups[lang].values()], np.int64), len(sources)
            between = sums.setdefault(lang, np.zeros((n, n), np.int64))
            for begin in range(0, len(rows), max(1, CELLS_AT_ONCE // n)):
                part = batch.take(pa.array(rows[begin:begin + max(1, CELLS_AT_ONCE // n)]))
                found = part["found"]
                pairs = found.flatten()
                counts = np.zeros((len(part), n), np.int64)
                counts[np.repeat(np.arange(len(part)), found.value_lengths()),
                       [sources[s] for s in pairs.field("source").to_pylist()]] = pairs.field("count")
                p = chances(counts, totals, sizes[lang])
                for k in range(n):
                    between[k, k + 1:] += distance(p[:, k + 1:], p[:, k, None]).sum(0)
                q = chances(counts.sum(1), totals.sum(), sizes[lang])[:, None]
                value = np.where((counts > 0) & (p > q), distance(p, q), -1)
                # Ties with the last leading term go on too; their order is decided later.
                last = np.partition(value, -top, axis=0)[-top] if len(value) > top else np.full(n, -1)
                at, source = np.nonzero((value >= 0) & (value >= last))
                yield pd.DataFrame({"lang": lang, "source": np.array([*sources], object)[source], "part": "term",
                                    "item": part["term"].to_numpy(False)[at], "value": value[at, source]})
    for lang, between in sums.items():
        names, (a, b) = np.array([*groups[lang]], object), np.triu_indices(len(between), 1)
        for one, other in ((a, b), (b, a)):
            yield pd.DataFrame({"lang": lang, "source": names[one], "part": "pair", "item": names[other], "value": between[a, b]})


def source_divergence(docs: DataFrame, folder: str, least_documents: int = 10, top: int = 10) -> DataFrame:
    """``(lang, source, part, item, value, rank)``: what sets each source of a language apart.

    Part ``pair`` has the distance to every other source of the language; part ``term`` the ``top``
    terms that the source uses more than the language as a whole.  Only terms in ``least_documents``
    documents of the language count.  Ranks are by falling value, then by item.

    ``docs`` has ``lang``, ``source`` and ``text``; nulls are empty strings.  Rows that repeat count
    each.  A source without terms is compared too.  ``folder`` gets the term counts.
    """
    terms, groups = count_corpus_terms(docs, folder, least_documents)
    counts = terms.select("lang", F.inline("found")).groupBy("lang", "source").agg(F.sum("count").alias("count"))
    # A number for each source, where the result has a row for each two of them.
    words: dict[str, dict[str, int]] = defaultdict(dict)
    for row in groups.join(counts, ["lang", "source"], "left").na.fill(0).orderBy("lang", "source").toLocalIterator():
        words[row["lang"]][row["source"]] = row["count"]
    words, sizes = dict(words), dict(terms.groupBy("lang").count().toLocalIterator())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in compare(batches, words, sizes, top):
            yield pa.RecordBatch.from_pandas(rows, schema, preserve_index=False)

    schema = pa.schema([("lang", pa.string()), ("source", pa.string()), ("part", pa.string()), ("item", pa.string()), ("value", pa.int64())])
    found = terms.mapInArrow(run, "lang string, source string, part string, item string, value long")
    others = groups.join(groups.select("lang", F.col("source").alias("item")), "lang").where("source <> item").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value"))
    # A language without terms has no distances yet; its sources are all alike.
    total = found.unionByName(others).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return total.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= top))


def corpus_divergence(spark: SparkSession, root: str) -> DataFrame:
    """The distances between the sources of each language in the documents, and their leading terms."""
    return source_divergence(read(spark, root, "documents"), f"{run_dir(spark, 'source-divergence')}/terms")
