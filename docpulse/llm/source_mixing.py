"""Mixing sources to target weights, by thresholds on document hashes.

Each source gets a number of words to give.  Whole passes over the source are taken first;
the rest comes from its documents in the order of their hashes, each taken if it still fits.
The first document that does not fit is found from sums of words by hash bucket: the bucket in
which the running sum passes the target is cut into finer buckets, and so on.  From there on
only smaller documents fit, and the search goes on with these.  The documents of a source are
never sorted as a whole, and choosing one needs only its own row and a few numbers of its source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docpulse.llm.tables import read
from docpulse.session import broadcast_if_small, materialize

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
# Each step cuts a bucket into 2^STEP_BITS; after all steps a bucket holds one document.
STEP_BITS = 12
STEPS = 4
END = 1 << STEP_BITS * STEPS
# So many documents after one that does not fit are tried one by one before the next search.
NEXT = 200
# One row per source is broadcast up to this many sources; beyond, Spark joins by shuffle.
BROADCAST_SOURCES = 100_000
BROADCAST_REPEATED = 1_000_000


def document_hash(id_col: Column, text_col: Column) -> Column:
    """A fixed number of ``STEP_BITS * STEPS`` bits for a document."""
    return F.shiftrightunsigned(F.xxhash64(id_col, text_col), 64 - STEP_BITS * STEPS)


def word_count(text_col: Column) -> Column:
    return F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """``(source, source_size, target)``: the words that each source is to give.

    The sources, in order of code points and null last, have the ``weights`` in turn.  They
    divide ``share`` times all words by weight.  None gives more than ``most`` times its
    words; what it can't give is divided among the others.
    """
    in_order, all_rows = Window.orderBy(F.col("source").asc_nulls_last()), Window.partitionBy()
    by_limit = Window.orderBy("limit_by_weight", "turn").rowsBetween(Window.unboundedPreceding, -1)
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(in_order)
    weighed = sources.withColumn("turn", turn).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("turn") - 1, len(weights)) + 1).cast("int"))
    ).withColumn("limit_by_weight", most * F.col("source_size") / F.col("weight"))
    # Sources reach their limits in this order; the rest then shares what is left.
    level = (
        (share * F.sum("source_size").over(all_rows) - F.coalesce(most * F.sum("source_size").over(by_limit), F.lit(0)))
        / (F.sum("weight").over(all_rows) - F.coalesce(F.sum("weight").over(by_limit), F.lit(0)))
    )
    return weighed.withColumn("level", level).select(
        "source", "source_size",
        F.least(most * F.col("source_size"), F.max("level").over(all_rows) * F.col("weight")).alias("target"))


def fits(words: Column, at: Column) -> Column:
    """Whether a document of ``words`` with the hash ``at`` is within the ``limits`` of its source."""
    return F.forall("limits", lambda limit: (at < limit["begin"]) | (words <= limit["most"]))


def size_limits(units: DataFrame, targets: DataFrame) -> DataFrame:
    """How to choose documents of each source: ``targets`` with ``passes``, ``limits``, ``also``.

    ``units (source, hash, words)`` are the documents with words.  One is taken ``passes``
    times, and once more if it is within all ``limits`` or its hash is ``also``.  A limit
    ``(begin, most)`` says how many words a document may have from the hash ``begin`` on.  When
    no document fits any more, ``also`` is the one that comes nearest to the target, if any does.
    """
    def limit(begin: Column, most: Column) -> Column:
        return F.array(F.struct(begin.cast("long").alias("begin"), most.cast("double").alias("most")))

    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    about = ["source", "source_size", "target", "passes"]
    state = materialize(targets.withColumn("passes", passes.cast("int")).withColumn(
        "missing", (F.col("target") - F.col("passes") * F.col("source_size")).cast("double")
    ).select(*about, "missing", F.lit(0).cast("long").alias("begin"), limit(F.lit(0), F.col("missing")).alias("limits")))
    rows = units.withColumnRenamed("source", "of")

    def with_state(condition: Column) -> DataFrame:
        return rows.join(broadcast_if_small(state, BROADCAST_SOURCES), F.col("of").eqNullSafe(F.col("source")) & condition)

    while True:
        # Find the first document from ``begin`` on that does not fit, and move there.
        state = state.withColumn("at", F.when(F.col("begin") < END, 0).otherwise(END).cast("long"))
        for step in range(STEPS):
            shift = STEP_BITS * (STEPS - step - 1)
            inside = F.shiftright("hash", shift + STEP_BITS) == F.shiftright("at", shift + STEP_BITS)
            small = F.col("words") <= F.element_at("limits", -1)["most"]
            buckets = with_state(inside & (F.col("hash") >= F.col("begin")) & small).groupBy(
                "source", F.shiftright("hash", shift).alias("bucket")
            ).agg(F.sum("words").alias("words"), F.first("missing").alias("missing"))
            running = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
            passed = F.struct("bucket", (F.col("running") - F.col("words")).alias("taken"))
            found = buckets.withColumn("running", running).groupBy("source").agg(
                F.min(F.when(F.col("running") > F.col("missing"), passed)).alias("passed"), F.sum("words").alias("all")
            ).withColumnRenamed("source", "of")
            # Without such a bucket, all of the documents fit.
            state = materialize(state.join(found, F.col("of").eqNullSafe(F.col("source")), "left").select(
                *about, (F.col("missing") - F.coalesce("passed.taken", "all", F.lit(0))).alias("missing"), "begin", "limits",
                F.coalesce(F.shiftleft("passed.bucket", shift), F.when(F.col("all").isNotNull() | (F.lit(step) == 0), END), "at")
                .cast("long").alias("at")))
        state = state.withColumn("limits", F.when(
            F.col("begin") < END, F.concat("limits", limit(F.col("at"), F.col("missing")))).otherwise(F.col("limits")))

        # Few documents are left to find as a rule: try the next ones in turn.
        in_order = Window.partitionBy("source").orderBy("hash")
        following = with_state((F.col("hash") >= F.col("at")) & (F.col("words") <= F.col("missing"))).select(
            "source", "hash", "words", F.row_number().over(in_order).alias("turn")
        ).where(F.col("turn") <= NEXT).groupBy("source").agg(
            F.sort_array(F.collect_list(F.struct("hash", "words"))).alias("next")).withColumnRenamed("source", "of")

        def take(so_far: Column, doc: Column) -> Column:
            missing, limits = so_far["missing"], so_far["limits"]
            taken = doc["words"] <= missing
            known = doc["words"] > F.element_at(limits, -1)["most"]
            return F.struct(
                F.when(taken, missing - doc["words"]).otherwise(missing).alias("missing"),
                F.when(taken | known, limits).otherwise(F.concat(limits, limit(doc["hash"], missing))).alias("limits"))

        tried = F.aggregate(F.coalesce("next", F.array().cast("array<struct<hash:bigint,words:bigint>>")),
                            F.struct("missing", "limits"), take)
        begin = F.when(F.size("next") == NEXT, F.element_at("next", -1)["hash"] + 1).otherwise(END).cast("long")
        state = materialize(state.join(following, F.col("of").eqNullSafe(F.col("source")), "left").select(
            *about, begin.alias("begin"), tried.alias("tried")
        ).select(*about, "tried.missing", "begin", F.when(
            F.col("begin") < END, F.concat("tried.limits", limit(F.col("begin"), F.col("tried.missing")))
        ).otherwise(F.col("tried.limits")).alias("limits")))
        if not state.where(F.col("begin") < END).take(1):
            break

    gap = F.abs(F.col("words") - F.col("missing"))
    nearest = with_state((gap < F.col("missing")) & ~fits(F.col("words"), F.col("hash"))).groupBy("source").agg(
        F.min(F.struct(gap.alias("gap"), "hash")).alias("best")).withColumnRenamed("source", "of")
    return materialize(state.join(nearest, F.col("of").eqNullSafe(F.col("source")), "left").select(
        *about, "limits", F.col("best.hash").alias("also")))


def document_sizes(docs: DataFrame, id_col: str, source_col: str, text_col: str) -> DataFrame:
    return docs.select(
        docs[id_col].alias("id"), docs[source_col].alias("source"),
        word_count(docs[text_col]).alias("size"),
        document_hash(docs[id_col], docs[text_col]).alias("hash"))


def with_copies(rows: DataFrame, sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """``rows (source, hash, size, ...)`` with ``copies``, how often the mix of ``sizes`` takes each.

    The numbers of their source are added too.
    """
    # Rows with the same hash are taken together or not at all.
    units = materialize(sizes.where("size > 0").groupBy("source", "hash").agg(
        F.sum("size").alias("words"), F.count("*").alias("rows")))
    rule = size_limits(units.drop("rows"), source_targets(sizes, weights, share, most)).withColumnRenamed("source", "of")
    repeated = units.where("rows > 1").select(F.col("source").alias("source_of"), F.col("hash").alias("same"), "words")
    words = F.coalesce("words", "size")
    # Empty documents are taken up to the first document that did not fit.
    more = F.when(words > 0, fits(words, F.col("hash")) | F.coalesce(F.col("hash") == F.col("also"), F.lit(False))
                  ).otherwise(F.col("hash") < F.col("limits")[1]["begin"])
    return rows.join(
        broadcast_if_small(repeated, BROADCAST_REPEATED),
        (F.col("hash") == F.col("same")) & F.col("source").eqNullSafe(F.col("source_of")), "left"
    ).join(broadcast_if_small(rule, BROADCAST_SOURCES), F.col("source").eqNullSafe(F.col("of"))).withColumn(
        "copies", F.col("passes") + more.cast("int"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: float = 2,
                id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """``(<id_col>, size, source_size, target, taken)`` for each row of ``docs``.

    ``size`` is the document's number of words, ``target`` the words its source is to give
    and ``taken`` the words that the mix takes of the document, counting each time it is taken.
    Which documents are taken depends on their ids and texts alone, so reruns agree.

    A null text has no words and a null source is a source.  Repeated rows and rows without an
    id are documents of their own; equal ones are taken equally often.  Other columns are not
    read.
    """
    sizes = materialize(document_sizes(docs, id_col, source_col, text_col))
    return with_copies(sizes, sizes, weights, share, most).select(
        F.col("id").alias(id_col), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words taken of every document when all sources are mixed by weight."""
    return mix_sources(read(spark, root, "documents"))


def repeat_by_mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The mixed corpus: each document as many times as the mix takes it."""
    sizes = materialize(document_sizes(docs, "doc_id", "source", "text"))
    rows = docs.select(F.struct("*").alias("doc"), docs["source"], word_count(docs["text"]).alias("size"),
                       document_hash(docs["doc_id"], docs["text"]).alias("hash"))
    times = F.explode(F.array_repeat(F.lit(1), F.col("copies")))
    return with_copies(rows, sizes, WEIGHTS, 1.5, 2).select("doc", times).select("doc.*")
