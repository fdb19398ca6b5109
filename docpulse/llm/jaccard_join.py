"""Similarity join of documents on their sets of word n-grams, exact at any size.

Two documents are linked when the Jaccard similarity of their shingle sets reaches a
threshold.  The join runs in four steps, none of which meets all pairs of anything:

1. ``shingle_statistics`` counts, for every document, the shingles that no other document
   has.  A document with too many of them cannot reach the threshold with any other.
2. Documents with equal sets are represented by the one with the smallest id.
3. ``candidate_groups`` puts the rest into groups.  Linked documents always share one of the
   rarest shingles of each (the prefix that the threshold leaves), so they are in one group.
4. ``search_block`` finds the links inside a group by T-occurrence search over inverted
   lists.  The short lists are merged, the long ones are only probed for what the merge
   found (DivideSkip).  Groups larger than a block are searched block against block.

Shingles are 64-bit hashes of word hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docpulse.llm.components import connected_components
from docpulse.llm.tables import read
from docpulse.llm.words import SpanHasher, Words, chunks, find_words, mix
from docpulse.session import broadcast_if_small, materialize

# Shingles that a task sends to the frequency count at once.
SHINGLES_PER_BATCH = 2_000_000
BLOCK_DOCUMENTS = 1000
# Ids of candidates are broadcast up to this many rows (8 MB); beyond, Spark joins by shuffle.
BROADCAST_ROWS = 1_000_000


def needed_overlap(size: int | np.ndarray, percent: int) -> int | np.ndarray:
    """The least overlap with which a set of ``size`` reaches ``percent`` with any other set."""
    return (percent * size + 99) // 100


def shingle_sets(words: Words, n: int) -> list[np.ndarray]:
    """The sorted distinct shingles of each text: of ``n`` words, or of all words if fewer."""
    h = words.hashes()
    grams = h[:max(0, len(h) - n + 1)]
    for k in range(1, n):
        grams = mix(grams) + h[k:len(grams) + k]
    grams = mix(grams)
    sets = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= n:
            own = np.sort(grams[a:b - n + 1])
            sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        elif b > a:
            sets.append(np.array([xxhash.xxh3_64_intdigest(h[a:b].tobytes(), seed=b - a)], np.uint64))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def read_sets(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Ids and shingle sets of the documents ``(id, text)`` of a task, a few megabytes at a time."""
    hasher = SpanHasher()
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        texts = batch.column(1).cast(pa.binary()).to_pylist()
        for a, b in chunks(texts):
            yield ids[a:b], shingle_sets(find_words(texts[a:b], hasher, lower=True), n)


def shingle_statistics(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """``(id, n_shingles, same_set, candidate)`` for each row of ``docs (id, text)``.

    ``same_set`` is equal for equal sets.  ``candidate`` is false only where the document has
    so many shingles of its own that no other document can reach ``percent``.

    Each task sends its shingles as packed arrays to one bucket per shuffle partition.  A
    shingle that repeats inside a task is sent once, so a phrase found in every document
    costs one value per task.  The buckets answer with counts, not with shingles.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 32
        ids, sets, held, sent = [], [], 0, 0

        def pack() -> pa.RecordBatch:
            sizes = np.array([len(s) for s in sets], np.int64)
            flat = np.concatenate(sets)
            owner = np.repeat(np.arange(len(sets)), sizes)
            order = np.argsort(flat, kind="stable")
            flat, owner = flat[order], owner[order]
            starts = np.flatnonzero(np.concatenate([[True], flat[1:] != flat[:-1]])[:len(flat)])
            once = np.diff(np.append(starts, len(flat))) == 1
            flat, owner = flat[starts], np.where(once, owner[starts], -1)
            # The high bits choose the bucket and the low ones are sent.  Two shingles that agree
            # in both only make a document a candidate that need not be one.
            bucket = (((flat >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)).astype(np.int64)
            # Owners in order take little room when Spark compresses the shuffle.
            order = np.argsort(bucket * (len(sets) + 1) + owner + 1, kind="stable")
            flat, owner, bucket = flat[order].astype(np.uint32), owner[order].astype(np.int32), bucket[order]
            cuts = np.searchsorted(bucket, np.arange(buckets + 1))
            prints = b"".join(xxhash.xxh3_128_digest(s.tobytes()) for s in sets)
            about = [np.concatenate(ids).astype(np.int64).tobytes(), sizes.tobytes(), prints]
            rows = list(zip(cuts[:-1].tolist(), cuts[1:].tolist()))
            return pa.RecordBatch.from_pydict({
                "bucket": pa.array(range(buckets), pa.int32()),
                "batch": pa.array([task + sent] * buckets, pa.int64()),
                "shingles": pa.array([flat[a:b].tobytes() for a, b in rows], pa.binary()),
                "owners": pa.array([owner[a:b].tobytes() for a, b in rows], pa.binary()),
                "ids": pa.array([about[0]] + [b""] * (buckets - 1), pa.binary()),
                "sizes": pa.array([about[1]] + [b""] * (buckets - 1), pa.binary()),
                "prints": pa.array([about[2]] + [b""] * (buckets - 1), pa.binary()),
            })

        for some_ids, some_sets in read_sets(batches, n):
            ids.append(some_ids)
            sets += some_sets
            held += sum(map(len, some_sets))
            if held >= SHINGLES_PER_BATCH:
                yield pack()
                ids, sets, held, sent = [], [], 0, sent + 1
        if sets:
            yield pack()

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        shingles = [np.frombuffer(x, np.uint32) for x in rows["shingles"]]
        flat = np.concatenate(shingles)
        order = np.argsort(flat)
        ordered = flat[order]
        differs = np.concatenate([[True], ordered[1:] != ordered[:-1], [True]])[:len(flat) + 1]
        alone = np.zeros(len(flat), bool)
        alone[order] = differs[:-1] & differs[1:] if len(flat) else False
        own, at = [], 0
        for x, sent in zip(rows["owners"], shingles):
            owners = np.frombuffer(x, np.int32)
            owners = owners[alone[at:at + len(sent)] & (owners >= 0)]
            own.append(owners.tobytes())
            at += len(sent)
        return rows[["batch", "ids", "sizes", "prints"]].assign(own=own)

    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        about = rows.loc[rows["ids"].str.len().idxmax()]
        ids = np.frombuffer(about["ids"], np.int64)
        sizes = np.frombuffer(about["sizes"], np.int64)
        own = np.zeros(len(ids), np.int64)
        for x in rows["own"]:
            own += np.bincount(np.frombuffer(x, np.int32), minlength=len(ids))
        prints = [about["prints"][k:k + 16] for k in range(0, 16 * len(ids), 16)]
        return pd.DataFrame({
            "id": ids, "n_shingles": sizes, "same_set": prints,
            "candidate": (sizes > 0) & (sizes - own >= needed_overlap(sizes, percent)),
        })

    packed = docs.where("id is not null").mapInArrow(
        send, "bucket int, batch long, shingles binary, owners binary, ids binary, sizes binary, prints binary")
    counted = packed.groupBy("bucket").applyInPandas(
        count, "batch long, ids binary, sizes binary, prints binary, own binary")
    return counted.groupBy("batch").applyInPandas(
        answer, "id long, n_shingles long, same_set binary, candidate boolean")


def candidate_groups(shingles: DataFrame, percent: int) -> DataFrame:
    """``(node, component)``: groups of the documents ``(id, shingles)`` that may be linked.

    Shingles are ordered by the number of documents that have them, then by value.  The
    first ``size - needed + 1`` of each document hold one that a linked document has among
    its own first ones.  Shingles of a single document come first and link nothing.
    """
    each = shingles.select("id", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    shared = each.groupBy("shingle").agg(F.count("*").alias("found")).where("found > 1")
    ranked = (
        each.join(shared, "shingle").groupBy("id", "size")
        .agg(F.sort_array(F.collect_list(F.struct("found", "shingle"))).alias("ranked"))
    )
    needed = F.ceil(percent * F.col("size") / 100)
    firsts = materialize(ranked.select(
        "id", F.explode(F.slice("ranked", 1, F.greatest(
            F.lit(0), F.size("ranked") - needed + 1).cast("int"))).alias("first")
    ).select("id", "first.shingle"))
    lowest = firsts.groupBy("shingle").agg(F.min("id").alias("lowest"))
    return connected_components(
        firsts.join(lowest, "shingle").select(F.col("id").alias("a"), F.col("lowest").alias("b")))


def search_block(index: list[np.ndarray], queries: list[np.ndarray], percent: int,
                 group: np.ndarray, index_at: np.ndarray, query_at: np.ndarray) -> list[tuple[int, int]]:
    """Links between the sets ``index`` and ``queries`` that connect two groups.

    ``group`` holds the group of every set, and ``index_at`` and ``query_at`` the places of
    both lists in it; it is updated.  A link inside a group changes nothing and is not looked
    for.  Returned are places of linked sets.

    A set that reaches the threshold with a query is on at least ``needed`` of the query's
    inverted lists, so on at least ``needed - long`` of those that are not among the
    ``long`` longest.  Those are merged; the long lists are probed by binary search.
    """
    sizes = np.array([len(s) for s in index])
    flat = np.concatenate(index)
    owner = np.repeat(np.arange(len(index)), sizes)
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], owner[order]
    links = []
    for q, at in zip(queries, query_at.tolist()):
        needed = int(needed_overlap(len(q), percent))
        begin, end = np.searchsorted(flat, q), np.searchsorted(flat, q, "right")
        length = end - begin
        if np.count_nonzero(length) < needed:
            continue
        by_length = np.argsort(length, kind="stable")
        n_long = min(needed - 1, int(needed / (1 + 0.05 * math.log2(1 + int(length.max())))))
        short, long = by_length[:len(q) - n_long], by_length[len(q) - n_long:]
        short = short[length[short] > 0]
        merged = np.concatenate([owner[a:b] for a, b in zip(begin[short].tolist(), end[short].tolist())]
                                or [owner[:0]])
        found, overlap = np.unique(merged, return_counts=True)
        keep = (overlap >= needed - n_long) & (group[index_at[found]] != group[at])
        found, overlap = found[keep], overlap[keep]
        for a, b in zip(begin[long].tolist(), end[long].tolist()):
            if not len(found):
                break
            if b > a:
                place = np.minimum(np.searchsorted(owner[a:b], found), b - a - 1)
                overlap = overlap + (owner[a:b][place] == found)
        linked = found[100 * overlap >= percent * (len(q) + sizes[found] - overlap)]
        for other in index_at[linked].tolist():
            if group[other] != group[at]:
                links.append((at, other))
                group[group == group[other]] = group[at]
    return links


def links_within(groups: DataFrame, percent: int, block: int = BLOCK_DOCUMENTS) -> DataFrame:
    """Links ``(a, b)`` that connect the documents ``(id, component, shingles)`` of each group.

    Of the links inside a group, enough are returned to connect what they connect.  A group
    of more than ``block`` documents is cut into parts, and each two parts are searched in a
    task of their own.
    """
    parts = groups.groupBy("component").agg(F.ceil(F.count("*") / block).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    cut = groups.join(parts, "component").withColumn("part", part)
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    cut = cut.select("component", "id", "shingles", "part", other).select(
        "component", "id", "shingles", "part",
        F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id", ignore_index=True)
        ids = rows["id"].to_numpy()
        sets = [np.sort(np.asarray(s, np.int64)) for s in rows["shingles"]]
        left = np.flatnonzero(rows["part"].to_numpy() == rows["low"].to_numpy())
        right = np.flatnonzero(rows["part"].to_numpy() == rows["high"].to_numpy())
        links = []
        if len(left) and len(right):
            links = search_block([sets[k] for k in left], [sets[k] for k in right], percent,
                                 np.arange(len(ids)), left, right)
        return pd.DataFrame({"a": [ids[a] for a, _ in links], "b": [ids[b] for _, b in links]}, dtype="int64")

    return cut.groupBy("component", "low", "high").applyInPandas(search, "a long, b long")


def jaccard_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       n: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents connected by links of at least ``percent`` Jaccard similarity.

    Returns ``(<id_col>, n_shingles, component_id)`` for each row of ``docs``: the number of
    distinct shingles and the smallest id that links lead to, its own included.  Words are
    split at ASCII white space and A-Z are lower-cased.  Null, empty and blank texts have no
    shingles and no links.  Rows that repeat an id are compared by their own texts; rows
    without an id come back with null results.  Other columns of ``docs`` are not read.
    """
    rows = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text"))
    about = materialize(shingle_statistics(rows, n, percent))
    nodes = materialize(about.where("candidate").groupBy("same_set").agg(F.min("id").alias("node")))
    chosen = broadcast_if_small(nodes.select(F.col("node").alias("id")), BROADCAST_ROWS)

    def list_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in read_sets(batches, n):
            offsets = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            values = pa.array(np.concatenate(sets).view(np.int64))
            yield pa.RecordBatch.from_pydict({
                "id": pa.array(ids, pa.int64()), "shingles": pa.ListArray.from_arrays(offsets, values)})

    shingles = materialize(
        rows.join(chosen, "id", "left_semi").mapInArrow(list_sets, "id long, shingles array<long>"))
    groups = candidate_groups(shingles, percent).withColumnRenamed("node", "id")
    links = links_within(shingles.join(groups, "id"), percent)
    components = connected_components(links)
    known = nodes.join(components, "node", "left").select(
        "same_set", F.coalesce("component", "node").alias("component"))
    result = about.join(known, "same_set", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"))
    without = rows.where("id is null").select("id", F.lit(None).cast("long"), F.lit(None).cast("long"))
    return result.union(without)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document: five-word shingles, similarity of 0.8 or more."""
    return jaccard_components(read(spark, root, "documents"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group of near-duplicate documents, the one with the smallest id stays.

    Documents without an id are not compared and stay.
    """
    kept = jaccard_components(docs).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns).union(docs.where("doc_id is null"))
