"""The monthly user-document interest graph and what it implies.

Edges are the distinct ``(year_month, username, node_id)`` triples.  Two hops over the
graph need no graph library: they are equi-joins on ``(year_month, node_id)`` or
``(year_month, username)``.  Their pairs are far more than the edges, so the tables of pairs
are made where they are counted: the edges of a month are dealt over blocks, and no pair is
shuffled (see :func:`shared_keys`).
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docpulse.operators.reach import count_reached, reached_documents
from docpulse.session import materialize

# Tasks run this module's code in Python workers; pickling it by value ships it with the
# tasks, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGE_COLUMNS = ["year_month", "username", "node_id"]

# Edges that a part of a month has about at most, and pairs that a block of two parts has for each of them.
PART_EDGES = 500_000
PAIRS_PER_EDGE = 20

# Tasks that the blocks are dealt over at most, for each core.
TASKS_PER_CORE = 32

# Pairs that a task holds at a time, beside those of one more item.
PAIRS_AT_A_TIME = 500_000

# Rows of one key that a task joins with as many of the other side.
PART_ROWS = 1000


def rows_by(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``n``, the number of rows of each key."""
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def blocks_of_pairs(left: DataFrame, right: DataFrame, keys: list[str], part_rows: int = PART_ROWS,
                    left_sizes: DataFrame | None = None, right_sizes: DataFrame | None = None,
                    ) -> tuple[DataFrame, DataFrame]:
    """Both sides of a join with ``_left`` and ``_right`` added, the block that a row is to be paired in.

    The rows of a key are dealt over parts of about ``part_rows`` rows on both sides by their hash, and
    copied to the blocks in which their part meets each part of the other side.  See :func:`join_in_parts`.
    """
    def parts(sizes: DataFrame, name: str) -> DataFrame:
        return sizes.select(*keys, F.ceil(F.col("n") / part_rows).cast("int").alias(name))

    large = parts(left_sizes or rows_by(left, keys), "_lefts").join(
        parts(right_sizes or rows_by(right, keys), "_rights"), keys).where("_lefts > 1 or _rights > 1")
    lefts, rights = F.coalesce("_lefts", F.lit(1)), F.coalesce("_rights", F.lit(1))

    def dealt(rows: DataFrame, own: Column, own_name: str, others: Column, other_name: str) -> DataFrame:
        return rows.join(large, keys, "left").select(
            *rows.columns, F.pmod(F.xxhash64(*rows.columns), own).cast("int").alias(own_name),
            F.explode(F.sequence(F.lit(0), others - 1)).alias(other_name))

    return dealt(left, lefts, "_left", rights, "_right"), dealt(right, rights, "_right", lefts, "_left")


def join_in_parts(left: DataFrame, right: DataFrame, keys: list[str], part_rows: int = PART_ROWS,
                  left_sizes: DataFrame | None = None, right_sizes: DataFrame | None = None) -> DataFrame:
    """Inner join that makes the pairs of a large key in blocks of about ``part_rows`` by ``part_rows``.

    Each pair is made once, and no task has to make all pairs of a key.  The copies of rows that this
    takes are few beside the pairs: one on either side for each ``part_rows`` of them.  ``left_sizes`` and
    ``right_sizes`` (the keys and ``n``) spare a count of rows that are costly to make; ``n`` may be more
    than there are.
    """
    left, right = blocks_of_pairs(left, right, keys, part_rows, left_sizes, right_sizes)
    return left.join(right, [*keys, "_left", "_right"]).drop("_left", "_right")


def month_parts(left: DataFrame, right: DataFrame, part_rows: int) -> list[tuple[str, int]]:
    """Each month that both sides have keys in, and over how many parts its items are to be dealt on either side."""
    def ones(rows: DataFrame, lefts: int) -> DataFrame:
        return rows.select("year_month", "key", F.lit(lefts).alias("l"), F.lit(1 - lefts).alias("r"))

    sizes = ones(left, 1).unionAll(ones(right, 0)).groupBy("year_month", "key").agg(
        F.sum("l").alias("l"), F.sum("r").alias("r")).groupBy("year_month").agg(
        F.greatest(F.sum("l"), F.sum("r")).alias("edges"), F.sum(F.col("l").cast("double") * F.col("r")).alias("pairs"))
    parts = F.greatest(F.ceil(F.col("edges") / part_rows), F.ceil(F.sqrt(F.col("pairs") / part_rows / PAIRS_PER_EDGE)))
    return [tuple(row) for row in sizes.where("year_month is not null and pairs > 0").select(
        "year_month", parts.cast("int")).collect()]


def shared_keys(left: DataFrame, right: DataFrame, places: bool = False, part_rows: int = PART_EDGES) -> DataFrame:
    """The items of ``left`` that share keys with each item of ``right`` in a month.

    Both have ``year_month``, ``item`` and ``key``, ``left`` also a ``weight``.  A row of the result has an ``item`` of
    ``right``, all its ``keys`` and some of the ``others``: each other item with the ``total`` weight of the keys
    it shares and, with ``places``, where in ``keys`` these are.  A pair of items is in one row only.

    The items of a month are dealt over parts on both sides, and each part of one side meets each part of the
    other in a block, which has all keys of its items.  So edges are shuffled, once for each part of the other
    side, but pairs are not.  Without an item or month a row is left out; a null key is shared with nobody.
    """
    spark = left.sparkSession
    months = month_parts(left, right, part_rows)
    parts = F.broadcast(spark.createDataFrame(months, "year_month string, parts int"))

    def dealt(rows: DataFrame, own: str, other: str, weight: Column) -> DataFrame:
        return rows.where(F.col("item").isNotNull()).join(parts, "year_month").select(
            "year_month", F.pmod(F.xxhash64("item"), "parts").cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias(other), "item", "key", weight.alias("weight"))

    # Rows of the right side have no weight.
    rows = dealt(left, "_left", "_right", F.col("weight").cast("bigint")).unionByName(
        dealt(right, "_right", "_left", F.lit(None).cast("bigint")))
    block = ["year_month", "_left", "_right"]

    def pair(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from pairs_of_block(key[0].as_py(), pa.Table.from_batches(batches), places)

    # The work of a block is not seen in its size, so the number of tasks is given.
    tasks = min(sum(n * n for _, n in months), TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
    return rows.repartition(max(1, tasks), *block).groupBy(*block).applyInArrow(
        pair, "year_month string, item string, keys array<string>, others array<struct<item: string, total: bigint"
        + (", places: array<int>" if places else "") + ">>")


def pairs_of_block(year_month: str, rows: pa.Table, places: bool) -> Iterator[pa.RecordBatch]:
    """The result rows of :func:`shared_keys` for one block, some items at a time."""
    items, keys = (rows[c].combine_chunks().dictionary_encode() for c in ("item", "key"))
    item, key = (c.indices.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64) for c in (items, keys))
    is_left = rows["weight"].is_valid().to_numpy()
    weight = rows["weight"].fill_null(0).to_numpy()
    left = np.flatnonzero(is_left & (key >= 0))
    left = left[np.argsort(key[left], kind="stable")]
    right = np.flatnonzero(~is_left)
    right = right[np.argsort(item[right], kind="stable")]
    # Which rows of the left side have the key of each row of the right side.
    first = np.searchsorted(key[left], key[right], "left")
    found = np.searchsorted(key[left], key[right], "right") - first
    starts = np.flatnonzero(np.diff(item[right], prepend=-1))
    ends = np.append(starts[1:], len(right))
    before = np.append(0, np.cumsum(found))
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(before[ends], before[starts[at]] + PAIRS_AT_A_TIME, "right")))
        begin, end = starts[at], ends[to - 1]
        n = found[begin:end]
        edge = np.repeat(np.arange(begin, end), n)
        match = left[np.arange(len(edge)) + np.repeat(first[begin:end] - (before[begin:end] - before[begin]), n)]
        other = item[match] != item[right[edge]]
        edge, match = edge[other], match[other]
        row = np.searchsorted(starts, edge, "right") - 1
        pair = row * len(items.dictionary) + item[match]
        order = np.argsort(pair, kind="stable")
        edge, match, row, pair = edge[order], match[order], row[order], pair[order]
        heads = np.flatnonzero(np.diff(pair, prepend=-1))
        fields = {"item": items.dictionary.take(pa.array(item[match[heads]])),
                  "total": pa.array(np.add.reduceat(weight[match], heads) if len(heads) else heads, pa.int64())}
        if places:
            fields["places"] = pa.ListArray.from_arrays(
                pa.array(np.append(heads, len(edge)), pa.int32()), pa.array(edge - starts[row], pa.int32()))
        others = pa.StructArray.from_arrays([*fields.values()], [*fields])
        yield pa.RecordBatch.from_pydict({
            "year_month": pa.array([year_month] * (to - at), pa.string()),
            "item": items.dictionary.take(pa.array(item[right[starts[at:to]]])),
            "keys": pa.ListArray.from_arrays(
                pa.array(np.append(starts[at:to], end) - begin, pa.int32()), keys.take(pa.array(right[begin:end])).dictionary_decode()),
            "others": pa.ListArray.from_arrays(
                pa.array(np.searchsorted(row[heads], np.arange(at, to + 1)), pa.int32()), others)})
        at = to


def user_node_edges(activity: DataFrame, by_month: bool = True) -> DataFrame:
    """Distinct user-document edges; with ``by_month=False`` over all time."""
    cols = EDGE_COLUMNS if by_month else ["username", "node_id"]
    return activity.select(*cols).distinct()


def node_pair_counts(edges: DataFrame) -> DataFrame:
    """Ordered pairs of different users per document and month: ``n * (n - 1)`` for n >= 2.

    Edges are distinct, so counting rows counts users; no self-join is needed.
    """
    users = edges.groupBy("year_month", "node_id").agg(F.count(F.lit(1)).alias("n"))
    return users.where(F.col("n") >= 2).select(
        "year_month", "node_id", (F.col("n") * (F.col("n") - 1)).alias("pair_count")
    )


def adjacency_lists(edges: DataFrame, by: str = "node_id") -> DataFrame:
    """One row per document (``by='node_id'``) or user (``by='username'``) and month.

    The members (users of a document, or documents of a user) come as a sorted list with
    its size.  The list is built by partial aggregation in every task before the shuffle.
    """
    if by == "node_id":
        member, name = "username", "users"
    elif by == "username":
        member, name = "node_id", "nodes"
    else:
        raise ValueError("by must be 'node_id' or 'username'")
    return edges.groupBy("year_month", by).agg(
        F.sort_array(F.collect_list(member)).alias(name),
        F.count(F.lit(1)).alias("size"),
    )


def co_visitor_lists(edges: DataFrame, places: bool = False, part_rows: int = PART_EDGES) -> DataFrame:
    """:func:`shared_keys` of the users of a month, whose keys are their documents."""
    users = edges.select("year_month", F.col("username").alias("item"), F.col("node_id").alias("key"))
    return shared_keys(users.withColumn("weight", F.lit(1)), users, places, part_rows)


def co_visitors(edges: DataFrame, part_rows: int = PART_EDGES) -> DataFrame:
    """Ordered pairs of different users who touched the same documents in a month.

    ``shared_nodes`` is the number of distinct documents both touched.  The output is
    symmetric.  ``edges`` is read several times, so pass a stored or checkpointed table.
    """
    return co_visitor_lists(edges, part_rows=part_rows).select(
        "year_month", F.col("item").alias("from_username"), F.explode("others").alias("other")).select(
        "year_month", F.col("other.item").alias("username"), "from_username", F.col("other.total").alias("shared_nodes"))


def user_node_interest(edges: DataFrame, exclude_seen: bool = False, part_rows: int = PART_EDGES) -> DataFrame:
    """For each user, every document touched by each co-visitor in the same month.

    Each row of the result is produced once, in the task that finds the two users, and not shuffled.  With
    ``exclude_seen`` documents the user already touched that month are left out, as by
    :func:`unseen_node_interest`.  ``edges`` is as for :func:`co_visitors`.
    """
    pairs = co_visitor_lists(edges, exclude_seen, part_rows).select(
        "year_month", F.col("item").alias("from_username"), "keys", F.explode("others").alias("other"))
    interest = pairs.select("*", F.posexplode("keys").alias("place", "node_id"))
    if exclude_seen:
        interest = interest.where(~F.array_contains("other.places", F.col("place")))
    return interest.select(F.col("other.item").alias("username"), "node_id", "from_username", "year_month")


def unseen_node_interest(interest: DataFrame, edges: DataFrame) -> DataFrame:
    """Interest rows whose user did not touch the document in that month."""
    return interest.join(
        edges.select(*EDGE_COLUMNS), EDGE_COLUMNS, "left_anti"
    ).select("username", "node_id", "from_username", "year_month")


def user_node_interest_all_time(edges: DataFrame) -> DataFrame:
    """Distinct ``(username, node_id)`` of the interest table of ``edges``, over all months.

    The rows of that table are far more than these, so they are not made for it.
    """
    return reached_documents(edges)


def suggestion_backtest(edges: DataFrame) -> DataFrame:
    """Each month's unseen suggestions against the documents its users turned to in the next month.

    ``new_edges`` are next month's edges of users who were active in the month, to documents they had not
    touched in it; ``hits`` are those that were suggested.  A month is listed when both it and the next one
    have edges.
    """
    return count_reached(edges)


def path_starts(delta: DataFrame, edges: DataFrame) -> DataFrame:
    """Edges to the documents of ``delta``, with ``w``, the number of its rows by other users than the edge's.

    Edges to other documents are not needed.
    """
    # A null user is never "another" user, so such rows and edges lead nowhere.
    delta = delta.where(F.col("username").isNotNull())
    by_node = delta.groupBy("year_month", "node_id").agg(F.count(F.lit(1)).alias("d_node"))
    by_node_user = delta.groupBy("year_month", "node_id", "username").agg(
        F.count(F.lit(1)).alias("d_node_user")
    )
    return (
        edges.where(F.col("username").isNotNull()).select(*EDGE_COLUMNS)
        .join(by_node, ["year_month", "node_id"])
        .join(by_node_user, ["year_month", "node_id", "username"], "left")
        .select(*EDGE_COLUMNS, (F.col("d_node") - F.coalesce(F.col("d_node_user"), F.lit(0))).alias("w"))
        .where(F.col("w") > 0)
    )


def popular_targets(edges: DataFrame, all_edges: DataFrame, min_users: int) -> DataFrame:
    """``edges`` to documents that have at least ``min_users`` users in ``all_edges`` in the month."""
    popular = (
        all_edges.where(F.col("username").isNotNull()).groupBy("year_month", "node_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= min_users)
    )
    return edges.where(F.col("username").isNotNull()).select(*EDGE_COLUMNS).join(
        popular, ["year_month", "node_id"], "left_semi")


def related_nodes(delta: DataFrame, edges: DataFrame, min_users: int = 3, part_rows: int = PART_EDGES) -> DataFrame:
    """Documents related to a batch of new interest events through other users.

    For each delta row ``(n1, u1)``, each other user ``u2`` of ``n1`` and each other
    document ``n2`` of ``u2`` with at least ``min_users`` users in the month, one path
    leads from ``n1`` to ``n2``.  ``paths`` counts them per ``(year_month, n1, n2)``.

    No user-by-user join is built.  With ``d(n)`` delta rows on ``n`` and ``d(n, u)`` of
    them by ``u``, the edge ``(u2, n1)`` carries ``d(n1) - d(n1, u2)`` paths; that weight
    is summed over the users that ``n1`` shares with a popular document.
    """
    item, key = F.col("node_id").alias("item"), F.col("username").alias("key")
    weights = materialize(path_starts(delta, edges).select("year_month", item, key, F.col("w").alias("weight")))
    targets = materialize(popular_targets(edges, edges, min_users).select("year_month", item, key))
    return shared_keys(weights, targets, part_rows=part_rows).select(
        "year_month", F.col("item").alias("related_node_id"), F.explode("others").alias("other")).select(
        "year_month", F.col("other.item").alias("node_id"), "related_node_id", F.col("other.total").alias("paths"))


def interesting_nodes(related: DataFrame, k: int = 10) -> DataFrame:
    """One message naming up to ``k`` related documents, most paths first, then by id.

    ``nodes`` may be empty; ``value`` is ``{"nodes":[...]}``.  The top ``k`` is taken
    with an ordered limit, so only ``k`` rows per task reach the final step.
    """
    return _message(related.groupBy("related_node_id").agg(F.sum("paths").alias("total")), k)


def interesting_nodes_of(delta: DataFrame, edges: DataFrame, k: int = 10, min_users: int = 3) -> DataFrame:
    """``interesting_nodes`` of the documents related to ``delta``, without the related pairs."""
    return ends_of_paths(path_starts(delta, edges), popular_targets(edges, edges, min_users), k)


def ends_of_paths(weights: DataFrame, targets: DataFrame, k: int = 10) -> DataFrame:
    """The message naming the ``k`` documents that most paths lead to.

    ``weights`` are the :func:`path_starts` of a batch, ``targets`` the :func:`popular_targets` among the
    edges of their users.  A document gets, from each of its users, the weight of all edges of the user
    but the one to itself.  The cost grows with the edges, not with the pairs of documents of a user.
    """
    by_user = weights.groupBy("year_month", "username").agg(F.sum("w").alias("all_paths"))
    totals = (
        targets.join(by_user, ["year_month", "username"])
        .join(weights.select(*EDGE_COLUMNS, "w"), EDGE_COLUMNS, "left")
        .groupBy(F.col("node_id").alias("related_node_id"))
        .agg(F.sum(F.col("all_paths") - F.coalesce("w", F.lit(0))).alias("total"))
        .where(F.col("total") > 0)
    )
    return _message(totals, k)


def _message(totals: DataFrame, k: int) -> DataFrame:
    top = totals.orderBy(F.col("total").desc(), F.col("related_node_id").asc()).limit(k)
    ordered = top.agg(
        F.sort_array(F.collect_list(F.struct((-F.col("total")).alias("neg"), "related_node_id"))).alias("s")
    )
    nodes = F.transform(F.coalesce(F.col("s"), F.array()), lambda x: x["related_node_id"])
    return ordered.select(nodes.alias("nodes")).select(
        "nodes", F.to_json(F.struct("nodes")).alias("value")
    )
