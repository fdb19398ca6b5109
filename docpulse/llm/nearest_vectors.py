"""Nearest vectors by inner product, through randomly rotated one-bit codes.

A vector is rotated and only the signs of its coordinates are kept, with two numbers: its
length and how well the signs fit it.  From these a query's inner product with the vector can
be estimated, with a bound on the error.  Vectors whose upper bound reaches the k-th best lower
bound are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docpulse.llm.tables import read
from docpulse.session import materialize

# The true product is outside the bound for fewer than one in a hundred vectors.
ERROR_WIDTH = 2.6
CANDIDATE_BLOCK = 16_384
QUERY_BLOCK = 2_048
QUERIES_AT_ONCE = 128


def rotation(size: int) -> np.ndarray:
    """A random rotation, the same in every task."""
    return np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0].astype(np.float32)


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(vec_id, vector)`` of the vectors that can be compared.

    Left out are rows without an id and vectors that are null or zero or hold a null or a value
    that is not finite.
    """
    vector = F.col("vector")
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return rows.select(rows[id_col].cast("long").alias("vec_id"), rows[vector_col].cast("array<float>").alias("vector")).where(
        F.col("vec_id").isNotNull() & vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0))


def of_one_size(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch, apart for each size of vector."""
    sizes = pc.list_value_length(batch.column(1))
    for size in sizes.unique():
        yield batch.filter(pc.equal(sizes, size))


def encode_vectors(vectors: DataFrame) -> DataFrame:
    """``(vec_id, size, vector, signs, length, fit)``: packed signs and the numbers for estimates."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in of_one_size(batch)):
            plain = part.column(1).flatten().to_numpy().reshape(part.num_rows, -1)
            length = np.linalg.norm(plain.astype(np.float64), axis=1)
            turned = (plain / length[:, None]).astype(np.float32) @ rotation(plain.shape[1])
            yield pa.RecordBatch.from_pydict({
                "vec_id": part.column(0), "size": np.full(len(plain), plain.shape[1], np.int32), "vector": [v.tobytes() for v in plain],
                "signs": [s.tobytes() for s in np.packbits(turned > 0, axis=1)], "length": length,
                "fit": np.abs(turned).sum(1).astype(np.float64) / plain.shape[1] ** 0.5})

    return vectors.mapInArrow(run, "vec_id long, size int, vector binary, signs binary, length double, fit double")


def search(candidates: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best candidates of one block for each query of another."""
    found = {"query_id": [], "vec_id": [], "score": []}
    if len(candidates) and len(queries):
        ids = candidates["vec_id"].to_numpy()
        plain = np.frombuffer(b"".join(candidates["vector"]), np.float32).reshape(len(ids), -1)
        size = plain.shape[1]
        packed = np.frombuffer(b"".join(candidates["signs"]), np.uint8).reshape(len(ids), -1)
        signs = np.unpackbits(packed, axis=1, count=size).astype(np.float32) * 2 - 1
        length, fit = candidates["length"].to_numpy(), np.minimum(candidates["fit"].to_numpy(), 1)
        scale = (length / fit / size ** 0.5).astype(np.float32)
        error = (ERROR_WIDTH * length * np.sqrt(1 - fit ** 2) / fit / max(size - 1, 1) ** 0.5 + 1e-6 * length).astype(np.float32)
        asked = np.frombuffer(b"".join(queries["vector"]), np.float32).reshape(len(queries), -1)
        turned, asked_length = asked @ rotation(size), queries["length"].to_numpy().astype(np.float32)
        for begin in range(0, len(asked), QUERIES_AT_ONCE):
            part = slice(begin, begin + QUERIES_AT_ONCE)
            estimate = (turned[part] @ signs.T) * scale
            bound = asked_length[part, None] * error
            lower = estimate - bound
            # One more than k, as the query itself may be among them.
            least = np.partition(lower, -k - 1, axis=1)[:, -k - 1] if len(ids) > k + 1 else np.full(len(lower), -np.inf)
            for query_id, query, near in zip(queries["vec_id"][part], asked[part], estimate + bound >= least[:, None]):
                near = np.flatnonzero(near & (ids != query_id))
                # Summed row by row, so equal vectors get equal scores.
                score = (plain[near].astype(np.float64) * query.astype(np.float64)).sum(1)
                best = np.lexsort([ids[near], -score])[:k]
                found["query_id"].append(np.full(len(best), query_id))
                found["vec_id"].append(ids[near][best])
                found["score"].append(score[best])
    return pd.DataFrame({c: np.concatenate(x) if x else [] for c, x in found.items()}).astype(
        {"query_id": "int64", "vec_id": "int64", "score": "float64"})


def nearest_vectors(rows: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` vectors nearest to each query.

    Queries are the rows for which ``is_query``, a condition on ``vec_id``, holds; every other
    vector is a candidate.  ``score`` is the inner product of the original vectors in double
    precision; ties go to the smaller id.  With fewer candidates, all are returned.  Vectors
    are compared with those of their own size.

    Blocks of queries meet blocks of candidates, each pair in a task of its own, so no task
    or broadcast grows with the table.  Unusable vectors take no part, see ``usable_vectors``.
    Repeated ids are candidates each, but not of their own id.
    """
    codes = materialize(encode_vectors(usable_vectors(rows, id_col, vector_col)))
    queries = codes.where(is_query)
    n_blocks, n_query_blocks = -(-codes.count() // CANDIDATE_BLOCK) or 1, -(-queries.count() // QUERY_BLOCK) or 1

    def blocks(frame: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))
        return frame.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).cast("int")).withColumn(other, every)

    candidates = blocks(codes, "block", n_blocks, "query_block", n_query_blocks).groupBy("size", "block", "query_block")
    asked = blocks(queries, "query_block", n_query_blocks, "block", n_blocks).groupBy("size", "block", "query_block")
    found = candidates.cogroup(asked).applyInPandas(
        lambda left, right: search(left, right, k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_vectors(read(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)
