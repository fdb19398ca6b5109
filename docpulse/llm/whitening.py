"""Whitening of embeddings: their leading principal components, each scaled to a deviation of one.

The components are the right singular vectors of the centred vectors, found by Golub-Kahan-Lanczos
bidiagonalisation.  A step multiplies the rows by a short vector and the result by the rows again,
in one distributed pass.  The long left vectors are never stored: each is the rows times a short
vector that the session keeps, which is enough to keep all of them at right angles too.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docpulse.llm.tables import read
from docpulse.session import materialize

# Vectors are compared and fitted in whole steps of this part of one.
STEPS = 256
BLOCK_VALUES = 1 << 20
# Singular values and remainders below this share of the largest singular value are rounding errors.
ROUNDING = 1e-13
LEAST_DEVIATION = 1e-10


def whole_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(id, x)``: vectors in whole steps, without those that are null, empty or not finite throughout."""
    vector = F.col("vector")
    finite = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    return rows.select(rows[id_col].alias("id"), rows[vector_col].cast("array<double>").alias("vector")).where(
        vector.isNotNull() & (F.size(vector) > 0) & finite
    ).select("id", F.transform(vector, lambda c: F.floor(c * STEPS)).alias("x"))


def matrix(vectors: pa.Array, size: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, size)


def summed(blocks: DataFrame, size: int, about: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all blocks of a few numbers ``about`` each; every task sends its own sum."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [about(np.frombuffer(x.as_buffer()).reshape(-1, size)) for batch in batches for x in batch.column(0)]
        if found:
            yield pa.RecordBatch.from_pydict({"sums": [np.sum(found, 0)]})

    return np.sum([row[0] for row in blocks.mapInArrow(run, "sums array<double>").collect()], 0)


def exact_sums(fit: DataFrame, size: int) -> tuple[int, list[int]]:
    """The number of vectors and the sum of each coordinate."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(0), size)
            yield pa.RecordBatch.from_pydict({
                "place": np.arange(size), "n": np.full(size, len(x)), "high": (x >> 32).sum(0), "low": (x & 0xFFFFFFFF).sum(0)})

    found = fit.mapInArrow(run, "place long, n long, high long, low long").groupBy("place").agg(
        F.sum("n"), F.sum("high"), F.sum("low")).collect()
    return found[0][1], [(high << 32) + low for _, _, high, low in sorted(found)]


def against(basis: list[np.ndarray], vector: np.ndarray) -> np.ndarray:
    """``vector`` without its part along the unit vectors of ``basis``."""
    for _ in range(2):
        for unit in basis:
            vector = vector - (unit @ vector) * unit
    return vector


def bidiagonalise(product: Callable[[np.ndarray], np.ndarray], size: int, wanted: int,
                  total: float) -> tuple[np.ndarray, np.ndarray]:
    """The largest singular values of a matrix X with ``size`` columns, and their right vectors as columns.

    ``product(y)`` is X'Xy, ``total`` the sum of the squares of X.  The run ends when the values
    are exact and what is left of X is too small to hide another one as large, at the latest
    after a step for each column.
    """
    random = np.random.default_rng(size)
    right, left, diagonal, above = [], [], [], []
    vector, before, beta = random.normal(size=size), np.zeros(size), 0.0
    vector /= np.linalg.norm(vector)
    while True:
        right.append(vector)
        # The next left vector is X times ``short``; ``back`` is X' times the left vector.
        short = vector - beta * before
        back = product(short)
        for _ in range(2):
            for other, other_back in left:
                share = short @ other_back
                short, back = short - share * other, back - share * other_back
        alpha = max(short @ back, 0) ** 0.5
        if alpha > ROUNDING * total ** 0.5:
            short, back = short / alpha, back / alpha
            left.append((short, back))
        else:
            alpha, short, back = 0.0, np.zeros(size), np.zeros(size)
        diagonal.append(alpha)
        vector = against(right, back - alpha * vector)
        beta = np.linalg.norm(vector)
        small = np.diag(diagonal) + np.diag(above, 1)
        rows, values, columns = np.linalg.svd(small)
        exact = beta * np.abs(rows[-1, :wanted]) <= ROUNDING * values[0]
        hidden = total - (small ** 2).sum()
        if len(right) == size or len(values) >= wanted and exact.all() and hidden < values[wanted - 1] ** 2:
            return values[:wanted], (columns[:wanted] @ np.array(right)).T
        if beta <= ROUNDING * total ** 0.5:
            # Nothing leads on from here: the rest of X is separate, so start in it anew.
            vector, beta = against(right, random.normal(size=size)), 0.0
            vector /= np.linalg.norm(vector)
        else:
            vector = vector / beta
        before = short
        above.append(beta)


def whiten_vectors(rows: DataFrame, components: int = 4, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each vector along the leading principal components, in units of their deviations.

    Returns ``(<id_col>, component, n, deviation, whitened, explained, identity_error)``, a row for
    each vector and component.  Components are fitted to the ``n`` distinct vectors in whole steps,
    so that copies have no weight.  ``deviation`` is the exact sum of squares of n times the vector
    less the sum of all, null where it does not fit.  ``explained`` is the component's share of
    the variance; ``identity_error`` says how far the whitened covariance is from the identity.

    Vectors that are null, empty or not finite throughout are left out.  Those of another length are fitted
    among themselves.  Rows that repeat come back each.  Components without variance have no rows.
    """
    vectors = whole_vectors(rows, id_col, vector_col)
    kind = vectors.schema["id"].dataType.simpleString()
    schema = (f"`{id_col}` {kind}, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    out = rows.sparkSession.createDataFrame([], schema)
    for (size,) in vectors.select(F.size("x").alias("size")).distinct().orderBy("size").collect():
        out = out.unionByName(_whiten(vectors.where(F.size("x") == size), size, components, id_col, schema))
    return out


def _whiten(vectors: DataFrame, size: int, components: int, id_col: str, schema: str) -> DataFrame:
    fit = materialize(vectors.select("x").distinct())
    n, sums = exact_sums(fit, size)
    centre = np.array([s / n for s in sums])

    def centred(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, step = matrix(batch.column(0), size) - centre, max(1, BLOCK_VALUES // size)
            yield pa.RecordBatch.from_pydict({"block": [x[k:k + step].tobytes() for k in range(0, len(x), step)]})

    # Many short passes follow: tasks are as many as the cluster runs at once, or fewer if there is little to do.
    tasks = min(-(-n * size // BLOCK_VALUES), 2 * fit.sparkSession.sparkContext.defaultParallelism)
    blocks = fit.mapInArrow(centred, "block binary").coalesce(tasks).persist(StorageLevel.MEMORY_AND_DISK)
    total = summed(blocks, size, lambda x: np.array([(x ** 2).sum()]))[0]
    values, directions = bidiagonalise(
        lambda y: summed(blocks, size, lambda x: x.T @ (x @ y)), size, min(components, size), total)
    found = values > LEAST_DEVIATION * max(total ** 0.5, LEAST_DEVIATION)
    values, scaled = values[found], directions[:, found] / (values[found] / n ** 0.5)
    k, error = len(values), 0.0
    if k:
        squares = summed(blocks, size, lambda x: np.concatenate([(x @ scaled).sum(0), ((x @ scaled).T @ (x @ scaled)).ravel()])) / n
        error = float(np.abs(squares[k:].reshape(k, k) - np.outer(squares[:k], squares[:k]) - np.eye(k)).max())
    blocks.unpersist()

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(1), size)
            largest = n * max(abs(int(x.max(initial=0))), abs(int(x.min(initial=0)))) + max(map(abs, sums))
            exact = np.int64 if size * largest ** 2 < 1 << 63 else object
            deviation = ((x.astype(exact) * n - np.array(sums, exact)) ** 2).sum(1)
            deviation = [d if d < 1 << 63 else None for d in deviation.tolist()]
            yield pa.RecordBatch.from_pydict({
                id_col: batch.column(0).take(pa.array(np.repeat(np.arange(len(x)), k))),
                "component": np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)), "n": np.full(len(x) * k, n),
                "deviation": pa.array(deviation, pa.int64()).take(pa.array(np.repeat(np.arange(len(x)), k))),
                "whitened": ((x - centre) @ scaled).ravel(), "explained": np.tile(values ** 2 / total, len(x)),
                "identity_error": np.full(len(x) * k, error)})

    return vectors.mapInArrow(whiten, schema)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding along the four leading components of all of them."""
    return whiten_vectors(read(spark, root, "embeddings"))
