"""Explicit-rating matrix factorisation (ALS): grid training, evaluation and serving.

The model and its id dictionaries are saved together under one folder::

    <path>/model   the ALSModel
    <path>/users   (username, user_code)
    <path>/items   (node_id, item_code)
"""

from __future__ import annotations

import itertools
import math
import sys
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docpulse.session import materialize

# Tasks run this module's code in Python workers; pickling it by value ships it with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Parameter grid: rank, regularisation and iteration counts; 8 fits in all.
DEFAULT_GRID = {"rank": (8, 12), "reg_param": (1.0, 10.0), "max_iter": (10, 20)}

# Blocks of users and of items.  The fitted model depends on their number, so it is fixed.
BLOCKS = 10

# Numbers of the document vectors that tasks get at once, and documents scored together in a task.
BAND_VALUES = 1 << 22
ITEMS_AT_ONCE = 2048
# More than the relative error of a product of two vectors.
ROUNDING = 1e-12

GRID_SCHEMA = "rank int, reg_param double, max_iter int, validation_rmse double, chosen boolean"


def _als(rank: int, reg_param: float, max_iter: int, seed: int, blocks: int) -> ALS:
    return ALS(
        rank=rank, regParam=reg_param, maxIter=max_iter, seed=seed,
        userCol="user_code", itemCol="item_code", ratingCol="rating",
        implicitPrefs=False, coldStartStrategy="nan",
        numUserBlocks=blocks, numItemBlocks=blocks,
    )


def scored_error(model: ALSModel, rows: DataFrame) -> DataFrame:
    """One row: ``rmse`` over rows the model can score, ``n_scored`` and ``n_total``.

    A row is scored when both its user and its item were in the training data; each
    (user, item) pair has one prediction.
    """
    predicted = model.transform(rows.select("user_code", "item_code", "rating"))
    scored = ~F.isnan("prediction") & F.col("prediction").isNotNull()
    sq = F.when(scored, F.pow(F.col("prediction") - F.col("rating"), 2))
    return predicted.agg(
        F.sqrt(F.avg(sq)).alias("rmse"),
        F.count(sq).alias("n_scored"),
        F.count(F.lit(1)).alias("n_total"),
    )


def train_recommender(splits: DataFrame, users: DataFrame, items: DataFrame, path: str,
                      grid: dict[str, Sequence] = DEFAULT_GRID, seed: int = 42,
                      blocks: int = BLOCKS, parallelism: int = 4) -> DataFrame:
    """Fit ALS for every grid point on ``train``, choose the best on ``validation``, save it.

    ``splits`` holds encoded ratings with a ``split`` column.  Validation RMSE counts only
    rows whose user and item occur in the training split.  The lowest RMSE wins, ties to
    the first grid point in (rank, reg_param, max_iter) order.  The winner is saved with
    the dictionaries, without a refit.  Returns one row per grid point.

    Grid points are fitted concurrently from ``parallelism`` threads, each submitting its
    own Spark jobs; the choice does not depend on the order in which fits finish.  ALS
    splits users and items into ``blocks`` blocks each, so every iteration runs that many
    tasks; raise it for a large table, and keep it to get the same model again.  If no
    validation row can be scored, the first grid point is chosen.
    """
    spark = splits.sparkSession
    rows = materialize(splits.select("split", "user_code", "item_code", "rating"))
    train = rows.where(F.col("split") == "train").drop("split")
    validation = rows.where(F.col("split") == "validation").drop("split")
    if validation.isEmpty():
        raise ValueError("the validation split is empty; the model cannot be chosen")
    if train.isEmpty():
        raise ValueError("the training split is empty")
    points = list(itertools.product(
        sorted(grid["rank"]), sorted(grid["reg_param"]), sorted(grid["max_iter"])
    ))

    def fit(point):
        rank, reg, iters = point
        model = _als(rank, reg, iters, seed, blocks).fit(train)
        return model, scored_error(model, validation).first()["rmse"]

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        fitted = list(pool.map(fit, points))
    results, best, best_model = [], None, None
    for (rank, reg, iters), (model, rmse) in zip(points, fitted):
        rmse = None if rmse is None or math.isnan(rmse) else rmse
        results.append((int(rank), float(reg), int(iters), rmse))
        if best is None or rmse is not None and (best[3] is None or rmse < best[3]):
            best, best_model = results[-1], model
    best_model.write().overwrite().save(f"{path}/model")
    users.write.mode("overwrite").parquet(f"{path}/users")
    items.write.mode("overwrite").parquet(f"{path}/items")
    report = [(r, g, i, e, (r, g, i, e) == best) for r, g, i, e in results]
    return spark.createDataFrame(report, GRID_SCHEMA)


def load_recommender(spark: SparkSession, path: str) -> tuple[ALSModel, DataFrame, DataFrame]:
    """The saved model with its user and item dictionaries."""
    return (
        ALSModel.load(f"{path}/model"),
        spark.read.parquet(f"{path}/users"),
        spark.read.parquet(f"{path}/items"),
    )


def rmse_report(model: ALSModel, splits: DataFrame) -> DataFrame:
    """RMSE of the model on the ``test`` rows: ``(rmse, n_scored, n_total)``."""
    test = splits.where(F.col("split") == "test")
    return scored_error(model, test).select("rmse", "n_scored", "n_total")


def baseline_report(splits: DataFrame, test_rmse: float) -> DataFrame:
    """Compare a model's test RMSE with always predicting the mean training rating.

    ``mean_rating`` is over train and validation rows; ``baseline_rmse`` is that constant's
    RMSE on the test rows; ``improvement_pct`` is null when the baseline is 0 or null.
    The mean is a scalar subquery, so the test rows are not joined to it.
    """
    known = splits.where(F.col("split").isin("train", "validation"))
    mean = known.select(F.avg("rating")).scalar()
    test = splits.where(F.col("split") == "test")
    report = test.agg(F.sqrt(F.avg(F.pow(F.col("rating") - mean, 2))).alias("baseline_rmse"))
    improvement = F.when(
        F.col("baseline_rmse") != 0,
        (F.col("baseline_rmse") - F.lit(float(test_rmse))) / F.col("baseline_rmse") * 100.0,
    )
    return report.select(
        mean.cast("double").alias("mean_rating"),
        "baseline_rmse",
        improvement.cast("double").alias("improvement_pct"),
    )


def _improve(users: pd.DataFrame, items: pd.DataFrame, k: int) -> pd.DataFrame:
    """``users`` with their ``k`` best unrated documents among those so far and ``items``, longest vectors first.

    No score exceeds the product of both lengths.  A user whose ``k``-th score is above that for the next
    items is done with, so most items are not scored for most users.
    """
    vectors, targets = np.stack(users["vector"]).astype(np.float64), np.stack(items["vector"]).astype(np.float64)
    lengths, reach = np.linalg.norm(vectors, axis=1), items["length"].to_numpy()
    nodes, codes = items["node_id"].to_numpy(), items["item_code"].to_numpy()
    best = [sorted(zip(-np.asarray(s), n)) for s, n in zip(users["scores"], users["nodes"])]
    least = np.array([-b[k - 1][0] if len(b) == k else -np.inf for b in best])
    for begin in range(0, len(items), ITEMS_AT_ONCE):
        part = slice(begin, begin + ITEMS_AT_ONCE)
        rows = np.flatnonzero(least <= lengths * reach[begin] * (1 + ROUNDING))
        if not len(rows):
            break
        # Products of whole blocks may differ in the last digits, so they only choose what is scored in full.
        rough = vectors[rows] @ targets[part].T
        for row, near in zip(rows, rough):
            slack = ROUNDING * lengths[row] * reach[begin]
            at = np.flatnonzero((near >= least[row] - slack) & ~np.isin(codes[part], users["seen"].iat[row]))
            if len(at) > k:
                at = at[near[at] >= np.partition(near[at], -k)[-k] - 2 * slack]
            if len(at):
                scores = (targets[part][at] * vectors[row]).sum(1)
                best[row] = sorted([*best[row], *zip(-scores, nodes[part][at])])[:k]
                least[row] = -best[row][k - 1][0] if len(best[row]) == k else -np.inf
    return users.assign(scores=[[-s for s, _ in b] for b in best], nodes=[[n for _, n in b] for b in best],
                        reach=np.where(np.isfinite(least), least, -np.inf) / np.maximum(lengths, np.finfo(float).tiny))


def recommend(model: ALSModel, users: DataFrame, items: DataFrame, rated: DataFrame,
              requested: DataFrame, k: int = 5, band_values: int = BAND_VALUES) -> DataFrame:
    """The ``k`` best-predicted documents each requested user has not rated.

    ``rated`` holds ``(username, node_id)`` rows; ``requested`` holds ``username``.  Ties in score go to
    the smaller ``node_id``.  Users without a vector in the model have no rows.

    Documents are scored in bands of ``band_values`` numbers at most, the longest vectors first.  Tasks get
    one band at a time.  A user is asked about in the next band only if it can hold a document as good as
    the ``k``-th, so short vectors are rarely scored, and the result is still that of scoring them all.
    """
    factors = model.itemFactors.select(F.col("id").alias("item_code"), F.col("features").alias("vector"))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    ranked = materialize(factors.join(items, "item_code").select("item_code", "node_id", "vector", length.alias("length")))
    seen = rated.select("username", "node_id").distinct().join(items, "node_id").groupBy("username").agg(
        F.collect_list("item_code").alias("seen"))
    vectors = model.userFactors.select(F.col("id").alias("user_code"), F.col("features").alias("vector"))
    state = "username string, vector array<float>, seen array<int>, scores array<double>, nodes array<string>, reach double"
    pending = requested.select("username").distinct().join(users, "username").join(vectors, "user_code").join(
        seen, "username", "left").select(
        "username", "vector", F.coalesce("seen", F.array().cast("array<int>")).alias("seen"),
        F.array().cast("array<double>").alias("scores"), F.array().cast("array<string>").alias("nodes"),
        F.lit(float("-inf")).alias("reach"))
    done = requested.sparkSession.createDataFrame([], state)
    order = [F.desc("length"), "item_code"]
    left = ranked
    while True:
        band = left.orderBy(*order).limit(max(1, band_values // model.rank)).toPandas()
        if band.empty:
            break

        def run(batches: Iterator[pd.DataFrame], band: pd.DataFrame = band) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    yield _improve(batch, band, k)

        asked = materialize(pending.mapInPandas(run, state))
        last = band.iloc[-1]
        left = ranked.where((F.col("length") < float(last["length"])) | (
            (F.col("length") == float(last["length"])) & (F.col("item_code") > int(last["item_code"]))))
        # What is left is at most as long as the last document of the band.
        open_still = F.col("reach") <= float(last["length"]) * (1 + ROUNDING)
        done, pending = done.unionByName(asked.where(~open_still)), asked.where(open_still)
        if pending.isEmpty():
            break
    found = F.posexplode(F.arrays_zip("scores", "nodes")).alias("place", "best")
    return done.unionByName(pending).select("username", found).select(
        "username", (F.col("place") + 1).alias("rank"), F.col("best.nodes").alias("node_id"), F.col("best.scores").alias("score"))


def serve(spark: SparkSession, path: str, rated: DataFrame, requested: DataFrame, k: int = 5) -> DataFrame:
    """Answer requests for recommendations from the model saved under ``path``, without training.

    One row per requested username: ``status`` is ``ok`` for users the model was trained on, else ``unknown``
    with no documents; ``nodes`` are up to ``k`` unrated documents, best first.
    """
    model, users, items = load_recommender(spark, path)
    known = users.join(model.userFactors.select(F.col("id").alias("user_code")), "user_code").select(
        "username", F.lit("ok").alias("status"))
    best = recommend(model, users, items, rated, requested, k).groupBy("username").agg(
        F.sort_array(F.collect_list(F.struct("rank", "node_id")))["node_id"].alias("nodes"))
    nodes = F.coalesce("nodes", F.array().cast("array<string>"))
    return requested.select("username").distinct().join(known, "username", "left").join(best, "username", "left").select(
        "username", F.coalesce("status", F.lit("unknown")).alias("status"), nodes.alias("nodes"),
        F.size(nodes).cast("bigint").alias("size"))
