"""Ratings, id encoding, splits, error reports and the recommender."""

import datetime as dt
import random

import pytest
from docpulse.operators import recommend as rec


def test_rmse_counts_scored_rows_only(spark):
    class Model:
        def transform(self, rows):
            preds = spark.createDataFrame([(1, 1, 9.0), (1, 2, 7.0)], "user_code int, item_code int, prediction float")
            return rows.join(preds, ["user_code", "item_code"], "left").fillna(float("nan"), ["prediction"])

    rows = spark.createDataFrame([(1, 1, 10.0), (1, 2, 10.0), (2, 3, 10.0)],
                                 "user_code int, item_code int, rating double")
    r = rec.scored_error(Model(), rows).collect()[0]
    assert r.n_scored == 2 and r.n_total == 3 and r.rmse == pytest.approx(5 ** 0.5)


def test_baseline_report(spark):
    rows = [(2.0, "train"), (4.0, "validation"), (6.0, "train"), (2.0, "test"), (6.0, "test")]
    r = rec.baseline_report(spark.createDataFrame(rows, "rating double, split string"), 1.0).collect()[0]
    assert (r.mean_rating, r.baseline_rmse, r.improvement_pct) == (4.0, 2.0, 50.0)
    flat = spark.createDataFrame([(10.0, "train"), (10.0, "test")], "rating double, split string")
    r = rec.baseline_report(flat, 1.0).collect()[0]
    assert r.baseline_rmse == 0.0 and r.improvement_pct is None


class Factors:
    """A model with given vectors, as lists by code."""

    def __init__(self, spark, users, items):
        self.rank = len(items[0])
        self.userFactors, self.itemFactors = (
            spark.createDataFrame(list(enumerate(rows)), "id int, features array<float>") for rows in (users, items))


def test_recommendations_among_equal_scores(spark):
    users = spark.createDataFrame([("u", 0)], "username string, user_code int")
    items = spark.createDataFrame([(f"n{i:02d}", 39 - i) for i in range(40)], "node_id string, item_code int")
    rated = spark.createDataFrame([("u", "n00")], "username string, node_id string")
    model = Factors(spark, [[1.5, 0.3]], [[0.7, 0.1]] * 40)
    for band_values in (6, 10**6):
        rows = rec.recommend(model, users, items, rated, users.select("username"), 3, band_values).orderBy("rank").collect()
        assert [(r["rank"], r["node_id"]) for r in rows] == [(1, "n01"), (2, "n02"), (3, "n03")]


def test_recommendations_equal_scoring_every_document(spark, monkeypatch):
    import numpy as np

    random = np.random.default_rng(4)
    people = random.normal(size=(30, 4)).astype(np.float32)
    things = (random.normal(size=(200, 4)) * random.lognormal(0, 1.5, (200, 1))).astype(np.float32)
    people[3], things[50:60] = 0, things[40:50]
    users = spark.createDataFrame([(f"u{i}", i) for i in range(31)], "username string, user_code int")
    items = spark.createDataFrame([(f"n{i:03d}", i) for i in range(200)], "node_id string, item_code int")
    # Invented history: the last user has rated all but two documents.
    history = {(int(u), int(i)) for u, i in random.integers(0, [29, 200], (900, 2))} | {(29, i) for i in range(198)}
    rated = spark.createDataFrame([(f"u{u}", f"n{i:03d}") for u, i in history] * 2, "username string, node_id string")
    model = Factors(spark, people.tolist(), things.tolist())
    monkeypatch.setattr(rec, "ITEMS_AT_ONCE", 16)
    want = set()
    for u, vector in enumerate(people.astype(float)):
        scores = (things.astype(float) * vector).sum(1)
        best = sorted((-s, f"n{i:03d}") for i, s in enumerate(scores) if (u, i) not in history)[:5]
        want |= {(f"u{u}", rank + 1, node) for rank, (_, node) in enumerate(best)}
    for band_values in (80, 10**6):
        got = rec.recommend(model, users, items, rated, users.select("username"), 5, band_values).collect()
        assert {(r.username, r["rank"], r.node_id) for r in got} == want and len(got) == len(want)
