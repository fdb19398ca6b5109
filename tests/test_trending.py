"""Sliding windows: boundaries, ties and snapshot messages."""

import datetime as dt

from docpulse.operators import trending as tr

BASE = dt.datetime(2016, 1, 4, 10, 0, 0)


def activity(spark, events):
    rows = [(n, BASE + dt.timedelta(seconds=s)) for n, s in events]
    return spark.createDataFrame(rows, "node_id string, ts timestamp")


def test_sliding_counts_and_boundary(spark):
    df = activity(spark, [("n1", 1), ("n1", 5), ("n1", 10), ("n2", 12), ("n2", 35)])
    got = sorted(((r.window_end - BASE).seconds, r.node_id, r["count"])
                 for r in tr.trending_content(df).collect())
    assert got == [(10, "n1", 2), (20, "n1", 3), (20, "n2", 1), (30, "n1", 1), (30, "n2", 1),
                   (40, "n2", 1), (50, "n2", 1)]


def test_month_of_window_end_minus_one_ms(spark):
    df = spark.createDataFrame([("n1", dt.datetime(2016, 1, 31, 23, 59, 55))], "node_id string, ts timestamp")
    months = sorted((r.window_end, r.year_month) for r in tr.trending_content(df).collect())
    assert months == [(dt.datetime(2016, 2, 1, 0, 0, 0), "201601"), (dt.datetime(2016, 2, 1, 0, 0, 10), "201602")]


def test_snapshot_message(spark):
    df = activity(spark, [("n2", 1), ("n1", 5), ("n1", 6)])
    snaps = {r.window_end: r.value for r in tr.trending_snapshots(tr.trending_content(df)).collect()}
    assert snaps[BASE + dt.timedelta(seconds=10)] == (
        '{"l":[{"yearmonth":"201601","timestamp":1451901610000,"nodeid":"n1","count":2},'
        '{"yearmonth":"201601","timestamp":1451901610000,"nodeid":"n2","count":1}]}')


def test_top_nodes_per_window(spark):
    df = activity(spark, [("a", 1), ("b", 1), ("b", 2), ("c", 3)])
    top = tr.trending_top_nodes(tr.trending_content(df, "2 days", "1 day"), 2).collect()
    assert sorted((r.rank, r.node_id) for r in top)[:2] == [(1, "b"), (1, "b")]
    assert {r.node_id for r in top if r.rank == 2} == {"a"}
