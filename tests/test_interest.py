"""The interest graph: three users and two documents, and a brute-force check of related_nodes."""

import itertools
import random
from collections import Counter

from docpulse.operators import interest as gi
from docpulse.operators import sites

# Invented likes: u1 likes d1; u2 and u3 each like d1 and d2, all in one site and month.
LIKES = [("u1", "d1"), ("u2", "d1"), ("u2", "d2"), ("u3", "d1"), ("u3", "d2")]


def delta(spark, likes=LIKES, month="201601"):
    return spark.createDataFrame([(month, u, n, "s1") for u, n in likes],
                                 "year_month string, username string, node_id string, site_id string")


def test_pair_counts_and_co_visitors(spark):
    edges = gi.user_node_edges(delta(spark))
    assert sorted((r.node_id, r.pair_count) for r in gi.node_pair_counts(edges).collect()) == [
        ("d1", 6), ("d2", 2)]
    pairs = sorted((r.username, r.from_username, r.shared_nodes) for r in gi.co_visitors(edges).collect())
    assert pairs == [("u1", "u2", 1), ("u1", "u3", 1), ("u2", "u1", 1), ("u2", "u3", 2),
                     ("u3", "u1", 1), ("u3", "u2", 2)]


def test_interest_and_unseen(spark):
    edges = gi.user_node_edges(delta(spark))
    assert gi.user_node_interest(edges).count() == 10
    unseen = sorted((r.username, r.node_id, r.from_username)
                    for r in gi.user_node_interest(edges, exclude_seen=True).collect())
    assert unseen == [("u1", "d2", "u2"), ("u1", "d2", "u3")]


def test_related_nodes_threshold_and_message(spark):
    d = delta(spark)
    related = gi.related_nodes(d, gi.user_node_edges(d))
    assert [(r.node_id, r.related_node_id, r.paths) for r in related.collect()] == [("d2", "d1", 2)]
    message = gi.interesting_nodes(related).collect()[0]
    assert message.nodes == ["d1"] and message.value == '{"nodes":["d1"]}'


def test_interesting_nodes_empty(spark):
    d = delta(spark, [("u1", "d1")])
    message = gi.interesting_nodes(gi.related_nodes(d, gi.user_node_edges(d))).collect()[0]
    assert message.nodes == [] and message.value == '{"nodes":[]}'


def brute_related(rows, edges, min_users=3):
    users = {}
    for m, u, n in edges:
        users.setdefault((m, n), set()).add(u)
    nodes_of = {}
    for m, u, n in edges:
        nodes_of.setdefault((m, u), set()).add(n)
    out = Counter()
    for m, u1, n1 in rows:
        for u2 in users.get((m, n1), ()):
            if u2 == u1:
                continue
            for n2 in nodes_of[(m, u2)]:
                if n2 != n1 and len(users[(m, n2)]) >= min_users:
                    out[(m, n1, n2)] += 1
    return dict(out)


def test_related_nodes_matches_brute_force(spark):
    rng = random.Random(7)
    # Invented activity with a hot document and a heavy user, and repeated rows.
    rows = [("201601", f"u{rng.randint(0, 12)}", f"d{rng.randint(0, 9)}") for _ in range(150)]
    rows += [("201601", "heavy", f"d{i}") for i in range(10)] * 2
    rows += [("201601", f"u{i}", "hot") for i in range(12)]
    rows += [("201602", "u1", "d1"), ("201602", "u2", "d1"), ("201602", "u3", "d1"), ("201602", "u1", "d2")]
    df = spark.createDataFrame(rows, "year_month string, username string, node_id string")
    got = {(r.year_month, r.node_id, r.related_node_id): r.paths
           for r in gi.related_nodes(df, gi.user_node_edges(df)).collect()}
    assert got == brute_related(rows, set(rows))


def test_hot_keys_dealt_over_tasks_give_the_same_rows(spark):
    rng = random.Random(11)
    # Invented edges: one document that everybody touched, one user who touched everything, and null ids.
    rows = {("201601", f"u{rng.randrange(15)}", f"d{rng.randrange(9)}") for _ in range(60)}
    rows |= {("201601", f"u{i}", "hot") for i in range(15)} | {("201601", "heavy", f"d{i}") for i in range(9)}
    rows |= {("201601", None, "hot"), ("201601", "u1", None)}
    edges = spark.createDataFrame(sorted(rows, key=str), "year_month string, username string, node_id string")
    for job in (gi.co_visitors, gi.user_node_interest, lambda e, part_rows: gi.related_nodes(e, e, 3, part_rows)):
        split, whole = job(edges, part_rows=2), job(edges, part_rows=10**6)
        assert sorted(split.collect(), key=str) == sorted(whole.collect(), key=str)

    hot = edges.where("node_id = 'hot'").select("node_id", "username")
    other = hot.withColumnRenamed("username", "other")
    assert gi.join_in_parts(hot, other, ["node_id"], 2).count() == 16 * 16


def test_no_block_holds_many_pairs_of_a_hot_key(spark):
    left = spark.range(2000).selectExpr("if(id < 1900, 'hot', 'cold') AS node_id", "id AS user")
    right = spark.range(1000).selectExpr("if(id < 990, 'hot', 'cold') AS node_id", "id AS other")
    sides = gi.blocks_of_pairs(left, right, ["node_id"], part_rows=100)
    block = ["node_id", "_left", "_right"]
    pairs = sides[0].groupBy(*block).count().join(
        sides[1].groupBy(*block).count().withColumnRenamed("count", "others"), block).selectExpr("count * others AS n").collect()
    assert sum(n for (n,) in pairs) == 1900 * 990 + 100 * 10
    assert len(pairs) == 19 * 10 + 1 and max(n for (n,) in pairs) < 2 * 100 * 100


def test_co_visitors_symmetric(spark):
    rng = random.Random(3)
    rows = sorted({("201601", f"u{rng.randint(0, 8)}", f"d{rng.randint(0, 6)}") for _ in range(40)})
    pairs = {(r.username, r.from_username): r.shared_nodes
             for r in gi.co_visitors(spark.createDataFrame(rows, "year_month string, username string, node_id string")).collect()}
    for (a, b), k in pairs.items():
        assert pairs[(b, a)] == k
    by_user = {}
    for _, u, n in rows:
        by_user.setdefault(u, set()).add(n)
    for a, b in itertools.permutations(by_user, 2):
        shared = len(by_user[a] & by_user[b])
        assert pairs.get((a, b), 0) == shared


def test_merge_site_counts(spark):
    d = delta(spark)
    empty = spark.createDataFrame([], "year_month string, site_id string, count long, written_at timestamp")
    assert [r["count"] for r in sites.merge_site_counts(d, empty).collect()] == [5]
    stored = spark.createDataFrame([("201601", "s1", 3, None), ("201601", "s1", 7, None), ("201601", "s9", 4, None)],
                                   "year_month string, site_id string, count long, written_at timestamp")
    assert [tuple(r) for r in sites.merge_site_counts(d, stored).collect()] == [("201601", "s1", 12)]


def test_interesting_nodes_without_pairs_equals_the_sum_over_pairs(spark):
    import random

    rng = random.Random(5)
    for _ in range(3):
        rows = [(rng.choice(["201601", "201602"]), rng.choice(["a", "b", "c", "d", None]), f"n{rng.randrange(9)}")
                for _ in range(60)]
        edges = gi.user_node_edges(spark.createDataFrame(rows, "year_month string, username string, node_id string"))
        delta = spark.createDataFrame(rows[:25], "year_month string, username string, node_id string")
        for k in (3, 20):
            want = gi.interesting_nodes(gi.related_nodes(delta, edges), k).collect()
            assert gi.interesting_nodes_of(delta, edges, k).collect() == want


def shuffles(rows):
    """Exchanges of the plan that are no broadcasts."""
    return rows._jdf.queryExecution().executedPlan().toString().replace("BroadcastExchange", "").count("Exchange ")


def test_pairs_are_made_without_being_shuffled(spark):
    edges = gi.user_node_edges(delta(spark)).localCheckpoint()
    assert shuffles(gi.co_visitors(edges)) == 1
    assert shuffles(gi.user_node_interest(edges)) == 1
    assert shuffles(gi.user_node_interest(edges, exclude_seen=True)) == 1


def test_part_size_reaches_the_blocks_and_no_unused_places_are_made(spark, monkeypatch):
    asked, shared_keys = [], gi.shared_keys

    def noted(left, right, places=False, part_rows=None):
        asked.append((places, part_rows))
        return shared_keys(left, right, places, part_rows)

    monkeypatch.setattr(gi, "shared_keys", noted)
    edges = gi.user_node_edges(delta(spark))
    gi.co_visitors(edges, part_rows=7)
    gi.related_nodes(edges, edges, part_rows=8)
    assert asked == [(False, 7), (False, 8)]


def test_interest_of_blocks_that_are_paired_a_few_rows_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(gi, "PAIRS_AT_A_TIME", 5)
    rng = random.Random(5)
    rows = sorted({(f"20160{rng.randint(1, 2)}", f"u{rng.randint(0, 9)}", f"d{rng.randint(0, 12)}") for _ in range(70)})
    edges = spark.createDataFrame(rows, "year_month string, username string, node_id string")
    touched = {}
    for month, user, node in rows:
        touched.setdefault((month, user), set()).add(node)
    want = [(u, node, v, m) for (m, u), own in touched.items() for (month, v), theirs in touched.items()
            if m == month and u != v and own & theirs for node in theirs]
    assert sorted(map(tuple, gi.user_node_interest(edges, part_rows=20).collect())) == sorted(want)
    unseen = [row for row in want if row[1] not in touched[row[3], row[0]]]
    assert sorted(map(tuple, gi.user_node_interest(edges, exclude_seen=True, part_rows=20).collect())) == sorted(unseen)


def test_related_pairs_are_made_without_being_shuffled(spark):
    d = delta(spark)
    assert shuffles(gi.related_nodes(d, gi.user_node_edges(d))) == 1


def interest_of(edges):
    """The interest table of a set of edges ``(year_month, username, node_id)``, without its co-visitors."""
    return {(month, u, n) for month, u, shared in edges for m2, v, other in edges for m3, w, n in edges
            if month == m2 == m3 and u != v == w and shared == other}


def random_edges(users, nodes, count):
    rng = random.Random(7)
    return sorted({(rng.choice(["201511", "201512", "201601", "201603"]), f"u{int(rng.paretovariate(0.7)) % users}",
                    f"n{int(rng.paretovariate(0.5)) % nodes}") for _ in range(count)})


def test_all_time_interest_and_backtest_of_random_edges(spark):
    rows = random_edges(40, 150, 400)
    edges, interest = spark.createDataFrame(rows, "year_month string, username string, node_id string"), interest_of(rows)
    found = [tuple(r) for r in gi.user_node_interest_all_time(edges).collect()]
    assert sorted(found) == sorted({(u, n) for _, u, n in interest})
    want = []
    for month, following in (("201511", "201512"), ("201512", "201601")):
        now = {(u, n) for m, u, n in rows if m == month}
        suggested = {(u, n) for m, u, n in interest if m == month} - now
        new = {(u, n) for m, u, n in rows if m == following and u in {u for u, _ in now}} - now
        want.append((month, len(suggested), len(new), len(new & suggested)))
    assert sorted(map(tuple, gi.suggestion_backtest(edges).collect())) == want


def shuffled_rows(plan):
    """Rows that the exchanges of an executed plan have written."""
    own = plan.metrics().apply("shuffleRecordsWritten").value() if plan.nodeName() == "Exchange" else 0
    return own + sum(shuffled_rows(plan.children().apply(i)) for i in range(plan.children().size()))


def test_all_time_interest_and_backtest_shuffle_no_suggestions(spark):
    # One user of all documents and many users of one: each of them is led to every document.
    rows = [("201511", "u0", f"n{i}") for i in range(300)] + [("201511", f"u{i}", "n0") for i in range(1, 300)]
    edges = spark.createDataFrame(rows + [("201512", "u1", "n1")], "year_month string, username string, node_id string")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for job, count in ((gi.user_node_interest_all_time, 299 * 300 + 1), (gi.suggestion_backtest, 1)):
            result = job(edges)
            assert len(result.collect()) == count
            assert shuffled_rows(result._jdf.queryExecution().executedPlan()) < 20 * len(rows)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
