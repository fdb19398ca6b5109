"""Export lines: parsing, rejects and the monthly counts built on them."""

import datetime as dt

from pyspark.sql import functions as F

from docpulse.operators import interest as gi
from docpulse.operators import popularity as pop
from docpulse.sources.activity_log import log_rejects, read_activity_log

HEADER = "date_yyyymmdd\ttime\tguid\tusername\ttk_activitytype\tsiteid\tnodeid\tnodetype\tcontenttype"


def tsv(*fields):
    return "\t".join(fields)


# Invented export lines: three users, three documents, two sites over June and July 2015.
JUNE = [
    HEADER,
    tsv("20150601", "09:00:00", "g1", "u1", "9", "s1", "n1", "content", "application/pdf"),
    tsv("20150601", "09:05:00", "g2", "u2", "40", "s1", "n1", "content", "application/pdf"),
    tsv("20150602", "10:00:00", "g3", "u2", "17", "s1", "n2", "content", "text/plain"),
    tsv("20150602", "10:00:00", "g3", "u2", "17", "s1", "n2", "content", "text/plain"),
    tsv("20150603", "11:00:00", "g4", "u3", "39", "s2", "n3", "content", "text/plain"),
    tsv("20150603", "11:30:00", "g5", "u3", "1", "s1", "n1", "content", "application/pdf"),
]
JULY = [HEADER, tsv("20150701", "08:00:00", "g6", "u1", "7", "s1", "n1", "content", "application/pdf")]


def lines_frame(spark, files):
    rows = [(name, i, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def fixture_rows(spark):
    return read_activity_log(lines_frame(spark, {
        "repo_activity-201506.txt": JUNE, "repo_activity-201507.txt": JULY,
    }))


def test_popular_content_and_sites(spark):
    rows = fixture_rows(spark)
    assert sorted(map(tuple, pop.popular_content(rows).collect())) == [
        ("201506", "n1", 2), ("201506", "n2", 2), ("201506", "n3", 1), ("201507", "n1", 1)]
    assert sorted(map(tuple, pop.popular_sites(rows).collect())) == [
        ("201506", "s1", 4), ("201506", "s2", 1), ("201507", "s1", 1)]
    assert sorted(map(tuple, pop.site_totals(rows).collect())) == [("s1", 3), ("s2", 1)]
    assert sorted(map(tuple, pop.content_totals(rows).collect())) == [("n1", 3), ("n2", 2), ("n3", 1)]


def test_duplicate_audit_counts_all_rows(spark):
    assert [tuple(r) for r in pop.duplicate_events(fixture_rows(spark)).collect()] == [("g3", 2, 7)]


def test_duplicate_audit_without_repeats_is_empty(spark):
    rows = read_activity_log(lines_frame(spark, {"repo_activity-201507.txt": JULY}))
    assert pop.duplicate_events(rows).count() == 0


def test_edges_pairs_and_interest(spark):
    edges = gi.user_node_edges(pop.filter_codes(fixture_rows(spark)))
    june = sorted((r.username, r.node_id) for r in edges.where("year_month = '201506'").collect())
    assert june == [("u1", "n1"), ("u2", "n1"), ("u2", "n2"), ("u3", "n3")]
    assert [tuple(r) for r in gi.node_pair_counts(edges).collect()] == [("201506", "n1", 2)]
    assert sorted(map(tuple, gi.user_node_interest(edges).collect())) == [
        ("u1", "n1", "u2", "201506"), ("u1", "n2", "u2", "201506"), ("u2", "n1", "u1", "201506")]


def test_top_k_breaks_ties_by_id(spark):
    counts = spark.createDataFrame(
        [("201506", "b", 2), ("201506", "a", 2), ("201506", "c", 5), ("201507", "z", 1)],
        "year_month string, node_id string, count long")
    top = pop.top_content(counts, 2).orderBy("year_month", "rank").collect()
    assert [(r.year_month, r.rank, r.node_id) for r in top] == [
        ("201506", 1, "c"), ("201506", 2, "a"), ("201507", 1, "z")]


def test_rejects_and_odd_lines(spark):
    lines = lines_frame(spark, {
        "repo_activity-201508.txt": [
            HEADER,
            tsv("20150801", "09:00:00", "g1", "u1", "9", "s1", "n1", "content"),      # 8 fields
            tsv("20150801", "09:00:00", "g2", "u1", "9", "s1", "n1", "content", ""),  # empty last field
            tsv("20150230", "09:00:00", "g3", "u1", "9", "s1", "n1", "content", "x"),  # impossible date
            tsv("20150801", "09:00:00", "g4", "u1", " 9", "s1", "n1", "content", "x"),  # padded code
            tsv("20150801", "09:00:00", "g5", "u1", "9.0", "s1", "n1", "content", "x"),
            tsv("20150801", "09:00:00", "g6", "u1", "", "s1", "n1", "content", "x"),
            tsv("20150801", "99:00:00", "g7", " u1 ", "-3", "", "n1", "content", "x"),  # bad time
            tsv("20150801", "09:00:00", "g8", "u1", "99999999999", "s1", "n1", "content", "x"),
            "",
        ],
        "export-notes.txt": ["not\ta\tdata\tline"],
        "repo_activity-201509.txt": [HEADER],
    })
    rejects = sorted((r.line_no, r.reason) for r in log_rejects(lines).collect())
    assert rejects == [(1, "field_count"), (3, "bad_date"), (4, "bad_code"), (5, "bad_code"),
                       (6, "bad_code"), (8, "bad_code"), (9, "field_count")]
    accepted = {r.line_no: r for r in read_activity_log(lines).collect()}
    assert sorted(accepted) == [2, 7]
    assert accepted[2].mime_type == "" and accepted[2].ts == dt.datetime(2015, 8, 1, 9, 0)
    assert accepted[7].username == " u1 " and accepted[7].site_id == ""
    assert accepted[7].ts == dt.datetime(2015, 8, 1) and accepted[7].activity_code == -3


def test_file_spanning_two_months_uses_each_rows_date(spark):
    rows = read_activity_log(lines_frame(spark, {"repo_activity-201510.txt": [
        HEADER,
        tsv("20151031", "23:59:59", "g1", "u1", "9", "s1", "n1", "content", "x"),
        tsv("20151101", "00:00:00", "g2", "u1", "9", "s1", "n1", "content", "x"),
    ]}))
    assert sorted(r.year_month for r in rows.collect()) == ["201510", "201511"]


def test_ranked_content_counts_non_null_usernames(spark):
    rows = fixture_rows(spark).withColumn(
        "username", F.when(F.col("event_id") == "g5", F.lit(None)).otherwise(F.col("username")))
    ranked = {(r.year_month, r.node_id): (r["count"], r["rank"]) for r in pop.ranked_content(rows).collect()}
    assert ranked[("201506", "n1")] == (2, 1)
    assert ranked[("201506", "n2")] == (2, 2)


def test_distributed_rank_matches_window(spark):
    import random

    from pyspark.sql import Window

    rng = random.Random(5)
    # Invented counts: one month with many documents and ties, two small months.
    rows = [("201601", f"n{i:04d}", rng.randint(1, 20)) for i in range(3000)]
    rows += [("201602", "a", 1), ("201603", "b", 2), ("201603", "c", 2)]
    counts = spark.createDataFrame(rows, "year_month string, node_id string, count long").repartition(7)
    # Without merged partitions the large month lies in several slices.
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.exchange.reuse": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        ranked = pop.distributed_rank(counts, "year_month", "node_id").collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    got = {(r.year_month, r.node_id): r["rank"] for r in ranked}
    order = Window.partitionBy("year_month").orderBy(F.col("count").desc(), F.col("node_id"))
    want = {(r.year_month, r.node_id): r["rank"] for r in counts.withColumn("rank", F.row_number().over(order)).collect()}
    assert got == want


def test_monthly_job_rerun_replaces_only_its_months(spark, scratch):
    from docpulse.plans.logs import EDGE_SCHEMA, run_monthly_log_analytics_job
    from docpulse.sources import sinks

    both = lines_frame(spark, {"repo_activity-201506.txt": JUNE, "repo_activity-201507.txt": JULY})
    first = sorted(map(tuple, run_monthly_log_analytics_job(both, scratch).collect()))
    again = sorted(map(tuple, run_monthly_log_analytics_job(both, scratch).collect()))
    assert first == again == [("201506", "n1", 2), ("201506", "n2", 2), ("201506", "n3", 1), ("201507", "n1", 1)]
    # A re-export of July alone, with different content, replaces July only.
    july = [HEADER, tsv("20150702", "08:00:00", "g9", "u4", "7", "s3", "n9", "content", "x")]
    rerun = run_monthly_log_analytics_job(lines_frame(spark, {"repo_activity-201507-rerun.txt": july}), scratch)
    assert sorted(map(tuple, rerun.collect())) == [
        ("201506", "n1", 2), ("201506", "n2", 2), ("201506", "n3", 1), ("201507", "n9", 1)]
    edges = sinks.read_table(spark, f"{scratch}/users_by_node", EDGE_SCHEMA).where("year_month = '201507'")
    assert [(r.username, r.node_id) for r in edges.collect()] == [("u4", "n9")]
    interest = spark.read.parquet(f"{scratch}/user_node_interest").where("year_month = '201506'")
    assert interest.count() == 3
    rejects = sinks.read_or_empty(spark, f"{scratch}/log_rejects",
                                  "file_name string, line_no int, reason string, line string")
    assert rejects.count() == 0
