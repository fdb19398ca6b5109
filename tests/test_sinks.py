"""Result tables: partition-replacing writes, upserts and messages."""

import os

from pyspark.sql import functions as F

from docpulse.plans.logs import read_month_edges, write_popular_content
from docpulse.session import broadcast_if_small, row_count_at_most
from docpulse.sources import sinks
from docpulse.sources.folded import FoldedTable
from docpulse.sources.sinks import partition_values

SCHEMA = "year_month string, node_id string, count long"


def test_rewriting_a_month_replaces_only_that_month(spark, scratch):
    path = f"{scratch}/popular"
    first = spark.createDataFrame([("201506", "n1", 2), ("201507", "n1", 1)], SCHEMA)
    write_popular_content(first, path)
    again = write_popular_content(first, path)
    assert sorted(map(tuple, again.collect())) == [("201506", "n1", 2), ("201507", "n1", 1)]
    july = spark.createDataFrame([("201507", "n2", 5)], SCHEMA)
    after = write_popular_content(july, path)
    assert sorted(map(tuple, after.collect())) == [("201506", "n1", 2), ("201507", "n2", 5)]


def test_upsert_creates_then_merges_and_is_idempotent(spark, scratch):
    path = f"{scratch}/totals"
    delta = spark.createDataFrame([("s1", 3), ("s2", 1)], "site_id string, count long")
    sinks.upsert_table(spark, path, delta, ["site_id"])
    sinks.upsert_table(spark, path, delta, ["site_id"])
    assert sorted(map(tuple, spark.read.parquet(path).collect())) == [("s1", 3), ("s2", 1)]
    newer = spark.createDataFrame([("s2", 4), ("s3", 1)], "site_id string, count long")
    sinks.upsert_table(spark, path, newer, ["site_id"])
    assert sorted(map(tuple, spark.read.parquet(path).collect())) == [("s1", 3), ("s2", 4), ("s3", 1)]


def test_partitioned_upsert_touches_only_its_months(spark, scratch):
    path = f"{scratch}/counts"
    schema = "year_month string, site_id string, count long"
    sinks.upsert_table(spark, path, spark.createDataFrame([("201601", "s1", 1), ("201602", "s1", 2)], schema),
                       ["year_month", "site_id"], partition_by=["year_month"])
    assert sinks.table_exists(spark, path)
    sinks.upsert_table(spark, path, spark.createDataFrame([("201602", "s1", 5), ("201602", "s2", 1)], schema),
                       ["year_month", "site_id"], partition_by=["year_month"])
    got = sorted(map(tuple, spark.read.schema(schema).parquet(path).select("year_month", "site_id", "count").collect()))
    assert got == [("201601", "s1", 1), ("201602", "s1", 5), ("201602", "s2", 1)]


def test_read_month_prunes_other_months(spark, scratch):
    path = f"{scratch}/edges"
    edges = spark.createDataFrame([("201506", "u1", "n1"), ("201507", "u2", "n2")],
                                  "year_month string, username string, node_id string")
    sinks.write_table(edges, path, ["year_month"], ["username"])
    month = read_month_edges(spark, path, "201506")
    assert [tuple(r) for r in month.collect()] == [("201506", "u1", "n1")]
    assert "PartitionFilters: [isnotnull(year_month" in month._jdf.queryExecution().executedPlan().toString()
    assert read_month_edges(spark, path, "209901").count() == 0


def test_messages_are_compact_json_in_column_order(spark):
    df = spark.createDataFrame([("201506", "n\"1é", 2)], SCHEMA)
    msg = sinks.to_messages(df, "watched.analytics").collect()[0]
    assert (msg.topic, msg.value) == ("watched.analytics", '{"year_month":"201506","node_id":"n\\"1é","count":2}')


def test_broadcast_only_when_small(spark):
    small = spark.range(10)
    assert row_count_at_most(small, 10) and not row_count_at_most(small, 9)
    joined = spark.range(1000).join(broadcast_if_small(small, 100), "id")
    assert "BroadcastHashJoin" in joined._jdf.queryExecution().executedPlan().toString()
    big = broadcast_if_small(spark.range(1000).withColumn("x", F.lit(1)), 100)
    assert big.count() == 1000


def test_upsert_keeps_rows_of_the_null_partition(spark, scratch):
    path, schema = f"{scratch}/table", "month string, site string, n int"
    for rows in ([(None, "a", 1), ("201601", "a", 2)], [(None, "b", 3)]):
        sinks.upsert_table(spark, path, spark.createDataFrame(rows, schema), ["month", "site"], partition_by=["month"])
    stored = spark.read.schema(schema).parquet(path).select("month", "site", "n")
    assert sorted(map(tuple, stored.collect()), key=str) == [("201601", "a", 2), (None, "a", 1), (None, "b", 3)]


def test_merge_opens_only_the_months_it_changes(spark, scratch):
    schema = "year_month string, site_id string, count long"
    path = f"{scratch}/table"
    rows = [("201601", "a", 1), ("201602", "a", 1), (None, "a", 1)]
    sinks.write_table(spark.createDataFrame(rows, schema), path, ["year_month"])
    damage(f"{path}/year_month=201601")
    change = spark.createDataFrame([("201602", "a", 5), (None, "b", 2)], schema)
    sinks.upsert_table(spark, path, change, ["year_month", "site_id"], partition_by=["year_month"])
    got = spark.read.schema(schema).parquet(path).where("year_month = '201602' or year_month is null").select(
        "year_month", "site_id", "count").collect()
    assert sorted(map(tuple, got), key=str) == [("201602", "a", 5), (None, "a", 1), (None, "b", 2)]


def damage(folder):
    """Overwrite the data files in ``folder`` with text that is no Parquet file, made up for the test."""
    names = [n for n in os.listdir(folder) if n.endswith(".parquet")]
    for name in names:
        os.remove(f"{folder}/.{name}.crc")
        with open(f"{folder}/{name}", "w") as file:
            file.write("not a table")
    assert names


def test_folded_table_adds_folds_and_opens_only_what_it_needs(spark, scratch):
    schema = "year_month string, site_id string, count long"
    table = FoldedTable(f"{scratch}/folded", schema, lambda rows: rows.groupBy("year_month", "site_id").agg(
        F.max("count").alias("count")), batches_per_span=2)
    assert table.read(spark).count() == 0
    want = {}
    batches = [[("201601", "a", 1), (None, "a", 1)], [("201601", "a", 3)], [("201602", "b/c =1", 1)], [("201601", "a", 2)],
               [("201602", "b/c =1", 4), (None, "a", 2)], []]
    for batch_id, rows in enumerate(batches):
        # Every batch is replayed.
        for _ in range(2):
            table.add(spark.createDataFrame(rows, schema), batch_id)
        for month, site, count in rows:
            want[month, site] = max(count, want.get((month, site), 0))
        assert {(r.year_month, r.site_id): r["count"] for r in table.read(spark).collect()} == want
    folded = partition_values(spark, f"{scratch}/folded/folded", ["year_month", "upto"])
    assert sorted(folded, key=str) == [("201601", "1"), ("201601", "2"), ("201602", "2"), (None, "1")]
    # What was folded is not opened again, nor is another month.
    damage(f"{scratch}/folded/changes/year_month=201601/span=0")
    damage(f"{scratch}/folded/folded/year_month=201602/upto=2")
    assert table.read(spark, {"201601"}).count() == 1


def test_rows_written_where_made_replace_their_months(spark, scratch):
    path, before = f"{scratch}/made", spark.conf.get(sinks.OPEN_FILES_SETTING)
    rows = spark.range(20).selectExpr("id", "if(id % 2 = 0, '201601', '201602') AS year_month")
    sinks.write_where_made(rows, path, ["year_month"])
    sinks.write_where_made(rows.where("id = 3"), path, ["year_month"])
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [0, 2, 3, 4, 6, 8, 10, 12, 14, 16, 18]
    assert spark.conf.get(sinks.OPEN_FILES_SETTING) == before
