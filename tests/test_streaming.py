"""Live jobs: results equal the batch queries across batches, restarts and replayed batches."""

import os

import pytest

from pyspark.sql import functions as F
from docpulse.operators import entities as en
from docpulse.operators import events as ev
from docpulse.operators import sites
from docpulse.sources import tables
from docpulse.streaming import jobs
from docpulse.streaming.source import read_event_stream
from tests.compare import rows_of_spark

TO_END = {"availableNow": True}


@pytest.fixture(scope="module")
def odd_events(spark, data_dir):
    return tables.activity_events(spark, os.path.join(data_dir, "odd"))


def write_parts(df, folder, parts):
    """Split records by offset order into ``parts`` Parquet files, in arrival order."""
    ordered = df.orderBy("topic_partition", "msg_offset")
    rows = ordered.collect()
    size = (len(rows) + parts - 1) // parts
    spark = df.sparkSession
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        spark.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(f"{folder}/part={i:03d}")
    return rows


def stage_files(src, dst, names):
    os.makedirs(dst, exist_ok=True)
    for name in names:
        os.symlink(os.path.join(src, name), os.path.join(dst, name))


def flat_dir(spark, df, scratch, parts):
    """Record files in one flat folder, named in arrival order."""
    staging = f"{scratch}/staging"
    write_parts(df, staging, parts)
    files = []
    for i in range(parts):
        part = f"{staging}/part={i:03d}"
        files += [os.path.join(part, f) for f in sorted(os.listdir(part)) if f.endswith(".parquet")]
    return files


def link_files(files, folder, upto):
    os.makedirs(folder, exist_ok=True)
    for i, f in enumerate(files[:upto]):
        target = os.path.join(folder, f"{i:05d}.parquet")
        if not os.path.exists(target):
            os.symlink(f, target)


def drop_last_commit(checkpoint):
    commits = sorted(int(n) for n in os.listdir(f"{checkpoint}/commits") if n.isdigit())
    # Forget the last commit, as if the job had died after writing but before committing.
    for name in (str(commits[-1]), f".{commits[-1]}.crc"):
        path = f"{checkpoint}/commits/{name}"
        if os.path.exists(path):
            os.remove(path)
    return commits[-1]


def test_ingest_equals_batch_across_restart_and_replay(spark, odd_events, scratch):
    files = flat_dir(spark, odd_events, scratch, 4)
    source, out = f"{scratch}/source", f"{scratch}/out"
    link_files(files, source, 2)
    stream = lambda: read_event_stream(spark, source, max_files_per_trigger=1)
    jobs.run_until_done(jobs.start_event_ingest(stream(), f"{out}/activity", f"{out}/rejects", f"{out}/ck", TO_END))
    replayed = drop_last_commit(f"{out}/ck")
    link_files(files, source, 4)
    jobs.run_until_done(jobs.start_event_ingest(stream(), f"{out}/activity", f"{out}/rejects", f"{out}/ck", TO_END))
    activity = spark.read.parquet(f"{out}/activity")
    assert activity.select("batch_id").distinct().count() == 4 and replayed == 1
    want = rows_of_spark(ev.activities_from_records(odd_events))
    assert rows_of_spark(activity.drop("batch_id").select(*ev.ACTIVITY_COLUMNS)) == want
    rejects = spark.read.parquet(f"{out}/rejects").drop("batch_id")
    assert rows_of_spark(rejects.select("topic_partition", "msg_offset", "arrived_at", "reason", "value")) == \
        rows_of_spark(ev.event_rejects(odd_events))


def test_site_counts_stream_equals_merge(spark, odd_events, data_dir, scratch):
    stored = tables.site_count_history(spark, os.path.join(data_dir, "odd"))
    files = flat_dir(spark, odd_events, scratch, 3)
    source, out = f"{scratch}/source", f"{scratch}/out"
    link_files(files, source, 2)
    stream = lambda: read_event_stream(spark, source, max_files_per_trigger=1)
    jobs.run_until_done(jobs.start_site_counts(stream(), stored, f"{out}/counts", f"{out}/ck", TO_END))
    link_files(files, source, 3)
    jobs.run_until_done(jobs.start_site_counts(stream(), stored, f"{out}/counts", f"{out}/ck", TO_END))
    got = jobs.site_counts_table(f"{out}/counts").read(spark).select("year_month", "site_id", "count")
    want = sites.merge_site_counts(ev.interesting_events(ev.activities_from_records(odd_events)), stored)
    assert rows_of_spark(got) == rows_of_spark(want)


def test_record_copy_keeps_every_payload(spark, odd_events, scratch):
    files = flat_dir(spark, odd_events, scratch, 2)
    source, out = f"{scratch}/source", f"{scratch}/out"
    link_files(files, source, 1)
    stream = lambda: read_event_stream(spark, source)
    jobs.run_until_done(jobs.start_record_copy(stream(), f"{out}/records", f"{out}/ck", TO_END))
    link_files(files, source, 2)
    jobs.run_until_done(jobs.start_record_copy(stream(), f"{out}/records", f"{out}/ck", TO_END))
    got = spark.read.parquet(f"{out}/records").select("topic_partition", "msg_offset", "arrived_at", "value")
    assert rows_of_spark(got) == rows_of_spark(odd_events.select("topic_partition", "msg_offset", "arrived_at", "value"))


def invented_records(spark, folder, name, events):
    """Write invented activity records (node, seconds after a base time, user) as one file."""
    import datetime as dt
    import json

    from docpulse.vocabulary import ACTIVITY_EVENT_CLASS, LIKED

    base_ms = 1451901600000
    rows = []
    for i, (node, seconds, user) in enumerate(events):
        payload = json.dumps({"@class": ACTIVITY_EVENT_CLASS, "type": LIKED, "txnId": f"t{name}{i}",
                              "siteId": "s1", "username": user, "nodeType": "content",
                              "timestamp": base_ms + seconds * 1000, "nodeId": node, "paths": []})
        rows.append((int(name) * 1000 + i, 0, dt.datetime(2016, 1, 4), None, payload))
    df = spark.createDataFrame(rows, tables.SCHEMAS[tables.ACTIVITY_EVENTS])
    df.coalesce(1).write.parquet(f"{folder}/staging-{name}")
    staged = [f for f in os.listdir(f"{folder}/staging-{name}") if f.endswith(".parquet")][0]
    os.makedirs(f"{folder}/source", exist_ok=True)
    os.symlink(f"{folder}/staging-{name}/{staged}", f"{folder}/source/{name}.parquet")


def test_trending_late_event_does_not_change_closed_windows(spark, scratch):
    from docpulse.operators import trending as tr

    out = f"{scratch}/out"
    batches = [[("n1", 1, "u1"), ("n1", 5, "u1"), ("n1", 10, "u2"), ("n2", 12, "u1"), ("n2", 35, "u2")],
               [("n3", 300, "u1")],
               [("n1", 2, "u3")]]
    for i, events in enumerate(batches):
        invented_records(spark, scratch, str(i), events)
        stream = read_event_stream(spark, f"{scratch}/source", max_files_per_trigger=1)
        jobs.run_until_done(jobs.start_trending(stream, f"{out}/snapshots", f"{out}/ck", trigger=TO_END))
    got = spark.read.parquet(f"{out}/snapshots").select("window_end", "value")
    on_time = [e for b in batches[:1] for e in b]
    df = spark.createDataFrame(
        [(n, s) for n, s, _ in on_time], "node_id string, s int"
    ).selectExpr("node_id", "timestamp_millis(1451901600000 + s * 1000) AS ts")
    want = tr.trending_snapshots(tr.trending_content(df))
    assert rows_of_spark(got) == rows_of_spark(want)


def test_related_nodes_job_publishes_per_batch(spark, scratch):
    from docpulse.operators import interest as gi

    out = f"{scratch}/out"
    first = [("d1", 1, "u1"), ("d1", 2, "u2"), ("d2", 3, "u2"), ("d1", 4, "u3"), ("d2", 5, "u3")]
    second = [("d2", 6, "u4"), ("d3", 7, "u4")]
    stored = []
    for i, events in enumerate([first, second]):
        invented_records(spark, scratch, str(i), events)
        stream = read_event_stream(spark, f"{scratch}/source", max_files_per_trigger=1)
        jobs.run_until_done(jobs.start_related_nodes(stream, f"{out}/edges", f"{out}/messages", f"{out}/ck",
                                                     trigger=TO_END))
        stored.append(set(spark.read.parquet(f"{out}/edges/by_user/changes").inputFiles()))
    # New edges are added beside the stored ones.
    assert stored[0] < stored[1]
    for table in jobs.LiveEdges(f"{out}/edges").tables.values():
        assert table.read(spark).count() == 7
    messages = {r.batch_id: r.value for r in spark.read.parquet(f"{out}/messages").collect()}
    assert messages[0] == '{"nodes":["d1"]}'
    edges = spark.createDataFrame([("201601", u, n) for n, _, u in first + second],
                                  "year_month string, username string, node_id string")
    delta = spark.createDataFrame([("201601", u, n) for n, _, u in second],
                                  "year_month string, username string, node_id string")
    want = gi.interesting_nodes(gi.related_nodes(delta, gi.user_node_edges(edges))).collect()[0].value
    assert messages[1] == want


def test_retrain_command_before_the_first_rating_is_put_on_record(spark, scratch):
    import datetime as dt

    from docpulse.plans.live import _train
    from docpulse.streaming.source import read_control_stream

    control = spark.createDataFrame([(0, dt.datetime(2016, 1, 27), '{"msg":"buildRecommender"}')],
                                    tables.SCHEMAS[tables.CONTROL_MESSAGES])
    control.coalesce(1).write.parquet(f"{scratch}/control")
    jobs.run_until_done(jobs.start_retrain_on_command(
        read_control_stream(spark, f"{scratch}/control"), f"{scratch}/ratings", f"{scratch}/models", f"{scratch}/runs",
        f"{scratch}/ck", _train, TO_END))
    (run,) = spark.read.parquet(f"{scratch}/runs").collect()
    assert run.year_month == "201601" and run.reason


def test_only_the_newest_version_of_a_document_keeps_its_mentions(spark, scratch):
    # Invented processing of one document: version 1, then version 2, then version 2 again.
    for batch, version, entity in ((0, 1, "Ada"), (1, 2, "Bob"), (2, 2, "Cleo")):
        mention = spark.createDataFrame([("n1", version, "PERSON", entity, 0, 3, 1.0, "", 1)], en.MENTION_SCHEMA)
        jobs.sinks.write_batch(mention, f"{scratch}/mentions_by_node", batch)
        processed = spark.createDataFrame([("n1", version, "ok")], "node_id string, node_version int, status string")
        jobs.sinks.write_batch(processed, f"{scratch}/processed", batch)
    assert [r.entity for r in jobs.current_mentions(spark, scratch).collect()] == ["Cleo"]


def test_latest_activity_stream_equals_batch_in_both_copies(spark, odd_events, scratch):
    from docpulse.operators.activity import latest_activity

    files = flat_dir(spark, odd_events, scratch, 4)
    source, out = f"{scratch}/source", f"{scratch}/out"
    # The latest records arrive first, so early actions must not replace later ones.
    link_files(files[::-1], source, 3)

    def run():
        stream = read_event_stream(spark, source, max_files_per_trigger=1)
        jobs.run_until_done(jobs.start_latest_activity(stream, f"{out}/latest", f"{out}/ck", buckets=3, trigger=TO_END))

    run()
    drop_last_commit(f"{out}/ck")
    link_files(files[::-1], source, 4)
    run()
    want = latest_activity(ev.activities_from_records(odd_events))
    copies = jobs.latest_activity_tables(f"{out}/latest", 3)
    for table in copies.values():
        assert rows_of_spark(table.read(spark).drop("bucket")) == rows_of_spark(want)
    user = want.where("username is not null").first().username
    (bucket,) = spark.range(1).select(jobs.bucket_of(F.lit(user), 3)).first()
    found = copies["username"].read(spark, {bucket}).where(F.col("username") == user).drop("bucket")
    assert rows_of_spark(found) == rows_of_spark(want.where(F.col("username") == user))


def test_trending_counts_are_stored_for_each_window(spark, scratch):
    invented_records(spark, scratch, "0", [("n1", 1, "u1"), ("n1", 2, "u2"), ("n2", 3, "u1"), ("n3", 400, "u1")])
    stream = read_event_stream(spark, f"{scratch}/source")
    jobs.run_until_done(jobs.start_trending(stream, f"{scratch}/snapshots", f"{scratch}/ck", trigger=TO_END,
                                            counts_out=f"{scratch}/counts"))
    counts = spark.read.parquet(f"{scratch}/counts").collect()
    assert {(r.node_id, r["count"]) for r in counts} == {("n1", 2), ("n2", 1)}
