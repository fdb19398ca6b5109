"""Activity-topic records: repair, decode, node ids, normalisation and rejects."""

import datetime as dt
import json

from docpulse.operators import events as ev
from docpulse.vocabulary import ACTIVITY_EVENT_CLASS, LIKED, UPDATED

REF = "nodeRef=workspace%3A%2F%2FSpacesStore%2F"


def event(**overrides):
    # An invented activity event.
    body = {
        "@class": ACTIVITY_EVENT_CLASS, "type": LIKED, "txnId": "t1", "siteId": "s1",
        "username": "u1", "nodeType": "content", "timestamp": 1451901600000, "nodeId": None,
        "mimeType": None, "paths": ["/s1/a.txt"],
        "activityData": json.dumps({"title": "a.txt", "page": f"document-details?{REF}d1"}),
    }
    body.update(overrides)
    return json.dumps(body)


def records(spark, values):
    rows = [(0, i, dt.datetime(2016, 1, 4, 10, 0, i), None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(
        rows, "topic_partition int, msg_offset long, arrived_at timestamp, msg_key string, value string")


def test_repair_statuses(spark):
    values = [event(), "junk" + event(), "\x00\x01" + event(), "heartbeat", "", "null", "[1,2]",
              event()[:40], "  " + event() + "\n"]
    out = {r.msg_offset: r for r in ev.repair_payloads(records(spark, values)).collect()}
    assert [out[i].status for i in range(len(values))] == [
        "ok", "repaired", "repaired", "rejected", "rejected", "rejected", "rejected", "rejected", "ok"]
    assert out[1].repaired == event() and out[3].repaired is None and out[8].repaired == values[8]


def test_decode_fixture_event(spark):
    raw = records(spark, [event()])
    activity = ev.activities_from_records(raw).collect()[0]
    assert activity.node_id == "d1" and activity.year_month == "201601" and activity.mime_type == ""
    assert activity.ts == dt.datetime(2016, 1, 4, 10, 0)
    scored = ev.score_activities(ev.activities_from_records(raw)).collect()[0]
    assert scored.rating == 10.0


def test_decode_variants(spark):
    obj_data = json.loads(event())
    obj_data["activityData"] = {"title": "b", "page": f"folder-details?{REF}f1&x=y"}
    values = [
        event(**{"@class": "org.example.events.types.BrowseEvent"}),
        event(extra={"nested": [1, 2]}),
        json.dumps(obj_data),
        event(activityData=json.dumps({"title": "c"})),
        event(activityData=None),
        event(nodeId="x;1.3"),
        event(nodeId=""),
        event(activityData=json.dumps({"page": f"/site/document-details?{REF}d9"})),
        event(activityData=json.dumps({"page": f"document-details?{REF}d2&a=b"})),
    ]
    decoded = {r.msg_offset: r for r in ev.decode_events(records(spark, values)).collect()}
    assert decoded[0].status == "other_class" and decoded[0].username is None
    assert decoded[1].status == "ok" and decoded[1].txn_id == "t1"
    assert decoded[2].title == "b"
    assert decoded[3].title == "c" and decoded[3].page is None
    resolved = {r.msg_offset: r.node_id for r in ev.resolve_node_ids(ev.decode_events(records(spark, values))).collect()}
    assert resolved == {1: "d1", 2: "f1", 3: None, 4: None, 5: "x;1.3", 6: "d1", 7: None, 8: "d2"}
    rejects = {r.msg_offset: r.reason for r in ev.event_rejects(records(spark, values + ["oops"])).collect()}
    assert rejects == {3: "no_node_id", 4: "no_node_id", 7: "no_node_id", 9: "undecodable"}


def test_canonical_ids_and_updates(spark):
    values = [event(type=UPDATED, nodeId="d1;1.0", mimeType="text/plain"),
              event(type=UPDATED, nodeId="a;b;1.0", mimeType="text/plain", paths=[]),
              event(type=UPDATED, nodeId="d3", mimeType=None)]
    activity = ev.activities_from_records(records(spark, values))
    canon = {r.node_id: r.canonical_node_id for r in ev.canonicalize_node_ids(activity).collect()}
    assert canon == {"d1;1.0": "d1", "a;b;1.0": "a;b", "d3": "d3"}
    updates = {r.node_id: r.path for r in ev.content_updates(activity).collect()}
    assert updates == {"d1;1.0": "/s1/a.txt", "a;b;1.0": None}


def test_feed_mirrors_every_record(spark):
    values = [event(), "heartbeat", ""]
    feed = ev.activity_feed(records(spark, values)).orderBy("msg_offset").collect()
    assert [r.value for r in feed] == values


def test_feed_shapes(spark):
    values = [event(nodeId="d7"), "heartbeat"]
    wrapped = [r.value for r in ev.activity_feed(records(spark, values), "wrapped").orderBy("msg_offset").collect()]
    assert wrapped == [json.dumps({"msg": values[0]}, separators=(",", ":")), '{"msg":"heartbeat"}']
    cut = [json.loads(r.value) for r in ev.activity_feed(records(spark, values), "cut").orderBy("msg_offset").collect()]
    assert cut[0]["nodeId"] == "d7" and cut[0]["type"] == LIKED and "page" in cut[0]["path"]
    assert cut[1] == {}


def test_edges_read_no_other_event_fields(spark, data_dir):
    from docpulse.plans.events import event_user_node_edges

    plan = event_user_node_edges(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().toString()
    assert "StructField(nodeId," in plan
    for name in ("$.title", "StructField(txnId", "StructField(mimeType", "StructField(paths"):
        assert name not in plan
